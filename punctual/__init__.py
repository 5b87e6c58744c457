"""Flight punctuality analytics on Spark.

Loads flight-leg CSV uploads into staging, folds staged loads into a leg
fact table with a key-based upsert, and maintains daily delay and on-time
KPIs, all as DataFrame jobs over Parquet.
"""
