"""Column names, keys and limits shared by every job.

A flight leg is identified by its leg key; all key text compares exactly
(case, leading and trailing spaces matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The leg key: one fact row per distinct value.
LEG_KEY = ["flight_date", "airline", "flight_num", "origin", "destination"]

TIMESTAMPS = ["sched_dep_ts", "actual_dep_ts", "sched_arr_ts", "actual_arr_ts"]

# Staging length limits in characters (VARCHAR sizes of the staging table).
LENGTH_LIMITS = {
    "airline": 10,
    "flight_num": 10,
    "origin": 5,
    "destination": 5,
    "tail_num": 20,
}

# On time means a departure delay of at most this many whole minutes.
ON_TIME_MINUTES = 15

FACT_COLUMNS = LEG_KEY + TIMESTAMPS + ["dep_delay_min", "arr_delay_min"]

STAGED_COLUMNS = [
    "row_id", "load_id", *LEG_KEY, *TIMESTAMPS, "tail_num", "created_at",
]

LEG_FIELDS = LEG_KEY + TIMESTAMPS + ["tail_num"]

STAGED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("flight_date", T.DateType()),
        T.StructField("airline", T.StringType()),
        T.StructField("flight_num", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("sched_dep_ts", T.TimestampNTZType()),
        T.StructField("actual_dep_ts", T.TimestampNTZType()),
        T.StructField("sched_arr_ts", T.TimestampNTZType()),
        T.StructField("actual_arr_ts", T.TimestampNTZType()),
        T.StructField("tail_num", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [STAGED_SCHEMA[c] for c in LEG_KEY + TIMESTAMPS]
    + [
        T.StructField("dep_delay_min", T.IntegerType()),
        T.StructField("arr_delay_min", T.IntegerType()),
    ]
)

ROUTE_KPI_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("route", T.StringType()),
        T.StructField("flights", T.IntegerType()),
        T.StructField("avg_dep_delay_min", T.DecimalType(10, 2)),
        T.StructField("p90_dep_delay_min", T.DecimalType(10, 2)),
    ]
)

AIRPORT_KPI_SCHEMA = T.StructType(
    [
        T.StructField("flight_date", T.DateType()),
        T.StructField("airport", T.StringType()),
        T.StructField("flights", T.IntegerType()),
        T.StructField("on_time_pct", T.DecimalType(5, 2)),
    ]
)
