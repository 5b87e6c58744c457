"""Text-corpus operators for preparing language-model training data.

Every operator takes DataFrames and returns a DataFrame. Rows with null ids,
null or empty texts, repeated rows and extra columns are accepted everywhere;
each module's docstring says what comes out for them. Intermediate tables go to
the shared folder named by ``spark.checkpoint.dir``.
"""
