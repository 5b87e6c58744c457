"""Reading landed staging batches.

Staging rows may be delivered twice (same ``row_id``, identical columns);
every job counts such copies once. A load is applied as a whole, in order of
its earliest ``created_at`` (ties by ``load_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from punctual.schemas import STAGED_COLUMNS, STAGED_SCHEMA


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staged-legs parquet table with its fixed schema."""
    return spark.read.schema(STAGED_SCHEMA).parquet(path).select(*STAGED_COLUMNS)


def distinct_rows(staged: DataFrame) -> DataFrame:
    """One row per ``row_id``; copies are identical, so any copy serves.

    Because copies agree in every column, grouping on all columns equals
    grouping on ``row_id`` and runs as a plain hash aggregate (no sort), with
    copies collapsed map-side before the shuffle.
    """
    return staged.distinct()


def rows_with_copies(staged: DataFrame) -> DataFrame:
    """One row per ``row_id`` with all its columns and how often it was delivered."""
    return (
        staged.groupBy(*STAGED_COLUMNS)
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .select(*STAGED_COLUMNS, "copies")
    )


def load_sequence(staged: DataFrame) -> DataFrame:
    """One row per load: ``load_id``, ``loaded_at`` (earliest created_at), ``seq``.

    ``seq`` numbers loads 1, 2, ... in apply order. The load list has one row
    per batch, so the global ordering runs over a table that is orders of
    magnitude smaller than the staged rows.
    """
    return in_apply_order(staged.groupBy("load_id").agg(F.min("created_at").alias("loaded_at")))


def in_apply_order(loads: DataFrame) -> DataFrame:
    """``loads(load_id, loaded_at, ...)`` with their number ``seq``."""
    order = Window.orderBy("loaded_at", "load_id")
    return loads.withColumn("seq", F.row_number().over(order).cast("int"))
