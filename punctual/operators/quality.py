"""Data-quality views over staged rows: repeated keys, limits, label collisions, lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctual.functions.delays import dep_delay_minutes, route_label
from punctual.functions.text import any_over_limit, over_limit
from punctual.schemas import LEG_FIELDS, LEG_KEY, LENGTH_LIMITS, TIMESTAMPS


def repeated_leg_keys(rows: DataFrame) -> DataFrame:
    """Leg keys held by two or more rows of one load.

    ``identical`` is true when those rows agree in every column but row_id
    and created_at (NULL equal to NULL): the number of distinct value
    combinations is 1. Counting distinct structs is exact for NULLs because
    the struct itself is never NULL.
    """
    values = F.struct(*[c for c in LEG_FIELDS if c not in LEG_KEY])
    return (
        rows.groupBy("load_id", *LEG_KEY)
        .agg(
            F.count(F.lit(1)).cast("int").alias("copies"),
            F.count_distinct(values).alias("variants"),
        )
        .where(F.col("copies") > 1)
        .select("load_id", *LEG_KEY, "copies", (F.col("variants") == 1).alias("identical"))
    )


def column_limit_violations(rows: DataFrame) -> DataFrame:
    """One row per (row_id, column) whose value breaks its length limit."""
    per_column = [
        rows.where(over_limit(c)).select(
            "row_id", "load_id", F.lit(c).alias("column_name"), F.col(c).alias("value"),
            F.length(c).alias("length"),
        )
        for c in LENGTH_LIMITS
    ]
    return reduce(DataFrame.unionByName, per_column)


def over_limit_rows(rows: DataFrame) -> DataFrame:
    """Rows with a value that breaks its length limit."""
    return rows.where(any_over_limit())


def route_label_collisions(rows: DataFrame) -> DataFrame:
    """(date, label) produced by two or more distinct (origin, destination) pairs."""
    per_pair = rows.groupBy("flight_date", "origin", "destination").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("flight_date", route_label().alias("route"))
        .agg(F.count(F.lit(1)).cast("int").alias("pairs"), F.sum("n").alias("rows"))
        .where(F.col("pairs") > 1)
    )


def leg_version_history(rows: DataFrame) -> DataFrame:
    """Per leg key: versions, loads, first and last arrival, first and last delay."""
    order = F.struct("created_at", "row_id")
    dep = dep_delay_minutes()
    return rows.groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.count_distinct("load_id").cast("int").alias("loads"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.min_by(dep, order).alias("first_dep_delay_min"),
        F.max_by(dep, order).alias("last_dep_delay_min"),
    )


def late_leg_versions(rows: DataFrame, days: int = 7) -> DataFrame:
    """Rows per airline and arrival month; late ones arrived ``days`` or more after the flight."""
    lag = F.datediff(F.to_date("created_at"), F.col("flight_date"))
    return rows.groupBy("airline", F.date_format("created_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag >= days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def missing_times_by_airline_day(rows: DataFrame) -> DataFrame:
    """Per airline and date: rows and how many lack each timestamp or the tail number."""
    names = {
        "sched_dep_ts": "sched_dep_missing",
        "actual_dep_ts": "actual_dep_missing",
        "sched_arr_ts": "sched_arr_missing",
        "actual_arr_ts": "actual_arr_missing",
    }
    return rows.groupBy("airline", "flight_date").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(names[c]) for c in TIMESTAMPS],
        F.count_if(F.col("tail_num").isNull() | (F.trim(F.col("tail_num")) == "")).alias("missing_tail"),
    )
