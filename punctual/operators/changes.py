"""What each accepted load changed: fact rows, KPI rows and run counts.

All of it is derived from the versions of each leg (one per accepted load
holding the leg), so the history of many runs is reported in one pass.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import arr_delay_minutes, dep_delay_minutes, rounded_ratio, route_label
from punctual.schemas import LEG_KEY, TIMESTAMPS


def leg_versions(prior_facts: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """Every version of every leg: prior facts as ``seq`` 0, then accepted rows."""
    cols = [*LEG_KEY, *TIMESTAMPS, "seq"]
    versions = accepted.select(*cols)
    if prior_facts is not None:
        versions = prior_facts.select(*LEG_KEY, *TIMESTAMPS, F.lit(0).alias("seq")).unionByName(versions)
    return versions


def fact_change_rows(versions: DataFrame) -> DataFrame:
    """One row per leg version after ``seq`` 0: insert or update, and whether a delay moved.

    The window runs per leg key over that leg's versions only (one per load
    that delivered it).
    """
    w = Window.partitionBy(*LEG_KEY).orderBy("seq")
    dep = dep_delay_minutes()
    arr = arr_delay_minutes()
    # Delivered copies of a row are one version: a copy follows its original
    # in the window with the same seq and is skipped; copies carry equal values.
    return (
        versions.select(*LEG_KEY, "seq", dep.alias("dep"), arr.alias("arr"))
        .select(
            *LEG_KEY,
            "seq",
            F.lag("seq").over(w).alias("prev_seq"),
            "dep",
            "arr",
            F.lag("dep").over(w).alias("prev_dep"),
            F.lag("arr").over(w).alias("prev_arr"),
        )
        .where((F.col("seq") > 0) & ~F.col("prev_seq").eqNullSafe(F.col("seq")))
        .select(
            *LEG_KEY,
            "seq",
            F.when(F.col("prev_seq").isNull(), "insert").otherwise("update").alias("change"),
            (
                F.col("prev_seq").isNotNull()
                & ~(F.col("dep").eqNullSafe(F.col("prev_dep")) & F.col("arr").eqNullSafe(F.col("prev_arr")))
            ).alias("delay_changed"),
        )
    )


def fact_change_per_load(changes: DataFrame) -> DataFrame:
    """Per load ``seq``: legs inserted, updated, and updated with a different delay."""
    return changes.groupBy("seq").agg(
        F.count_if(F.col("change") == "insert").alias("inserted"),
        F.count_if(F.col("change") == "update").alias("updated"),
        F.count_if("delay_changed").alias("delay_changed"),
    )


def first_seen(versions: DataFrame, key_cols) -> DataFrame:
    """For each KPI key, the ``seq`` of the first version that creates it."""
    return versions.groupBy(*key_cols).agg(F.min("seq").alias("seq"))


def cumulative_key_counts(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Route-day and airport-day KPI row counts after every run in ``runs``.

    ``runs`` has one row per load with ``seq``; a KPI key exists from the first
    accepted version that creates it and never disappears. Counts of new keys
    per run are summed cumulatively over the (small) run list.
    """
    route_new = (
        first_seen(versions.select("flight_date", route_label().alias("route"), "seq"), ["flight_date", "route"])
        .groupBy("seq").agg(F.count(F.lit(1)).alias("route_new"))
    )
    airport_new = (
        first_seen(versions.select("flight_date", F.col("origin").alias("airport"), "seq"), ["flight_date", "airport"])
        .groupBy("seq").agg(F.count(F.lit(1)).alias("airport_new"))
    )
    before = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seqs = runs.select("seq").unionByName(runs.sparkSession.createDataFrame([(0,)], "seq int")).distinct()
    return (
        seqs.join(route_new, "seq", "left")
        .join(airport_new, "seq", "left")
        .select(
            "seq",
            F.sum(F.coalesce("route_new", F.lit(0))).over(before).alias("route_kpi_rows"),
            F.sum(F.coalesce("airport_new", F.lit(0))).over(before).alias("airport_kpi_rows"),
        )
        .where("seq > 0")
    )


def _route_day_figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Flights, sum of delays and tenfold 90th percentile of a route-day before and after each load that touches it.

    Rows are ``(flight_date, route, seq, delay, replaced)``, sorted by the first three.
    Only the delays of the present route-day are held.
    """

    def figures() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, day in groupby(rows, itemgetter(0, 1)):
            held, total, before = [], 0, (None, None, None)
            for seq, steps in groupby(day, itemgetter(2)):
                for *_, delay, replaced in steps:
                    insort(held, delay)
                    total += delay
                    if replaced is not None:
                        del held[bisect_left(held, replaced)]
                        total -= replaced
                place, tenths = divmod(9 * (len(held) - 1), 10)
                above = held[min(place + 1, len(held) - 1)]
                now = (len(held), total, 10 * held[place] + tenths * (above - held[place]))
                yield seq, *before, *now
                before = now

    names = ["seq", "old_flights", "old_total", "old_p90", "flights", "total", "p90"]
    for rows in batched(figures(), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)


def route_kpi_change_per_load(versions: DataFrame) -> DataFrame:
    """Per load ``seq``: route-day KPI rows it created and rows whose figures changed.

    Each leg version adds its delay to its route-day and takes back the one it
    replaces. Going through a route-day's versions in load order gives its figures after
    every load, so the work grows with the versions, not with loads times legs.
    """
    leg = Window.partitionBy("flight_date", "route", *LEG_KEY[1:]).orderBy("seq")
    delay = F.coalesce(dep_delay_minutes(), F.lit(0)).alias("delay")
    # Delivered copies of a row follow their original with the same seq and are skipped.
    steps = (
        versions.select(*LEG_KEY, route_label().alias("route"), "seq", delay)
        .repartition("flight_date", "route")
        .select("flight_date", "route", "seq", "delay", F.lag("delay").over(leg).alias("replaced"), F.lag("seq").over(leg).alias("prev_seq"))
        .where(~F.col("prev_seq").eqNullSafe(F.col("seq")))
        .drop("prev_seq")
        .sortWithinPartitions("flight_date", "route", "seq")
    )
    figures = steps.mapInArrow(
        _route_day_figures, "seq long, old_flights long, old_total long, old_p90 long, flights long, total long, p90 long"
    )
    before = F.struct("old_flights", rounded_ratio(F.col("old_total"), F.col("old_flights")), "old_p90")
    now = F.struct("flights", rounded_ratio(F.col("total"), F.col("flights")), "p90")
    return (
        figures.where("seq > 0")
        .groupBy("seq")
        .agg(
            F.count_if(F.col("old_flights").isNull()).alias("new_rows"),
            F.count_if(F.col("old_flights").isNotNull() & (before != now)).alias("changed_rows"),
        )
    )
