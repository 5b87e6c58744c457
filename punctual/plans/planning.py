"""Jobs for planning timetables, stands and connections, each a function of (spark, data_dir).

``data_dir`` holds ``staged_legs.parquet``. Tables that other reports can use as well are
written under a fresh folder of the shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import rotations, trends
from punctual.operators.facts import facts_with_source
from punctual.operators.kpis import airport_day_kpi, route_day_kpi
from punctual.operators.loads import load_decisions
from punctual.plans.flights import final_facts, latest_leg_versions, route_day_delay_kpi, staged_raw
from punctual.schemas import LEG_KEY, TIMESTAMPS
from punctual.session import new_work_dir, stored_table
from punctual.sources.tables import write_by_date

#: Winter and summer timetable.
BEFORE = (dt.date(2026, 1, 1), dt.date(2026, 3, 28))
AFTER = (dt.date(2026, 3, 29), dt.date(2026, 6, 30))


def _sourced_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = staged_raw(spark, data_dir)
    return facts_with_source(rows, stored_table(load_decisions(rows)))


def route_delay_before_after(
    spark: SparkSession, data_dir: str, before: trends.Period = BEFORE, after: trends.Period = AFTER
) -> DataFrame:
    """Each route's delays before and after a timetable change, from stored counts that answer for any two periods."""
    out = new_work_dir(spark, "delay-counts")
    write_by_date(trends.delay_counts(final_facts(spark, data_dir)), out, ["origin", "destination"])
    return trends.compare_periods(spark.read.parquet(out), before, after)


def route_delay_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dates on which a route's usual delay changed, and the levels between them."""
    return trends.delay_levels(route_day_delay_kpi(spark, data_dir))


def airport_month_on_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How sure each airport's monthly on-time share is, so that chance isn't taken for a change."""
    return trends.on_time_ranges(_sourced_facts(spark, data_dir))


def double_counted_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that count twice in the facts because the feed renumbered or respelled them.

    Sets their surplus legs apart and writes both KPI tables without them.
    """
    out = new_work_dir(spark, "double-counted")
    facts = stored_table(_sourced_facts(spark, data_dir))
    rotations.double_counted(facts).write.parquet(f"{out}/flights")
    found = spark.read.parquet(f"{out}/flights")
    surplus = found.where("row_id <> kept_row_id").select(*LEG_KEY)
    facts.join(surplus, LEG_KEY, "left_semi").write.parquet(f"{out}/surplus_legs")
    single = facts.join(surplus, LEG_KEY, "left_anti")
    write_by_date(route_day_kpi(single), f"{out}/kpi_route", ["route"])
    write_by_date(airport_day_kpi(single), f"{out}/kpi_airport", ["airport"])
    return found


def lost_connections_by_airport(spark: SparkSession, data_dir: str, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Planned connections between legs per airport, and how many of them delays broke."""
    # Legs are read twice, as they land and as they leave.
    facts = stored_table(final_facts(spark, data_dir).select("origin", "destination", *TIMESTAMPS))
    return rotations.lost_connections(facts, shortest, longest)


def aircraft_on_ground_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft that stood at each airport at once each day; the number through the day is written as a table."""
    out = new_work_dir(spark, "on-ground")
    rotations.on_ground(latest_leg_versions(spark, data_dir)).write.parquet(out)
    return rotations.ground_peaks(spark.read.parquet(out)).select("airport", "day", "peak", "peak_from", F.col("ground_min"))
