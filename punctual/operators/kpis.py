"""Daily KPIs over the fact table and the ways they are served.

The two published KPIs:

* route-day delay: flights, exact mean and exact interpolated p90 of the
  departure delay per date and directed route;
* airport-day on-time share: flights and percent of departures at most 15
  minutes late per date and origin.

A missing departure delay counts as 0 minutes (so as on time). Every figure
is one grouped aggregation with partial (map-side) aggregation; the exact
percentile keeps a count per distinct delay value, which stays small for
whole minutes even in a very large group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import (
    delay_or_zero,
    mean_2dp,
    on_time_pct,
    p90_2dp,
    rounded_ratio,
    route_label,
)
from punctual.schemas import ON_TIME_MINUTES


def route_day_kpi(facts: DataFrame) -> DataFrame:
    """One row per (flight_date, route): flights, avg and p90 departure delay."""
    d = delay_or_zero("dep_delay_min")
    return (
        facts.groupBy("flight_date", route_label().alias("route"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("flights"),
            mean_2dp(d).alias("avg_dep_delay_min"),
            p90_2dp(d).alias("p90_dep_delay_min"),
        )
    )


def airport_day_kpi(facts: DataFrame) -> DataFrame:
    """One row per (flight_date, origin airport): flights and on-time share."""
    return (
        facts.groupBy("flight_date", F.col("origin").alias("airport"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("flights"),
            on_time_pct().alias("on_time_pct"),
        )
    )


def parse_day(day: str | _dt.date) -> _dt.date:
    """An ISO date; anything else is an error."""
    if isinstance(day, _dt.date):
        return day
    return _dt.date.fromisoformat(day)


def delay_by_route_for_date(route_kpi: DataFrame, day: str | _dt.date) -> DataFrame:
    """One day's route KPI rows, highest mean delay first, ties by route.

    The date filter is a partition filter on a table partitioned by date.
    """
    d = parse_day(day)
    return (
        route_kpi.where(F.col("flight_date") == F.lit(d))
        .select("flight_date", "route", "flights", "avg_dep_delay_min", "p90_dep_delay_min")
        .orderBy(F.col("avg_dep_delay_min").desc_nulls_first(), F.col("route").asc())
    )


def on_time_by_airport_for_date(airport_kpi: DataFrame, day: str | _dt.date) -> DataFrame:
    """One day's airport KPI rows, best on-time share first, ties by airport."""
    d = parse_day(day)
    return (
        airport_kpi.where(F.col("flight_date") == F.lit(d))
        .select("flight_date", "airport", "flights", "on_time_pct")
        .orderBy(F.col("on_time_pct").desc_nulls_first(), F.col("airport").asc())
    )


def arrival_delay_route_day(facts: DataFrame) -> DataFrame:
    """Arrival-delay KPI per (date, route) over legs with a known arrival delay."""
    a = F.col("arr_delay_min")
    return facts.groupBy("flight_date", route_label().alias("route")).agg(
        F.count(F.lit(1)).cast("int").alias("flights"),
        F.count(a).cast("int").alias("with_arrival"),
        mean_2dp(a).alias("avg_arr_delay_min"),
        p90_2dp(a).alias("p90_arr_delay_min"),
    )


def airline_day_on_time(facts: DataFrame) -> DataFrame:
    """On-time share and mean departure delay per (date, airline)."""
    return facts.groupBy("flight_date", "airline").agg(
        F.count(F.lit(1)).cast("int").alias("flights"),
        on_time_pct().alias("on_time_pct"),
        mean_2dp(delay_or_zero()).alias("avg_dep_delay_min"),
    )


def route_month_delay(facts: DataFrame) -> DataFrame:
    """Monthly route KPI from all legs of the month (never from daily figures)."""
    d = delay_or_zero()
    return facts.groupBy(
        F.date_format("flight_date", "yyyy-MM").alias("month"), route_label().alias("route")
    ).agg(
        F.count(F.lit(1)).cast("int").alias("flights"),
        mean_2dp(d).alias("avg_dep_delay_min"),
        p90_2dp(d).alias("p90_dep_delay_min"),
    )


def origin_hour_delay(facts: DataFrame) -> DataFrame:
    """Punctuality per origin and scheduled departure hour over the whole period."""
    return (
        facts.where(F.col("sched_dep_ts").isNotNull())
        .groupBy("origin", F.hour("sched_dep_ts").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            mean_2dp(delay_or_zero()).alias("avg_dep_delay_min"),
            on_time_pct().alias("on_time_pct"),
        )
    )


def worst_routes_top_k(route_kpi: DataFrame, k: int = 5) -> DataFrame:
    """The k most delayed routes of each day; ``rank`` is the position 1..k.

    The window is partitioned by date; each partition holds one day's routes.
    """
    w = Window.partitionBy("flight_date").orderBy(
        F.col("avg_dep_delay_min").desc_nulls_first(), F.col("route").asc()
    )
    return (
        route_kpi.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("flight_date", "rank", "route", "flights", "avg_dep_delay_min", "p90_dep_delay_min")
    )


def route_delay_rolling(facts: DataFrame, days: int = 7) -> DataFrame:
    """Rolling mean departure delay per route over the last ``days`` calendar days.

    Legs are first summed per (route, date), so the window runs over at most
    one row per calendar day of a route, however many legs it has.
    """
    daily = facts.groupBy(route_label().alias("route"), "flight_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum(delay_or_zero()).alias("s")
    )
    w = (
        Window.partitionBy("route")
        .orderBy(F.unix_date("flight_date"))
        .rangeBetween(-(days - 1), 0)
    )
    n = F.sum("n").over(w)
    s = F.sum("s").over(w)
    return daily.select(
        "route",
        "flight_date",
        n.cast("int").alias(f"flights_{days}d"),
        rounded_ratio(s, n).alias(f"avg_dep_delay_{days}d"),
    )


def airport_daily_rank(airport_kpi: DataFrame) -> DataFrame:
    """Dense rank of airports by on-time share within each day."""
    w = Window.partitionBy("flight_date").orderBy(F.col("on_time_pct").desc())
    wd = Window.partitionBy("flight_date")
    return airport_kpi.select(
        "flight_date",
        "airport",
        "on_time_pct",
        F.dense_rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(wd).cast("int").alias("airports"),
    )


def kpi_reconciliation(facts: DataFrame, route_kpi: DataFrame, airport_kpi: DataFrame) -> DataFrame:
    """Per date, legs in the facts against flights summed in each KPI table."""
    legs = facts.groupBy("flight_date").agg(F.count(F.lit(1)).alias("fact_legs"))
    r = route_kpi.groupBy("flight_date").agg(F.sum("flights").cast("long").alias("route_flights"))
    a = airport_kpi.groupBy("flight_date").agg(F.sum("flights").cast("long").alias("airport_flights"))
    return (
        legs.join(r, "flight_date", "left")
        .join(a, "flight_date", "left")
        .select(
            "flight_date",
            "fact_legs",
            "route_flights",
            "airport_flights",
            F.coalesce(
                (F.col("fact_legs") == F.col("route_flights"))
                & (F.col("fact_legs") == F.col("airport_flights")),
                F.lit(False),
            ).alias("balanced"),
        )
    )


def delay_band(d):
    """Minute band of a departure delay; NULL is 'missing'."""
    return (
        F.when(d.isNull(), "missing")
        .when(d < 0, "early")
        .when(d <= ON_TIME_MINUTES, "on_time")
        .when(d <= 60, "late")
        .when(d <= 180, "very_late")
        .otherwise("extreme")
    )


def delay_histogram_by_origin(facts: DataFrame) -> DataFrame:
    """Legs per origin and delay band, with the band's share of the origin."""
    counts = facts.groupBy("origin", delay_band(F.col("dep_delay_min")).alias("band")).agg(
        F.count(F.lit(1)).alias("legs")
    )
    w = Window.partitionBy("origin")
    return counts.withColumn(
        "share", F.col("legs").cast("double") / F.sum("legs").over(w).cast("double")
    )


def on_time_rollup_airline_origin(facts: DataFrame) -> DataFrame:
    """On-time share for (airline, origin), airline, origin and overall.

    One grouping-sets aggregation: Spark expands each row once per set and
    aggregates all four levels in the same shuffle.
    """
    level = (
        F.when(F.grouping_id() == 0, "pair")
        .when(F.grouping_id() == 1, "airline")
        .when(F.grouping_id() == 2, "origin")
        .otherwise("all")
    )
    d = delay_or_zero()
    agg = facts.groupingSets(
        [["airline", "origin"], ["airline"], ["origin"], []], "airline", "origin"
    ).agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("flights"),
        rounded_ratio(F.count_if(d <= ON_TIME_MINUTES) * 100, F.count(F.lit(1)), 5).alias("on_time_pct"),
    )
    return agg.select("level", "airline", "origin", "flights", "on_time_pct")


def extreme_delay_legs(facts: DataFrame) -> DataFrame:
    """Legs with implausible delays, with the reasons in a fixed order."""
    d = F.col("dep_delay_min")
    reasons = F.filter(
        F.array(
            F.when(d < -60, F.lit("early_over_60")),
            F.when(d > 720, F.lit("late_over_720")),
            F.when(F.col("actual_arr_ts") < F.col("actual_dep_ts"), F.lit("arrives_before_departs")),
            F.when(F.to_date("sched_dep_ts") > F.col("flight_date"), F.lit("sched_next_day")),
        ),
        lambda r: r.isNotNull(),
    )
    return (
        facts.select(
            "flight_date", "airline", "flight_num", "origin", "destination", "dep_delay_min",
            reasons.alias("reasons"),
        )
        .where(F.size("reasons") > 0)
    )


def kpi_json_records(route_kpi: DataFrame, airport_kpi: DataFrame) -> DataFrame:
    """Both KPI tables as JSON documents keyed by column name, one per KPI row.

    Dates are written as ISO text and the two-decimal figures as JSON numbers.
    """
    r = route_kpi.select(
        F.lit("delay_by_route").alias("kpi"),
        "flight_date",
        F.col("route").alias("item"),
        F.to_json(
            F.struct(
                F.date_format("flight_date", "yyyy-MM-dd").alias("flight_date"),
                "route", "flights", "avg_dep_delay_min", "p90_dep_delay_min",
            )
        ).alias("record"),
    )
    a = airport_kpi.select(
        F.lit("on_time_by_airport").alias("kpi"),
        "flight_date",
        F.col("airport").alias("item"),
        F.to_json(
            F.struct(
                F.date_format("flight_date", "yyyy-MM-dd").alias("flight_date"),
                "airport", "flights", "on_time_pct",
            )
        ).alias("record"),
    )
    return r.unionByName(a)


def approx_route_day_p90(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p90 departure delay per route-day, one of the group's values.

    ``percentile_approx`` keeps a bounded summary per group; its rank error is
    at most ``flights / accuracy``. Flight counts stay exact.
    """
    d = delay_or_zero()
    return facts.groupBy("flight_date", route_label().alias("route")).agg(
        F.count(F.lit(1)).cast("int").alias("flights"),
        F.percentile_approx(d, 0.9, accuracy).cast("int").alias("approx_p90"),
    )
