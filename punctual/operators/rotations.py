"""Flights in the air and on the ground: double entries, missed connections and parked aircraft."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import rounded_ratio
from punctual.functions.text import is_blank
from punctual.operators.running import with_running_max
from punctual.schemas import LEG_KEY
from punctual.session import stored_table

#: Microseconds of a day.
DAY = 86_400_000_000


def double_counted(legs: DataFrame) -> DataFrame:
    """Legs of flights that the facts hold under several leg keys, with the ``row_id`` of the leg that is kept.

    ``legs`` are facts with ``tail_num``, ``row_id`` and the order ``seq`` of the load
    that last wrote them. Legs of one aircraft on one route whose scheduled times overlap,
    directly or in a chain, are one flight. The latest written is kept.

    Legs are compared with those before them in their month; from earlier months only
    the latest arrival and the latest start of a flight are carried on, so no task holds
    all legs of an aircraft. Flights are told apart only where an aircraft has overlapping
    legs on a route.
    """
    aircraft = ["tail_num", "origin", "destination"]
    month = F.trunc(F.col("sched_dep_ts").cast("date"), "month").alias("month")
    flown = legs.where(~is_blank("tail_num") & (F.col("sched_dep_ts") < F.col("sched_arr_ts"))).select(
        *LEG_KEY, "tail_num", "sched_dep_ts", "sched_arr_ts", "row_id", "seq", month
    )
    order = ["sched_dep_ts", "sched_arr_ts", "row_id"]
    timed = with_running_max(flown, aircraft, "month", order, "sched_arr_ts", "landed", current=False)
    starts = F.col("landed").isNull() | (F.col("sched_dep_ts") >= F.col("landed"))
    marked = stored_table(timed.withColumn("start", F.when(starts, F.col("sched_dep_ts"))).drop("landed"))
    overlapping = stored_table(marked.where(F.col("start").isNull()).select(*aircraft).distinct())
    shared = stored_table(marked.join(overlapping, aircraft, "left_semi"))
    flights = with_running_max(shared, aircraft, "month", order, "start", "flight")
    kept = (
        flights.groupBy(*aircraft, "flight")
        .agg(F.max(F.struct("seq", "row_id")).alias("kept"), F.count(F.lit(1)).alias("legs"))
        .where("legs > 1")
        .select(*aircraft, "flight", F.col("kept.row_id").alias("kept_row_id"))
    )
    return flights.join(kept, [*aircraft, "flight"]).select(*LEG_KEY, "tail_num", "row_id", "kept_row_id")


def _minutes_after(time: Column, minutes: int) -> Column:
    return time + F.make_dt_interval(mins=F.lit(minutes))


def _under_limit(values: np.ndarray, ends: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """For each of ``ends`` how many of ``values[:end]`` are under its limit.

    The first ``end`` values are blocks of sizes that are powers of two, one for each bit of ``end``.
    """
    ordered, size = np.sort(values), len(values) + 1
    ranks, limits = np.searchsorted(ordered, values), np.searchsorted(ordered, limits)
    found = np.zeros(len(ends), dtype=np.int64)
    for bit in range(len(values).bit_length()):
        used = np.flatnonzero(ends >> bit & 1)
        block = (ends[used] >> bit) - 1
        by_block = np.sort((np.arange(len(values)) >> bit) * size + ranks)
        found[used] += np.searchsorted(by_block, block * size + limits[used]) - (block << bit)
    return found


def _connections(landing: pa.Table, leaving: pa.Table) -> pa.Table:
    """Connections between the legs that land at an airport and those that leave it on one day, and how many were lost.

    Counts all legs that leave in time and takes off those that fly back.
    """
    earliest, latest, ready = (landing.column(c).to_numpy() for c in ("earliest", "latest", "ready"))
    planned, left = (leaving.column(c).to_numpy() for c in ("planned", "left"))
    targets = leaving.column("target").unique()
    target = pc.index_in(leaving.column("target"), value_set=targets).to_numpy().astype(np.int64)
    source = pc.index_in(landing.column("source"), value_set=targets).fill_null(len(targets)).to_numpy().astype(np.int64)
    counts = []
    for leg, back in ((target * 0, source * 0), (target, source)):
        place = leg * DAY + planned
        order = np.argsort(place)
        first = np.searchsorted(place[order], back * DAY + earliest)
        last = np.searchsorted(place[order], back * DAY + latest, side="right")
        lost = _under_limit(left[order], last, ready) - _under_limit(left[order], first, ready)
        counts.append(((last - first).sum(), lost.sum()))
    (connections, lost), (returning, lost_returning) = counts
    airport = (landing if landing.num_rows else leaving).column("airport")[:1]
    return pa.table({"airport": airport, "connections": [connections - returning], "lost": [lost - lost_returning]})


def lost_connections(facts: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Planned connections per airport, and how many delays broke.

    A leg connects to those that leave its destination ``shortest`` to ``longest`` minutes
    after it lands, unless they fly back. Legs are filed by airport and day, a landing
    under each day on which a connection can leave. Connections are counted from sorted
    times, not listed, as their number grows with the square of the legs.
    """
    micros = lambda time: F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time)
    day = lambda time: F.floor(time / DAY)
    of_day = lambda time: time - F.col("day") * DAY
    landing = facts.select(
        F.col("destination").alias("airport"),
        F.col("origin").alias("source"),
        micros(_minutes_after(F.col("sched_arr_ts"), shortest)).alias("earliest"),
        micros(_minutes_after(F.col("sched_arr_ts"), longest)).alias("latest"),
        micros(_minutes_after(F.coalesce("actual_arr_ts", "sched_arr_ts"), shortest)).alias("ready"),
    ).where(F.col("earliest") <= F.col("latest"))
    landing = landing.withColumn("day", F.explode(F.sequence(day(F.col("earliest")), day(F.col("latest"))))).select(
        "airport", "day", "source", "ready",
        F.greatest(of_day(F.col("earliest")), F.lit(0)).alias("earliest"),
        F.least(of_day(F.col("latest")), F.lit(DAY - 1)).alias("latest"),
    )
    leaving = facts.where(F.col("sched_dep_ts").isNotNull()).select(
        F.col("origin").alias("airport"),
        F.col("destination").alias("target"),
        micros(F.col("sched_dep_ts")).alias("planned"),
        micros(F.coalesce("actual_dep_ts", "sched_dep_ts")).alias("left"),
    )
    leaving = leaving.withColumn("day", day(F.col("planned"))).withColumn("planned", of_day(F.col("planned")))
    counts = (
        landing.groupBy("airport", "day")
        .cogroup(leaving.groupBy("airport", "day"))
        .applyInArrow(_connections, "airport string, connections long, lost long")
    )
    connections, lost = F.sum("connections"), F.sum("lost")
    return counts.groupBy("airport").agg(
        connections.alias("connections"), lost.alias("lost"), rounded_ratio(100 * lost, connections, 5).alias("lost_pct")
    ).where("connections > 0")


def on_ground(legs: DataFrame) -> DataFrame:
    """How many aircraft stand at each airport: ``(airport, day, since, until, standing)`` for each stretch of a day without change.

    An aircraft stands from landing until it leaves the same airport. If its next leg
    starts elsewhere or earlier its place is unknown, and nothing is counted. Days
    without any aircraft are left out, so each day adds up by itself.
    """
    flown = legs.where(~is_blank("tail_num") & F.col("actual_dep_ts").isNotNull() & F.col("actual_arr_ts").isNotNull())
    order = Window.partitionBy("tail_num").orderBy("actual_dep_ts", "actual_arr_ts", "row_id")
    stays = flown.select(
        F.col("destination").alias("airport"),
        F.col("actual_arr_ts").alias("since"),
        F.lead("actual_dep_ts").over(order).alias("until"),
        F.lead("origin").over(order).alias("next_origin"),
    ).where((F.col("until") > F.col("since")) & (F.col("next_origin") == F.col("airport")))
    midnight = lambda day: day.cast("timestamp_ntz")
    last_day = F.to_date(F.col("until") - F.expr("INTERVAL '0.000001' SECOND"))
    days = stays.withColumn("day", F.explode(F.sequence(F.to_date("since"), last_day)))
    next_day = midnight(F.date_add("day", 1))
    changes = days.select(
        "airport",
        "day",
        F.explode(
            F.array(
                F.struct(F.greatest("since", midnight(F.col("day"))).alias("at"), F.lit(1).alias("change")),
                F.struct(F.least("until", next_day).alias("at"), F.lit(-1).alias("change")),
            )
        ).alias("e"),
    )
    moments = changes.groupBy("airport", "day", F.col("e.at").alias("since")).agg(F.sum("e.change").alias("change")).where("change <> 0")
    through = Window.partitionBy("airport", "day").orderBy("since")
    return moments.select(
        "airport", "day", "since", F.lead("since").over(through).alias("until"), F.sum("change").over(through).cast("int").alias("standing")
    ).where("standing > 0")


def ground_peaks(balance: DataFrame) -> DataFrame:
    """Per airport and day of ``on_ground`` the most aircraft at once, since when, and the minutes that all of them stood."""
    length = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until"))
    return balance.groupBy("airport", "day").agg(
        F.max("standing").alias("peak"),
        F.min_by("since", F.struct(-F.col("standing"), F.col("since"))).alias("peak_from"),
        (F.sum(F.col("standing") * length) / 60_000_000).alias("ground_min"),
    )
