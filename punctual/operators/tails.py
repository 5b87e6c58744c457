"""Aircraft views: latest leg versions with tail numbers, rotations and utilisation.

The fact table drops the tail number, so these jobs read the latest staged
version of every leg. Windows run per (tail_num, flight_date): one aircraft's
legs of one day, a group bounded by how many legs an aircraft can fly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import dep_delay_minutes, minutes_between
from punctual.schemas import LEG_KEY, TIMESTAMPS


def latest_leg_versions(rows: DataFrame) -> DataFrame:
    """Per leg key the most recently staged row (ties by larger row_id), any load."""
    keep = ["row_id", "load_id", *TIMESTAMPS, "tail_num"]
    latest = rows.groupBy(*LEG_KEY).agg(
        F.max_by(F.struct(*keep), F.struct("created_at", "row_id")).alias("v")
    )
    return latest.select(*LEG_KEY, *[F.col(f"v.{c}").alias(c) for c in keep])


def _with_tail(legs: DataFrame) -> DataFrame:
    return legs.where(F.col("tail_num").isNotNull() & (F.col("tail_num") != ""))


def _rotation_window() -> Window:
    return Window.partitionBy("tail_num", "flight_date").orderBy(
        "sched_dep_ts", "flight_num", "airline", "origin", "destination"
    )


def _turns(legs: DataFrame) -> DataFrame:
    """Each leg after an aircraft's first of the day, with the leg before it as ``prev_`` columns."""
    w = _rotation_window()
    prev = ("flight_num", "destination", "sched_arr_ts", "actual_arr_ts")
    return (
        _with_tail(legs)
        .where(F.col("sched_dep_ts").isNotNull())
        .select(
            "tail_num", "flight_date", "airline", "flight_num", "origin", "destination",
            "sched_dep_ts", "actual_dep_ts",
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in prev],
            F.row_number().over(w).alias("pos"),
        )
        .where(F.col("pos") > 1)
        .withColumn("prev_arr_delay_min", minutes_between("prev_sched_arr_ts", "prev_actual_arr_ts"))
        .withColumn("dep_delay_min", dep_delay_minutes())
    )


def rotation_pairs(legs: DataFrame) -> DataFrame:
    """Each leg paired with the same aircraft's previous leg that day."""
    return _turns(legs).select(
        "tail_num", "flight_date", "airline", "flight_num", "origin", "destination",
        "prev_flight_num",
        "prev_arr_delay_min",
        minutes_between("prev_actual_arr_ts", "sched_dep_ts").alias("turn_min"),
        "dep_delay_min",
    )


def turn_buffer_by_airport(legs: DataFrame) -> DataFrame:
    """Per airport, the median scheduled turn time and the share of all knock-on delay.

    A turn counts where the aircraft leaves from the airport it arrived at. Its
    knock-on delay is what the late arrival and the late departure have in common.
    """
    scheduled = F.timestamp_diff("MICROSECOND", "prev_sched_arr_ts", "sched_dep_ts") / 60_000_000
    arrival, departure = F.col("prev_arr_delay_min"), F.col("dep_delay_min")
    knock_on = F.when((arrival > 0) & (departure > 0), F.least(arrival, departure)).otherwise(0)
    per_airport = (
        _turns(legs)
        .where(F.col("prev_destination") == F.col("origin"))
        .groupBy(F.col("origin").alias("airport"))
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.percentile(scheduled, F.lit(0.5)).alias("median_turn_min"),
            F.sum(knock_on).alias("knock_on_min"),
        )
    )
    # One row per airport is left here, so the total fits one task.
    total = F.sum("knock_on_min").over(Window.partitionBy())
    return per_airport.withColumn("knock_on_share", F.col("knock_on_min") / F.when(total != 0, total))


def daily_utilization(legs: DataFrame) -> DataFrame:
    """Legs and airborne block minutes per aircraft and day."""
    timed = F.col("actual_dep_ts").isNotNull() & F.col("actual_arr_ts").isNotNull()
    micros = F.when(timed, F.timestamp_diff("MICROSECOND", "actual_dep_ts", "actual_arr_ts"))
    total = F.coalesce(F.sum(micros), F.lit(0))
    block = F.round(total.cast("decimal(30,0)") / F.lit(60_000_000).cast("decimal(10,0)"), 0).cast("long")
    return (
        _with_tail(legs)
        .groupBy("tail_num", "flight_date")
        .agg(
            F.count(F.lit(1)).cast("int").alias("legs"),
            F.count_if(timed).cast("int").alias("timed_legs"),
            block.alias("block_min"),
        )
    )


def approx_distinct_tails(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct aircraft per origin and day.

    The sketch has a fixed size per group, so the cost does not grow with
    the number of aircraft; ``rsd`` is the relative standard deviation.
    """
    return (
        _with_tail(legs)
        .groupBy("origin", "flight_date")
        .agg(F.approx_count_distinct("tail_num", rsd).alias("approx_tails"))
    )


def delay_propagation(legs: DataFrame) -> DataFrame:
    """Attribute each leg's departure delay to its aircraft's late inbound arrival.

    For each leg after the first of an aircraft's day, ``inbound_late_min``
    is how long after this leg's scheduled departure the previous leg
    actually arrived (0 if it arrived in time); ``knock_on_min`` is the part
    of this leg's departure delay that this explains. Consecutive legs with
    knock-on delay form a chain: ``chain_no`` numbers the chains of the day,
    ``chain_pos`` is the position inside it and ``root_flight_num`` is the
    leg whose own delay started it.
    """
    w = _rotation_window()
    pairs = (
        _with_tail(legs)
        .where(F.col("sched_dep_ts").isNotNull())
        .select(
            "tail_num", "flight_date", "airline", "flight_num", "origin", "destination",
            "sched_dep_ts",
            minutes_between("sched_dep_ts", "actual_dep_ts").alias("dep_delay_min"),
            F.lag("actual_arr_ts").over(w).alias("prev_actual_arr_ts"),
        )
        .withColumn(
            "inbound_late_min",
            F.greatest(F.coalesce(minutes_between("sched_dep_ts", "prev_actual_arr_ts"), F.lit(0)), F.lit(0)),
        )
        .withColumn(
            "knock_on_min",
            F.greatest(F.least(F.coalesce("dep_delay_min", F.lit(0)), F.col("inbound_late_min")), F.lit(0)),
        )
    )
    starts = F.when(F.col("knock_on_min") == 0, 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    chained = pairs.withColumn("chain_no", F.sum(starts).over(running))
    cw = Window.partitionBy("tail_num", "flight_date", "chain_no").orderBy(
        "sched_dep_ts", "flight_num", "airline", "origin", "destination"
    )
    return chained.select(
        "tail_num", "flight_date", "airline", "flight_num", "origin", "destination",
        "dep_delay_min", "inbound_late_min", "knock_on_min",
        F.col("chain_no").cast("int").alias("chain_no"),
        F.row_number().over(cw).cast("int").alias("chain_pos"),
        F.first("flight_num").over(cw).alias("root_flight_num"),
    )
