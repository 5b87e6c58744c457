"""How punctuality develops: delays of any two periods, changes of a route's level, and how sure a share is."""

from __future__ import annotations

import datetime as dt
import zlib
from decimal import Decimal
from heapq import heappush, heappushpop
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.delays import delay_or_zero, on_time_flag, on_time_pct, rounded_ratio
from punctual.functions.text import is_blank

Period = tuple[dt.date, dt.date]


def delay_counts(facts: DataFrame) -> DataFrame:
    """Legs per route, day and minute of departure delay: a summary of any size of data from which exact figures of any period follow."""
    return facts.groupBy("flight_date", "origin", "destination", delay_or_zero().alias("delay")).agg(F.count(F.lit(1)).alias("legs"))


def compare_periods(counts: DataFrame, before: Period, after: Period) -> DataFrame:
    """Flights, mean and 90th percentile of the departure delay per directed route in two periods, from ``delay_counts`` alone.

    First and last day belong to a period. Routes without a leg in either are left out.
    """

    def within(period: Period) -> Column:
        return F.col("flight_date").between(*map(F.lit, period))

    def figures(period: Period, name: str) -> list[Column]:
        legs = F.when(within(period), F.col("legs")).otherwise(0)
        return [
            F.sum(legs).alias(f"flights_{name}"),
            rounded_ratio(F.sum(F.col("delay") * legs), F.sum(legs)).alias(f"avg_dep_delay_{name}"),
            # Whole minutes give multiples of 0.1, so the cast only removes floating-point error.
            F.percentile(F.when(within(period), F.col("delay")), F.lit(0.9), legs).cast("decimal(10,2)").alias(f"p90_dep_delay_{name}"),
        ]

    used = counts.where(within(before) | within(after))
    return used.groupBy("origin", "destination").agg(*figures(before, "before"), *figures(after, "after"))


#: Fewest values of a stretch.
LEAST_DAYS = 7


def stretch_costs(values: list[int]) -> list[int]:
    """For each length from 1 on, the sum of distances of the first values from their median."""
    low: list[int] = []
    high: list[int] = []
    below = above = 0
    costs = []
    for value in values:
        # The larger half may have one value more, which is then the median.
        if len(high) > len(low):
            moved = heappushpop(high, value)
            heappush(low, -moved)
            above, below = above + value - moved, below + moved
        else:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            below, above = below + value - moved, above + moved
        costs.append(above - below - (high[0] if len(high) > len(low) else 0))
    return costs


def split_levels(values: list[int], least: int = LEAST_DAYS) -> list[int]:
    """Where the stretches of a series end that have the least total cost.

    A stretch costs the distances of its values from their median; each one after the
    first adds the mean distance over the whole series times the logarithm of its
    length. Between equal totals fewer stretches win, then the earlier first difference.
    """
    n = len(values)
    fee = stretch_costs(values)[-1] / n * log(n)
    best: dict[int, tuple[float, int, int, int]] = {n: (0.0, 0, 0, n)}
    for start in range(n - least, -1, -1):
        options = []
        for size, cost in enumerate(stretch_costs(values[start:]), 1):
            if size >= least and start + size in best:
                _, count, rest, _ = best[start + size]
                options.append((cost + rest + count * fee, count + 1, cost + rest, start + size))
        if options:
            total, count, cost, end = min(options, key=lambda o: (o[0], o[1], o[3]))
            best[start] = (total, count, cost, end)
    ends, at = [], 0
    while at < n:
        at = best[at][3] if 0 in best else n
        ends.append(at)
    return ends


def delay_levels(route_kpi: DataFrame) -> DataFrame:
    """Stretches of days over which a route's mean departure delay kept its level, with the level (their median).

    A task handles one route, which has a value per day.
    """

    def split(part: pa.Table) -> pa.Table:
        rows = sorted(zip(*(part.column(c).to_pylist() for c in ("flight_date", "avg_dep_delay_min", "route"))))
        values = [int(value * 100) for _, value, _ in rows]
        out, start = [], 0
        for end in split_levels(values):
            own = sorted(values[start:end])
            level = Decimal(own[(end - start - 1) // 2] + own[(end - start) // 2]) / 200
            out.append((rows[0][2], rows[start][0], rows[end - 1][0], end - start, level))
            start = end
        kinds = [pa.string(), pa.date32(), pa.date32(), pa.int32(), pa.decimal128(12, 3)]
        return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out), kinds)], names=["route", "from_date", "to_date", "days", "level"])

    series = route_kpi.select("route", "flight_date", "avg_dep_delay_min")
    return series.groupBy("route").applyInArrow(split, "route string, from_date date, to_date date, days int, level decimal(12,3)")


#: Resamples of an airport's month, and the fewest units for which a range is given.
RESAMPLES = 4000
LEAST_UNITS = 30


def on_time_ranges(legs: DataFrame) -> DataFrame:
    """Monthly on-time share per airport with the range in which it could lie by chance (95%).

    Delays pass on within an aircraft's day, so its legs from an airport are drawn
    together; ``legs`` are facts with ``tail_num``, and one without an aircraft stands
    alone. Units with equal numbers of legs and of punctual ones are the same to the
    share, so an airport's month is resampled from how many there are of each kind,
    which stays small for any number of legs.
    """
    place = [F.date_format("flight_date", "yyyy-MM").alias("month"), F.col("origin").alias("airport")]
    punctual = on_time_flag()
    known = legs.where(~is_blank("tail_num")).groupBy(*place, "tail_num", "flight_date").agg(F.count(F.lit(1)).alias("legs"), F.sum(punctual).alias("punctual"))
    alone = legs.where(is_blank("tail_num")).select(*place, F.lit(1).cast("long").alias("legs"), punctual.cast("long").alias("punctual"))
    units = known.select("month", "airport", "legs", "punctual").unionAll(alone)
    kinds = units.groupBy("month", "airport", "legs", "punctual").agg(F.count(F.lit(1)).alias("units"))

    def resample(part: pa.Table) -> pa.Table:
        month, airport = (part.column(c)[0].as_py() for c in ("month", "airport"))
        rows = np.array(sorted(zip(*(part.column(c).to_pylist() for c in ("legs", "punctual", "units")))))
        total, low, high = int(rows[:, 2].sum()), None, None
        if total >= LEAST_UNITS:
            draw = np.random.default_rng(zlib.crc32(f"{month} {airport}".encode()))
            drawn = draw.multinomial(total, rows[:, 2] / total, RESAMPLES)
            low, high = np.quantile(100 * (drawn @ rows[:, 1]) / (drawn @ rows[:, 0]), [0.025, 0.975]).tolist()
        columns = [[month], [airport], [total], pa.array([low], pa.float64()), pa.array([high], pa.float64())]
        return pa.table(columns, names=["month", "airport", "units", "low_pct", "high_pct"])

    ranges = kinds.groupBy("month", "airport").applyInArrow(resample, "month string, airport string, units long, low_pct double, high_pct double")
    shares = legs.groupBy(*place).agg(F.count(F.lit(1)).alias("flights"), on_time_pct().alias("on_time_pct"))
    return shares.join(ranges, ["month", "airport"])
