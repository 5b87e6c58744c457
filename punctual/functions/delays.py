"""Column expressions for delays and the rounded KPI figures.

All arithmetic stays in exact integers or decimals, so results do not depend
on floating-point rounding; everything is a built-in expression and compiles
into whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.schemas import ON_TIME_MINUTES

_MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded half away from zero.

    Wall-clock difference of two zone-less timestamps, microseconds included:
    30 s gives 1, 29 s gives 0, -30 s gives -1. NULL if either side is NULL.
    """
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    minutes = micros.cast("decimal(20,0)") / F.lit(_MICROS_PER_MINUTE).cast("decimal(10,0)")
    return F.round(minutes, 0).cast("int")


def dep_delay_minutes() -> Column:
    return minutes_between("sched_dep_ts", "actual_dep_ts")


def arr_delay_minutes() -> Column:
    return minutes_between("sched_arr_ts", "actual_arr_ts")


def delay_or_zero(c: Column | str = "dep_delay_min") -> Column:
    """A missing delay counts as zero minutes, hence as on time."""
    return F.coalesce(_col(c), F.lit(0))


def on_time_flag(c: Column | str = "dep_delay_min") -> Column:
    """1 when the departure delay (missing as 0) is at most 15 minutes."""
    return F.when(delay_or_zero(c) <= ON_TIME_MINUTES, 1).otherwise(0)


def route_label(origin: Column | str = "origin", destination: Column | str = "destination") -> Column:
    """Directed route label: origin, a hyphen, destination."""
    return F.concat(_col(origin), F.lit("-"), _col(destination))


def rounded_ratio(numerator: Column, denominator: Column, precision: int = 10) -> Column:
    """numerator / denominator as decimal(precision, 2), halves away from zero.

    Both inputs are integers; the quotient is taken in decimal arithmetic, so a
    mean is rounded once, never twice. NULL when the denominator is 0.
    """
    den = F.when(denominator != 0, denominator)
    q = numerator.cast("decimal(20,0)") / den.cast("decimal(20,0)")
    return F.round(q, 2).cast(f"decimal({precision},2)")


def mean_2dp(values: Column, precision: int = 10) -> Column:
    """Exact mean of non-NULL integer values, to two decimals."""
    return rounded_ratio(F.sum(values), F.count(values), precision)


def on_time_pct(delay: Column | str = "dep_delay_min") -> Column:
    """Share of legs (missing delay as 0) departing within 15 minutes, in percent."""
    d = delay_or_zero(delay)
    return rounded_ratio(F.count_if(d <= ON_TIME_MINUTES) * 100, F.count(F.lit(1)), 5)


def p90_2dp(values: Column, precision: int = 10) -> Column:
    """Exact interpolated 90th percentile, to two decimals.

    Position 0.9 x (n - 1) in sorted order with linear interpolation. For
    whole-minute inputs the true value is a multiple of 0.1, so casting the
    double result to two decimals removes any floating-point error.
    """
    return F.percentile(values, F.lit(0.9)).cast(f"decimal({precision},2)")
