"""Text checks: staging length limits and line trimming."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from punctual.schemas import LENGTH_LIMITS


def over_limit(column: str, limit: int | None = None) -> Column:
    """True when the value is longer than its limit once trailing spaces are cut.

    Excess made only of trailing spaces is allowed (it would be cut on store).
    Lengths count characters, not bytes. NULL never violates.
    """
    limit = LENGTH_LIMITS[column] if limit is None else limit
    return F.coalesce(F.length(F.rtrim(F.col(column))) > limit, F.lit(False))


def any_over_limit(columns: list[str] | None = None) -> Column:
    cols = list(LENGTH_LIMITS) if columns is None else columns
    return reduce(lambda a, b: a | b, [over_limit(c) for c in cols])


def strip_controls(c: Column) -> Column:
    """Remove characters with code point <= 32 (space, tab, CR...) from both ends."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def is_blank(column: str) -> Column:
    """NULL, empty or only spaces."""
    return F.coalesce(F.trim(F.col(column)) == "", F.lit(True))
