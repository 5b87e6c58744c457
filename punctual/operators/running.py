"""Running maxima over groups that may hold very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_max(rows: DataFrame, keys: list[str], block: str, order: list[str], value: str, name: str, current: bool = True) -> DataFrame:
    """Adds the greatest ``value`` among the rows so far of the same ``keys`` as ``name``; the row itself counts if ``current``.

    Rows are ordered within their ``block``, such as a day, and from earlier blocks only
    the greatest value is carried on, so no task holds all rows of a key. Keys and
    blocks must not be null.
    """
    so_far = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(*keys, block).agg(F.max(value).alias("_most")).select(*keys, block, F.max("_most").over(earlier).alias("_carried"))
    own = rows.withColumn("_own", F.max(value).over(so_far))
    return own.join(carried, [*keys, block]).withColumn(name, F.greatest("_own", "_carried")).drop("_own", "_carried")
