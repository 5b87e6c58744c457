"""Helpers for intermediate tables, row keys and order positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import cut_lineage, new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared folder and read it back.

    The written table survives lost executors and keeps generated columns fixed.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_row_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` as a stored table with a unique long ``key`` per row, also for repeated rows."""
    return stored(df.withColumn(key, F.monotonically_increasing_id()), name)


def with_position(df: DataFrame, order: list[Column], position: str) -> DataFrame:
    """Adds the zero-based place of each row in ``order`` over the whole table.

    Rows are range-partitioned and sorted; only one count per partition is
    gathered to turn places inside partitions into places overall.
    """
    local, part, before = (free_name(df, x) for x in ("_local", "_part", "_before"))
    rows = cut_lineage(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn(local, F.monotonically_increasing_id())
        .withColumn(part, F.shiftrightunsigned(local, 33))
    )
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = (
        rows.groupBy(part)
        .agg(F.count("*").alias(before))
        .withColumn(before, F.coalesce(F.sum(before).over(earlier), F.lit(0)))
    )
    place = F.col(before) + F.col(local).bitwiseAND((1 << 33) - 1)
    return rows.join(counts, part).withColumn(position, place).drop(local, part, before)


#: Keys that are sent to every task apart from a join, as each has more than this share of the rows.
HOT_SHARE = 1 / 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of a stored table with one row per value of ``key``, whose number of rows is in ``size``.

    Values with very many rows would send them all to one task. There are fewer than
    ``1 / HOT_SHARE`` of them, so their groups go to the rows instead.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = F.broadcast(groups.where(F.col(size) > total * HOT_SHARE))
    cold = groups.where(F.col(size) <= total * HOT_SHARE)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(cold, key))
