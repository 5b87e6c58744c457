"""The leg fact table: one row per leg key with its latest accepted version.

Applying loads one after another with a key-based upsert that replaces all
four timestamps is the same as keeping, for every leg key, the row of the
last accepted load that holds it. That is one grouped aggregation over the
accepted rows, so the whole staged history is folded in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.functions.delays import arr_delay_minutes, dep_delay_minutes
from punctual.schemas import FACT_COLUMNS, LEG_KEY, TIMESTAMPS


def with_delays(legs: DataFrame) -> DataFrame:
    """Add ``dep_delay_min`` and ``arr_delay_min`` and keep the fact columns."""
    return legs.select(
        *LEG_KEY, *TIMESTAMPS,
        dep_delay_minutes().alias("dep_delay_min"),
        arr_delay_minutes().alias("arr_delay_min"),
    )


def latest_per_key(versions: DataFrame, order: str = "seq", dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """For each leg key, the version with the largest ``order``, all columns kept.

    Most legs have few versions, so hash tables of them would hold nearly every row
    of a task. Sorting takes less memory and can spill. Versions that are already dealt by
    columns that follow from the leg key aren't shuffled again if ``dealt_by`` names those.
    """
    leg = [*dealt_by, *(c for c in LEG_KEY if c not in dealt_by)]
    later = F.lead(F.lit(True)).over(Window.partitionBy(*leg).orderBy(order))
    return versions.withColumn("outdated", later).where(F.col("outdated").isNull()).drop("outdated")


def accepted_rows(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Staged rows of accepted loads, tagged with the load's apply order ``seq``.

    Copies of a row may remain: inside an accepted load a leg has one row, so
    its copies carry the same values and the latest-version pick is unchanged.
    """
    accepted = decisions.where("accepted").select("load_id", "seq")
    return rows.join(accepted, "load_id")


def build_facts(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """Final fact table after applying every accepted load in order."""
    return with_delays(latest_per_key(accepted_rows(rows, decisions))).select(*FACT_COLUMNS)


def upsert(facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Apply one batch (one row per leg key) to a fact table.

    New legs are inserted; existing legs get the batch's four timestamps and
    delays, NULLs included; all other facts are kept. Replacing every non-key
    column makes the upsert an anti join plus a union.
    """
    batch_facts = with_delays(batch)
    kept = facts.join(batch_facts.select(*LEG_KEY), LEG_KEY, "left_anti")
    return kept.select(*FACT_COLUMNS).unionByName(batch_facts.select(*FACT_COLUMNS))


def facts_with_source(rows: DataFrame, decisions: DataFrame) -> DataFrame:
    """The fact table with ``tail_num``, ``row_id`` and load order ``seq`` of the staged row that last wrote each leg."""
    legs = latest_per_key(accepted_rows(rows, decisions).select(*LEG_KEY, *TIMESTAMPS, "tail_num", "row_id", "seq"))
    return legs.withColumn("dep_delay_min", dep_delay_minutes()).withColumn("arr_delay_min", arr_delay_minutes())
