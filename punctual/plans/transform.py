"""The transform job: fold staged loads into the fact and KPI tables.

A run takes every staged load not yet recorded in the ledger, validates the
loads in apply order (see :mod:`punctual.operators.loads`), merges the
accepted ones into the fact table, rebuilds both daily KPI tables and
publishes all tables together as a new version (see
:mod:`punctual.sources.tables`). The ledger records each load once with its
outcome, so a stopped job rerun on the same input applies exactly the loads
it had not applied yet, and a half-published run is rewritten harmlessly.

Folding many loads in one run gives the same tables as running the transform
once per load, because a leg's final state is its last accepted version and
both KPI tables are functions of the final facts. The run report still lists
every load with its outcome and the table sizes after it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from punctual.operators.changes import (
    cumulative_key_counts,
    fact_change_rows,
    leg_versions,
)
from punctual.operators.facts import accepted_rows, latest_per_key, with_delays
from punctual.operators.kpis import airport_day_kpi, route_day_kpi
from punctual.operators.loads import load_decisions
from punctual.schemas import (
    AIRPORT_KPI_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    LEG_KEY,
    ROUTE_KPI_SCHEMA,
)
from punctual.session import stored_table
from punctual.sources.tables import VersionedStore, date_folders, deal_by_date, write_by_date, write_dealt

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("run_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

RUN_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("run_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("fact_rows", T.LongType()),
        T.StructField("route_kpi_rows", T.LongType()),
        T.StructField("airport_kpi_rows", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("version", T.IntegerType()),
    ]
)

CHANGE_SCHEMA = T.StructType(
    [FACT_SCHEMA[c] for c in LEG_KEY]
    + [
        T.StructField("load_id", T.LongType()),
        T.StructField("change", T.StringType()),
        T.StructField("delay_changed", T.BooleanType()),
    ]
)


STEP_SCHEMA = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("step", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
    ]
)


@dataclass
class Folded:
    """Result of folding a set of loads onto a (possibly empty) fact table."""

    decisions: DataFrame  # load_id, seq, loaded_at, rows, repeated_keys, too_long, label_clash, accepted
    versions: DataFrame  # every leg version, prior facts as seq 0


def fold_loads(rows: DataFrame, prior_facts: DataFrame | None = None) -> Folded:
    """Validate ``rows`` (distinct staged rows) by load and fold them onto ``prior_facts``."""
    decisions = stored_table(load_decisions(rows, prior_facts))
    return Folded(decisions, leg_versions(prior_facts, accepted_rows(rows, decisions)))


def run_report(folded: Folded, run_offset: int = 0, duration_ms: int | None = None,
               base_counts: tuple[int, int] = (0, 0)) -> DataFrame:
    """One row per load: run order, outcome, rows merged and KPI sizes after it.

    ``base_counts`` are KPI rows (route, airport) on dates the loads do not touch.
    """
    counts = cumulative_key_counts(folded.versions, folded.decisions)
    ok = F.col("accepted")
    return (
        folded.decisions.join(counts, "seq", "left")
        .select(
            "load_id",
            (F.col("seq") + F.lit(run_offset)).cast("int").alias("run_order"),
            F.when(ok, "success").otherwise("failed").alias("status"),
            F.when(ok, F.col("rows")).cast("long").alias("fact_rows"),
            F.when(ok, F.col("route_kpi_rows") + F.lit(base_counts[0])).cast("long").alias("route_kpi_rows"),
            F.when(ok, F.col("airport_kpi_rows") + F.lit(base_counts[1])).cast("long").alias("airport_kpi_rows"),
            F.lit(duration_ms).cast("long").alias("duration_ms"),
        )
    )


class TransformJob:
    """Applies pending staged loads to a :class:`VersionedStore` of tables.

    ``steps`` collects (step, rows, duration_ms) of the last run: the rows a
    step wrote (-1 where a step writes no table) and how long it took. The
    log is also published with the run's tables as ``steps``. In the step log and
    the run report, ``version`` names the run. ``folded`` holds what the last run
    applied, None if nothing was pending.
    """

    def __init__(self, spark: SparkSession, store: VersionedStore):
        self.spark = spark
        self.store = store
        self.steps: list[tuple[str, int, int]] = []
        self.folded: Folded | None = None
        self._mark = time.monotonic()

    def _step(self, name: str, rows: int = -1) -> None:
        now = time.monotonic()
        self.steps.append((name, rows, int((now - self._mark) * 1000)))
        self._mark = now

    def bootstrap(self) -> int:
        """Publish empty tables as version 0 if nothing is published yet.

        Readers then get empty tables with the right schemas before the first
        load. Returns the current version.
        """
        current = self.store.current()
        if current is not None:
            return current
        base = self.store.version_path(0)
        for name, schema in {"ledger": LEDGER_SCHEMA, "runs": RUN_REPORT_SCHEMA}.items():
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{base}/{name}")
        for name, schema in {"changes": CHANGE_SCHEMA, "steps": STEP_SCHEMA}.items():
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.store.part_path(name, 0))
        self.store.save_parts(0, [])
        self.store.publish(0)
        return 0

    def step_log(self, version: int | None = None) -> DataFrame:
        """Steps of every run up to ``version``."""
        return self._of_all_runs("steps", STEP_SCHEMA, version)

    def _of_all_runs(self, name: str, schema: T.StructType, version: int | None) -> DataFrame:
        """A table to which each run adds a part of its own."""
        published = [v for v in self.store.published_versions() if version is None or v <= version]
        return self.spark.read.schema(schema).parquet(*[self.store.part_path(name, v) for v in published])

    def facts(self, version: int | None = None) -> DataFrame:
        return self.store.read_parts("facts", FACT_SCHEMA, self.store.parts(version))

    def route_kpi(self, version: int | None = None) -> DataFrame:
        return self.store.read_parts("kpi_route", ROUTE_KPI_SCHEMA, self.store.parts(version))

    def airport_kpi(self, version: int | None = None) -> DataFrame:
        return self.store.read_parts("kpi_airport", AIRPORT_KPI_SCHEMA, self.store.parts(version))

    def ledger(self, version: int | None = None) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.store.table_path("ledger", version))

    def runs(self, version: int | None = None) -> DataFrame:
        return self.spark.read.schema(RUN_REPORT_SCHEMA).parquet(self.store.table_path("runs", version))

    def changes(self, version: int | None = None) -> DataFrame:
        """Change rows of every run up to ``version``."""
        return self._of_all_runs("changes", CHANGE_SCHEMA, version)

    def run(self, rows: DataFrame) -> int:
        """Apply every load of ``rows`` missing from the ledger; publish one version.

        Returns the published version, or the current one if nothing was pending
        (version 0 with empty tables in a new store).
        """
        started = self._mark = time.monotonic()
        self.steps = []
        self.folded = None
        current = self.store.current()
        parts: list[tuple[int, str]] = []
        offset = 0
        ledger = None
        pending = rows
        if current is not None:
            ledger = self.ledger(current)
            parts = self.store.parts(current)
            pending = rows.join(ledger.select("load_id"), "load_id", "left_anti")
            offset = ledger.agg(F.max("run_order")).first()[0] or 0
        # The pending rows are not materialised: every consumer reads only the
        # columns it needs from the Parquet input, which costs less than
        # writing and re-reading all columns of the input.
        if pending.isEmpty():
            return self.bootstrap()
        self._step("pending_loads")
        # Only the flight dates the pending loads touch can change: the leg key
        # and both KPI keys contain the date, and label clashes are per date.
        touched = date_folders(pending)
        kept = [part for part in parts if part[1] not in touched]
        prior = None
        if current is not None:
            prior = self.store.read_parts("facts", FACT_SCHEMA, [part for part in parts if part[1] in touched])
        folded = fold_loads(pending, prior)
        self._step("validate_loads")
        target = 1 if current is None else current + 1
        base = self.store.version_path(target)
        seq_to_load = folded.decisions.select("seq", "load_id")
        hint = folded.decisions.agg(F.sum("rows")).first()[0] or 0
        if prior is not None:
            hint += prior.count()
        # Versions are dealt as the table is filed, so the facts needn't be shuffled again to be written.
        dealt = deal_by_date(folded.versions, LEG_KEY, rows_hint=hint, dates_hint=len(touched))
        latest = with_delays(latest_per_key(dealt, dealt_by=("flight_date", "bucket")))
        write_dealt(latest.select(*FACT_COLUMNS), self.store.part_path("facts", target))
        merged = folded.decisions.where("accepted").agg(F.sum("rows")).first()[0] or 0
        self._step("refresh_fact", merged)
        written = self.store.written_parts("facts", target)
        facts = self.store.read_parts("facts", FACT_SCHEMA, written)
        for name, kpi, key, schema, step in (
            ("kpi_route", route_day_kpi, "route", ROUTE_KPI_SCHEMA, "kpi_delay_by_route_day"),
            ("kpi_airport", airport_day_kpi, "airport", AIRPORT_KPI_SCHEMA, "kpi_on_time_by_airport_day"),
        ):
            write_by_date(kpi(facts), self.store.part_path(name, target), [key])
            self._step(step, self.store.read_parts(name, schema, written).count())
        self.store.save_parts(target, kept + written)
        changes = (
            fact_change_rows(folded.versions)
            .join(seq_to_load, "seq")
            .select(*LEG_KEY, "load_id", "change", "delay_changed")
        )
        changes.write.mode("overwrite").parquet(self.store.part_path("changes", target))
        self._step("change_rows")
        new_ledger = folded.decisions.select(
            "load_id",
            (F.col("seq") + F.lit(offset)).cast("int").alias("run_order"),
            F.when(F.col("accepted"), "success").otherwise("failed").alias("status"),
        )
        if ledger is not None:
            new_ledger = ledger.unionByName(new_ledger)
        new_ledger.coalesce(1).write.mode("overwrite").parquet(f"{base}/ledger")
        elapsed = int((time.monotonic() - started) * 1000)
        base_counts = tuple(
            self.store.read_parts(name, schema, kept).count()
            for name, schema in (("kpi_route", ROUTE_KPI_SCHEMA), ("kpi_airport", AIRPORT_KPI_SCHEMA))
        )
        report = run_report(folded, offset, elapsed, base_counts).withColumn("version", F.lit(target))
        if current is not None:
            report = self.runs(current).unionByName(report)
        report.coalesce(1).write.mode("overwrite").parquet(f"{base}/runs")
        self._step("publish")
        self.spark.createDataFrame(
            [(target, name, rows, ms) for name, rows, ms in self.steps], STEP_SCHEMA
        ).coalesce(1).write.mode("overwrite").parquet(self.store.part_path("steps", target))
        self.store.publish(target)
        self.folded = folded
        return target
