"""Jobs that explain or repair the load history, each a function of (spark, data_dir).

``data_dir`` holds ``staged_legs.parquet`` and, for single jobs, ``past_uploads.parquet``
or the upload inbox. Repairs publish facts and both KPI tables together as a table
store of their own and return the legs they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.operators import history
from punctual.operators.facts import accepted_rows, build_facts
from punctual.operators.loads import load_decisions
from punctual.plans.flights import staged_raw
from punctual.plans.ingest import history_with_uploads
from punctual.plans.transform import TransformJob, fold_loads
from punctual.session import new_work_dir, stored_table
from punctual.sources.tables import VersionedStore, write_by_date


def airport_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value the airport on-time KPI has held, so that a figure served earlier can be explained."""
    folded = fold_loads(staged_raw(spark, data_dir))
    out = new_work_dir(spark, "airport-kpi-history")
    write_by_date(history.airport_kpi_history(folded.versions, folded.decisions), out, ["airport"])
    return spark.read.parquet(out).select(
        "flight_date", "airport", "load_id", "valid_from", "valid_to", "flights", "on_time_pct"
    )


def kpi_settling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long to wait before a day's on-time figures can be trusted."""
    return history.settling_time(airport_kpi_history(spark, data_dir))


def feed_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a flight is missing between days it flew, and how many the waiting uploads deliver."""
    job, before = history_with_uploads(spark, data_dir)
    return history.flight_gaps(job.facts(before), job.facts())


def upload_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past uploads traced through staging to the facts."""
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    past = spark.read.parquet(f"{data_dir.rstrip('/')}/past_uploads.parquet")
    return history.upload_lineage(past, decisions, accepted_rows(rows, decisions))


def _published(spark: SparkSession, rows: DataFrame) -> TransformJob:
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "tables")))
    job.run(rows)
    return job


def load_withdrawal(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Undo a load: publish the tables as if it had never been staged, and list the legs that change.

    All other loads are judged anew. By default the largest accepted load is withdrawn.
    """
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    if load_id is None:
        largest = F.max_by("load_id", F.struct("rows", -F.col("load_id")))
        load_id = decisions.where("accepted").agg(largest).first()[0]
    restored = _published(spark, rows.where(~F.col("load_id").eqNullSafe(F.lit(load_id))))
    return history.fact_differences(build_facts(rows, decisions), restored.facts())


def rejected_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the good rows of rejected loads, and list the legs whose facts this changes.

    The rows set aside are written with their faults beside the recovered tables.
    """
    rows = staged_raw(spark, data_dir)
    decisions = stored_table(load_decisions(rows))
    out = new_work_dir(spark, "set-aside")
    history.offending_rows(rows, decisions).write.mode("overwrite").parquet(out)
    aside = spark.read.parquet(out).select("row_id")
    # A load keeps its place in the order, even if its earliest row is set aside.
    good = (
        rows.join(aside, "row_id", "left_anti")
        .join(decisions.select("load_id", "loaded_at"), "load_id")
        .withColumn("created_at", F.col("loaded_at"))
        .select(*rows.columns)
    )
    return history.fact_differences(build_facts(rows, decisions), _published(spark, stored_table(good)).facts())
