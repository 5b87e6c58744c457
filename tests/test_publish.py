"""A run that follows a stopped one, and streams that meet very late rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from punctual.plans.flights import staged_raw
from punctual.plans.transform import TransformJob
from punctual.schemas import STAGED_SCHEMA
from punctual.session import new_work_dir
from punctual.sources.tables import VersionedStore


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


def test_smaller_run_after_a_stopped_one_publishes_no_leftovers(spark, data_dir, monkeypatch):
    rows = staged_raw(spark, f"{data_dir}/sf0.001")
    first = [r[0] for r in rows.groupBy("load_id").agg(F.min("created_at").alias("at")).orderBy("at").limit(3).collect()]
    few = rows.where(F.col("load_id").isin(first))
    stopped = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "stopped")))
    with monkeypatch.context() as m:
        m.setattr(stopped.store, "publish", lambda version: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            stopped.run(rows)
    clean = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "clean")))
    stopped.run(few)
    clean.run(few)
    for table in ("facts", "route_kpi", "airport_kpi"):
        assert same(getattr(stopped, table)(), getattr(clean, table)())


def test_second_run_writes_and_reads_only_the_dates_it_touches(spark, data_dir):
    rows = staged_raw(spark, f"{data_dir}/sf0.001")
    day = rows.groupBy("flight_date").count().orderBy(F.desc("count"), "flight_date").first()["flight_date"]
    moved = rows.where(F.col("flight_date") == day).limit(1).withColumn("load_id", F.lit(-1).cast("long"))
    moved = moved.withColumn("created_at", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "dates")))
    first = job.run(rows)
    second = job.run(moved)
    for table in ("facts", "kpi_route", "kpi_airport"):
        assert job.store.written_parts(table, second) == [(second, f"flight_date={day}")]
    assert {d for _, d in job.store.parts(second)} == {d for _, d in job.store.parts(first)}
    whole = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "whole")))
    whole.run(rows.unionByName(moved))
    for table in ("facts", "route_kpi", "airport_kpi", "changes", "ledger"):
        assert same(getattr(job, table)(), getattr(whole, table)())


def staged_leg(i: int, staged: dt.datetime, day: dt.date = dt.date(2026, 1, 5)) -> tuple:
    """A made-up staged row."""
    values = {"row_id": i, "load_id": i, "flight_date": day, "airline": "AA", "flight_num": "1", "origin": "X", "destination": "Y", "created_at": staged}
    return tuple(values.get(name) for name in STAGED_SCHEMA.fieldNames())
