"""The fact build and its KPI tables against a brute-force load-by-load replay."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from replay import KEY, airport_kpi, facts_frame, replay, route_kpi

from punctual.operators.facts import build_facts
from punctual.operators.loads import load_checks, load_decisions
from punctual.plans import flights
from punctual.plans.transform import TransformJob
from punctual.schemas import STAGED_SCHEMA
from punctual.session import cut_lineage, new_work_dir
from punctual.sources.staged import distinct_rows, load_sequence
from punctual.sources.tables import VersionedStore

TS = ["sched_dep_ts", "actual_dep_ts", "sched_arr_ts", "actual_arr_ts", "dep_delay_min", "arr_delay_min"]


def _same_facts(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    assert len(got) == len(exp)
    m = got.merge(exp, on=KEY, how="outer", suffixes=("_g", "_e"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in TS:
        a, b = m[f"{c}_g"], m[f"{c}_e"]
        assert ((a == b) | (a.isna() & b.isna())).all(), c


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def history(request, spark, data_dir):
    folder = f"{data_dir}/{request.param}" if request.param != "odd" else f"{data_dir}/odd"
    staged = spark.read.parquet(f"{folder}/staged_legs.parquet")
    facts, decisions = replay(staged.toPandas())
    return folder, facts_frame(facts), decisions


def test_fact_build_matches_replay(spark, history):
    folder, expected, decisions = history
    got = flights.fact_leg_build(spark, folder).toPandas()
    _same_facts(got, expected)


def test_load_verdicts_match_replay(spark, history):
    folder, _, decisions = history
    report = {r["load_id"]: r for r in flights.load_validation_report(spark, folder).collect()}
    for load_id, ok, rows in decisions:
        assert report[load_id]["accepted"] == ok
        assert report[load_id]["rows"] == rows


def test_route_and_airport_tables_match_replay(spark, history):
    folder, expected, _ = history
    job = flights.published_build(spark, folder)
    want_r, want_a = route_kpi(expected), airport_kpi(expected)
    got_r = {(r["flight_date"], r["route"]): (r["flights"], r["avg_dep_delay_min"], r["p90_dep_delay_min"])
             for r in job.route_kpi().collect()}
    got_a = {(r["flight_date"], r["airport"]): (r["flights"], r["on_time_pct"]) for r in job.airport_kpi().collect()}
    assert got_r == want_r
    assert got_a == want_a


def test_run_report_counts(spark, history):
    folder, _, decisions = history
    runs = flights.published_build(spark, folder).runs().orderBy("run_order").collect()
    assert [r["load_id"] for r in runs] == [d[0] for d in decisions]
    for r, (_, ok, rows) in zip(runs, decisions):
        assert r["status"] == ("success" if ok else "failed")
        assert r["fact_rows"] == (rows if ok else None)
    final = [r for r in runs if r["status"] == "success"][-1]
    job = flights.published_build(spark, folder)
    assert final["route_kpi_rows"] == job.route_kpi().count()
    assert final["airport_kpi_rows"] == job.airport_kpi().count()


def test_kpis_account_for_every_leg(spark, data_dir):
    rec = flights.kpi_reconciliation(spark, f"{data_dir}/sf0.001")
    assert rec.where(~F.col("balanced")).count() == 0


def _staged(spark, rows):
    return spark.createDataFrame(rows, STAGED_SCHEMA)


def _row(row_id, load, day, airline, num, o, d, created, dep=None):
    sched = dt.datetime.combine(day, dt.time(8, 0))
    actual = None if dep is None else sched + dt.timedelta(minutes=dep)
    return (row_id, load, day, airline, num, o, d, sched, actual, sched + dt.timedelta(hours=2), None, "N1", created)


def test_label_clash_across_loads_is_resolved_in_order(spark):
    # Made-up loads: A is rejected for a repeated key, so B may claim label
    # XA-K-PL; C then clashes with B; D uses the label on another day.
    day, other = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    t = dt.datetime(2026, 2, 3)
    rows = [
        _row(1, 10, day, "ZQ", "1", "XA", "K-PL", t, 5),
        _row(2, 10, day, "ZQ", "1", "XA", "K-PL", t, 6),
        _row(3, 11, day, "ZQ", "2", "XA-K", "PL", t + dt.timedelta(hours=1), 7),
        _row(4, 12, day, "ZQ", "3", "XA", "K-PL", t + dt.timedelta(hours=2), 8),
        _row(5, 12, day, "ZQ", "4", "AAA", "BBB", t + dt.timedelta(hours=2), 9),
        _row(6, 13, other, "ZQ", "5", "XA", "K-PL", t + dt.timedelta(hours=3), 1),
        _row(7, 14, day, "ZQ", "2", "XA-K", "PL", t + dt.timedelta(hours=4), 30),
    ]
    staged = _staged(spark, rows)
    rows_df = distinct_rows(staged)
    decisions = {r["load_id"]: r for r in load_decisions(rows_df).collect()}
    assert {k: v["accepted"] for k, v in decisions.items()} == {10: False, 11: True, 12: False, 13: True, 14: True}
    assert decisions[12]["label_clash"] and not decisions[11]["label_clash"]
    assert decisions[10]["repeated_keys"] == 1
    facts = build_facts(rows_df, cut_lineage(load_decisions(rows_df))).toPandas()
    expected = facts_frame(replay(staged.toPandas())[0])
    _same_facts(facts, expected)
    assert facts.set_index("flight_num").loc["2", "dep_delay_min"] == 30


def test_incremental_runs_equal_one_build(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = flights.staged_rows(spark, folder)
    seq = load_sequence(rows)
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "incremental")))
    job.run(rows.join(seq.where("seq <= 5").select("load_id"), "load_id", "left_semi"))
    job.run(rows)
    assert job.run(rows) == job.store.current()
    full = flights.published_build(spark, folder)
    for name in ("facts", "route_kpi", "airport_kpi", "changes", "ledger"):
        a, b = getattr(job, name)(), getattr(full, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_as_of_and_single_batch_upsert(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    staged = spark.read.parquet(f"{folder}/staged_legs.parquet").toPandas()
    moment = pd.Timestamp("2026-04-01")
    first = staged.groupby("load_id")["created_at"].transform("min")
    before, _ = replay(staged[first < moment])
    _same_facts(flights.fact_as_of_time(spark, folder).toPandas(), facts_frame(before))
    later = staged[(first >= moment)].drop_duplicates("row_id")
    march = later[(later["flight_date"] >= dt.date(2026, 3, 1)) & (later["flight_date"] < dt.date(2026, 4, 1))]
    batch = march.sort_values(["created_at", "row_id"]).groupby(KEY).tail(1)
    after = dict(before)
    for _, r in batch.iterrows():
        after[tuple(r[k] for k in KEY)] = {c: r[c] for c in TS[:4]}
    _same_facts(flights.fact_upsert_single_batch(spark, folder).toPandas(), facts_frame(after))


def test_incremental_refresh_equals_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = flights.incremental_kpi_refresh(spark, folder)
    full = flights.published_build(spark, folder)
    dates = got.select("flight_date").distinct()
    route = full.route_kpi().join(dates, "flight_date", "left_semi").select(
        F.lit("route").alias("kpi"), "flight_date", F.col("route").alias("item"), F.col("flights").alias("value_a"),
        F.col("avg_dep_delay_min").alias("value_b"), F.col("p90_dep_delay_min").alias("value_c"),
    )
    airport = full.airport_kpi().join(dates, "flight_date", "left_semi").select(
        F.lit("airport").alias("kpi"), "flight_date", F.col("airport").alias("item"), F.col("flights").alias("value_a"),
        F.col("on_time_pct").cast("decimal(10,2)").alias("value_b"), F.lit(None).cast("decimal(10,2)").alias("value_c"),
    )
    expected = route.unionByName(airport)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_bootstrap_then_run_and_step_log(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    job = TransformJob(spark, VersionedStore(spark, new_work_dir(spark, "bootstrap")))
    assert job.bootstrap() == 0
    assert job.facts().count() == 0 and job.route_kpi().count() == 0
    assert job.route_kpi().columns == ["flight_date", "route", "flights", "avg_dep_delay_min", "p90_dep_delay_min"]
    rows = flights.staged_raw(spark, folder)
    assert job.run(rows) == 1
    steps = {r["step"]: r for r in job.step_log().collect()}
    accepted = job.runs().where("status = 'success'").agg(F.sum("fact_rows")).first()[0]
    assert steps["refresh_fact"]["rows"] == accepted
    assert steps["kpi_delay_by_route_day"]["rows"] == job.route_kpi().count()
    assert steps["kpi_on_time_by_airport_day"]["rows"] == job.airport_kpi().count()
    full = flights.published_build(spark, folder)
    assert job.facts().exceptAll(full.facts()).count() == 0 and full.facts().exceptAll(job.facts()).count() == 0


def test_load_checks_count_copies_once(spark):
    # Made-up rows: (row_id, flight_num, airline); row 1 was delivered twice, leg 7 has three rows.
    made = [(1, "5", "AA"), (1, "5", "AA"), (2, "6", "A" * 99), (3, "7", "AA"), (4, "7", "AA"), (5, "7", "AA"), (5, "7", "AA")]
    row = {"load_id": 1, "flight_date": dt.date(2026, 1, 5), "origin": "X", "destination": "Y", "created_at": dt.datetime(2026, 1, 4)}
    values = [row | {"row_id": i, "flight_num": n, "airline": a} for i, n, a in made]
    rows = spark.createDataFrame([tuple(v.get(c) for c in STAGED_SCHEMA.fieldNames()) for v in values], STAGED_SCHEMA)
    assert load_checks(rows).drop("loaded_at").collect() == [(1, 5, 1, 1)]
