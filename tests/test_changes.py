"""Per-load change capture against load-by-load snapshots of a replay."""

from __future__ import annotations

import pytest

from replay import facts_frame, minutes, replay_snapshots, route_kpi

from punctual.plans import flights


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    staged = spark.read.parquet(f"{folder}/staged_legs.parquet").toPandas()
    return folder, list(replay_snapshots(staged))


def test_fact_change_per_load(spark, snapshots):
    folder, snaps = snapshots
    got = {r["load_id"]: (r["inserted"], r["updated"], r["delay_changed"])
           for r in flights.fact_change_per_load(spark, folder).collect()}
    expected = {}
    for load_id, ok, before, after in snaps:
        if not ok:
            continue
        ins = upd = changed = 0
        for k, v in after.items():
            if k in before and before[k] is v:
                continue
            if k not in before:
                ins += 1
                continue
            upd += 1
            b = before[k]
            old = (minutes(b["sched_dep_ts"], b["actual_dep_ts"]), minutes(b["sched_arr_ts"], b["actual_arr_ts"]))
            new = (minutes(v["sched_dep_ts"], v["actual_dep_ts"]), minutes(v["sched_arr_ts"], v["actual_arr_ts"]))
            changed += old != new
        expected[load_id] = (ins, upd, changed)
    assert got == expected


def test_kpi_change_per_load(spark, snapshots):
    folder, snaps = snapshots
    got = {r["load_id"]: (r["new_rows"], r["changed_rows"]) for r in flights.kpi_change_per_load(spark, folder).collect()}
    expected = {}
    for load_id, ok, before, after in snaps:
        if not ok:
            continue
        kb = route_kpi(facts_frame(before)) if before else {}
        ka = route_kpi(facts_frame(after))
        new = sum(1 for k in ka if k not in kb)
        changed = sum(1 for k in ka if k in kb and ka[k] != kb[k])
        expected[load_id] = (new, changed)
    assert got == expected
