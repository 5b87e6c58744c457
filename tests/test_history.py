"""Load history jobs against a replay of the loads in plain Python, on the smallest tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from punctual.operators.kpis import airport_day_kpi, route_day_kpi
from punctual.plans import flights, history
from replay import KEY, TS, replay, too_long


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def staged(spark, folder):
    return spark.read.parquet(f"{folder}/staged_legs.parquet").toPandas()


def _times(values):
    return tuple(None if pd.isna(v) else pd.Timestamp(v).to_pydatetime() for v in values)


def _differences(before, after):
    old = {k: _times(v[t] for t in TS) for k, v in before.items()}
    new = {k: _times(v[t] for t in TS) for k, v in after.items()}
    out = {k: ("removed", (None,) * 4) for k in old.keys() - new.keys()}
    out |= {k: ("added", new[k]) for k in new.keys() - old.keys()}
    return out | {k: ("changed", new[k]) for k in new.keys() & old.keys() if old[k] != new[k]}


def _found(changes):
    return {tuple(r[k] for k in KEY): (r["change"], tuple(r[t] for t in TS)) for r in changes.collect()}


def test_withdrawal_equals_a_history_without_the_load(spark, folder, staged):
    facts, decisions = replay(staged)
    load_id = max((n, -i) for i, ok, n in decisions if ok)[1] * -1
    without, _ = replay(staged[staged["load_id"] != load_id])
    expected = _differences(facts, without)
    assert expected and _found(history.load_withdrawal(spark, folder)) == expected


def test_withdrawing_a_rejected_load_changes_nothing(spark, folder, staged):
    rejected = next(i for i, ok, _ in replay(staged)[1] if not ok)
    assert history.load_withdrawal(spark, folder, int(rejected)).isEmpty()


def _replay_rows(staged):
    """Facts when single rows are refused instead of whole loads, and the refused row ids."""
    rows = staged.drop_duplicates("row_id")
    facts, aside = {}, {}
    order = rows.groupby("load_id")["created_at"].min().reset_index().sort_values(["created_at", "load_id"])
    for load_id in order["load_id"]:
        batch = rows[rows["load_id"] == load_id].to_dict("records")
        keys = [tuple(r[k] for k in KEY) for r in batch]
        good = []
        for r, k in zip(batch, keys):
            if keys.count(k) > 1:
                aside[r["row_id"]] = "repeated_key"
            elif too_long(r):
                aside[r["row_id"]] = "too_long"
            else:
                good.append((k, r))
        pairs = {}
        for k in [*facts, *[k for k, _ in good]]:
            pairs.setdefault((k[0], f"{k[3]}-{k[4]}"), set()).add(k[3:])
        for k, r in good:
            if len(pairs[k[0], f"{k[3]}-{k[4]}"]) > 1:
                aside[r["row_id"]] = "label_clash"
            else:
                facts[k] = {t: r[t] for t in TS}
    return facts, aside


def test_recovery_applies_good_rows_of_rejected_loads(spark, folder, staged):
    facts, _ = _replay_rows(staged)
    expected = _differences(replay(staged)[0], facts)
    assert expected and _found(history.rejected_load_recovery(spark, folder)) == expected


def _leg(row_id, load_id, origin, destination, flight_num="1", hour=0):
    day = dt.date(2026, 1, 5)
    at = dt.datetime(2026, 1, 5, hour)
    return (row_id, load_id, day, "XX", flight_num, origin, destination, at, at, at, at, None, dt.datetime(2026, 1, load_id))


def _same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_airport_history_explains_past_figures(spark, folder):
    kept = history.airport_kpi_history(spark, folder).cache()
    columns = ["flight_date", "airport", "flights", "on_time_pct"]
    now = flights.airport_day_on_time_kpi(spark, folder).select(*columns)
    assert _same(kept.where("valid_to IS NULL").select(*columns), now)
    moment = F.lit("2026-03-10 12:00:00").cast("timestamp_ntz")
    then = kept.where((F.col("valid_from") < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment)))
    facts = flights.fact_as_of_time(spark, folder, "2026-03-10 12:00:00")
    assert _same(then.select(*columns), airport_day_kpi(facts).select(*columns))
    assert kept.groupBy("flight_date", "airport", "load_id").count().where("count > 1").isEmpty()


def test_lineage_counts_rows_and_current_legs(spark, folder, staged):
    facts, decisions = replay(staged)
    verdicts = {i: (n, ok) for i, ok, n in decisions}
    rows = history.upload_lineage(spark, folder).collect()
    uploads = {r["upload_id"]: r for r in spark.read.parquet(f"{folder}/past_uploads.parquet").collect()}
    assert {r["upload_id"] for r in rows} - {None} == set(uploads)
    assert {r["load_id"] for r in rows} >= set(verdicts)
    for r in rows:
        n, ok = verdicts.get(r["load_id"], (0, False))
        assert (r["staged_rows"], r["applied"]) == (n, ok)
        if r["upload_id"] is None:
            expected = "no_upload"
        elif n == 0:
            expected = "not_staged"
        elif r["rows_loaded"] is None:
            expected = "unconfirmed"
        else:
            expected = "ok" if r["rows_loaded"] == n else "rows_differ"
        assert r["verdict"] == expected
    assert sum({r["load_id"]: r["current_legs"] for r in rows}.values()) == len(facts)
