"""Plan shape: KPI jobs stay JVM-side, date reads prune partitions, scans prune columns."""

from __future__ import annotations

import re

from punctual.operators import kpis, rotations
from punctual.operators.changes import route_kpi_change_per_load
from punctual.operators.facts import latest_per_key
from punctual.operators.loads import load_checks
from punctual.plans import flights
from punctual.schemas import LEG_KEY
from punctual.sources.tables import deal_by_date


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans_have_no_python(spark, data_dir):
    facts = flights.final_facts(spark, f"{data_dir}/sf0.001")
    for df in (kpis.route_day_kpi(facts), kpis.airport_day_kpi(facts)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_date_read_prunes_partitions(spark, data_dir):
    job = flights.published_build(spark, f"{data_dir}/sf0.001")
    plan = _plan(kpis.delay_by_route_for_date(job.route_kpi(), "2026-03-15"))
    assert "PartitionFilters: [isnotnull(flight_date" in plan and "2026-03-15" in plan


def test_staged_scan_reads_only_needed_columns(spark, data_dir):
    rows = flights.staged_rows(spark, f"{data_dir}/sf0.001")
    plan = _plan(rows.select("airline", "flight_date").where("airline = 'ZQ'"))
    assert "PushedFilters: [IsNotNull(airline), EqualTo(airline,ZQ)]" in plan


def test_rows_are_not_held_in_hash_tables_by_leg(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (load_checks(flights.staged_raw(spark, folder)), flights.final_facts(spark, folder)):
        keys = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", _plan(df))
        assert not [k for k in keys if "flight_num" in k]


def test_facts_shuffle_the_staged_rows_once(spark, data_dir):
    plan = _plan(flights.final_facts(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_published_facts_are_dealt_once(spark, data_dir):
    versions = flights.staged_raw(spark, f"{data_dir}/sf0.001").withColumnRenamed("load_id", "seq")
    dealt = deal_by_date(versions, LEG_KEY, rows_hint=5_000_000, dates_hint=1)
    assert _plan(latest_per_key(dealt, dealt_by=("flight_date", "bucket"))).count("Exchange hashpartitioning") == 1


def test_kpi_changes_do_not_join_loads_with_legs(spark, data_dir):
    versions = flights.staged_raw(spark, f"{data_dir}/sf0.001").withColumnRenamed("load_id", "seq")
    plan = _plan(route_kpi_change_per_load(versions))
    assert "Join" not in plan and "MapInArrow" in plan


def test_connections_are_counted_without_listing_them(spark, data_dir):
    facts = flights.staged_raw(spark, f"{data_dir}/sf0.001")
    assert "Join" not in _plan(rotations.lost_connections(facts))
