"""Views over the final facts, checked with DuckDB over the replayed fact table."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from replay import facts_frame, replay

from punctual.plans import flights


Q2 = "CAST(sign({n}) * ((200 * abs({n}) + {c}) // (2 * {c})) AS DOUBLE) / 100"


def q2(n: str, c: str) -> str:
    return Q2.format(n=n, c=c)


D = "coalesce(dep_delay_min, 0)"

EXPECTED = {
    "arrival_delay_route_day": f"""
        SELECT flight_date, origin || '-' || destination AS route, CAST(count(*) AS INT) AS flights,
               CAST(count(arr_delay_min) AS INT) AS with_arrival,
               CASE WHEN count(arr_delay_min) > 0 THEN {q2('sum(arr_delay_min)', 'count(arr_delay_min)')} END
                 AS avg_arr_delay_min,
               round(quantile_cont(arr_delay_min, 0.9), 2) AS p90_arr_delay_min
        FROM facts GROUP BY ALL""",
    "airline_day_on_time": f"""
        SELECT flight_date, airline, CAST(count(*) AS INT) AS flights,
               {q2(f'100 * count(*) FILTER (WHERE {D} <= 15)', 'count(*)')} AS on_time_pct,
               {q2(f'sum({D})', 'count(*)')} AS avg_dep_delay_min
        FROM facts GROUP BY ALL""",
    "route_month_delay": f"""
        SELECT strftime(flight_date, '%Y-%m') AS month, origin || '-' || destination AS route,
               CAST(count(*) AS INT) AS flights, {q2(f'sum({D})', 'count(*)')} AS avg_dep_delay_min,
               round(quantile_cont({D}, 0.9), 2) AS p90_dep_delay_min
        FROM facts GROUP BY ALL""",
    "origin_hour_delay": f"""
        SELECT origin, CAST(hour(sched_dep_ts) AS INT) AS hour, count(*) AS flights,
               {q2(f'sum({D})', 'count(*)')} AS avg_dep_delay_min,
               {q2(f'100 * count(*) FILTER (WHERE {D} <= 15)', 'count(*)')} AS on_time_pct
        FROM facts WHERE sched_dep_ts IS NOT NULL GROUP BY ALL""",
    "worst_routes_top5_per_day": f"""
        WITH k AS (SELECT flight_date, origin || '-' || destination AS route, CAST(count(*) AS INT) AS flights,
                          {q2(f'sum({D})', 'count(*)')} AS avg_dep_delay_min,
                          round(quantile_cont({D}, 0.9), 2) AS p90_dep_delay_min
                   FROM facts GROUP BY ALL),
        r AS (SELECT *, CAST(row_number() OVER (PARTITION BY flight_date ORDER BY avg_dep_delay_min DESC, route)
                             AS INT) AS rank FROM k)
        SELECT * FROM r WHERE rank <= 5""",
    "route_delay_rolling_7d": f"""
        WITH d AS (SELECT origin || '-' || destination AS route, flight_date, count(*) AS n, sum({D}) AS s
                   FROM facts GROUP BY ALL)
        SELECT a.route, a.flight_date, CAST(sum(b.n) AS INT) AS flights_7d, {q2('sum(b.s)', 'sum(b.n)')} AS avg_dep_delay_7d
        FROM d a JOIN d b ON a.route = b.route AND b.flight_date BETWEEN a.flight_date - 6 AND a.flight_date
        GROUP BY a.route, a.flight_date""",
    "airport_daily_rank": f"""
        WITH k AS (SELECT flight_date, origin AS airport,
                          {q2(f'100 * count(*) FILTER (WHERE {D} <= 15)', 'count(*)')} AS on_time_pct
                   FROM facts GROUP BY ALL)
        SELECT flight_date, airport, on_time_pct,
               CAST(dense_rank() OVER (PARTITION BY flight_date ORDER BY on_time_pct DESC) AS INT) AS rank,
               CAST(count(*) OVER (PARTITION BY flight_date) AS INT) AS airports
        FROM k""",
    "delay_histogram_by_origin": """
        WITH b AS (SELECT origin, CASE WHEN dep_delay_min IS NULL THEN 'missing' WHEN dep_delay_min < 0 THEN 'early'
                                       WHEN dep_delay_min <= 15 THEN 'on_time' WHEN dep_delay_min <= 60 THEN 'late'
                                       WHEN dep_delay_min <= 180 THEN 'very_late' ELSE 'extreme' END AS band
                   FROM facts)
        , c AS (SELECT origin, band, count(*) AS legs FROM b GROUP BY origin, band)
        SELECT origin, band, legs, legs / sum(legs) OVER (PARTITION BY origin) AS share FROM c""",
    "on_time_rollup_airline_origin": f"""
        SELECT CASE GROUPING(airline, origin) WHEN 0 THEN 'pair' WHEN 1 THEN 'airline' WHEN 2 THEN 'origin'
                    ELSE 'all' END AS level,
               airline, origin, count(*) AS flights,
               {q2(f'100 * count(*) FILTER (WHERE {D} <= 15)', 'count(*)')} AS on_time_pct
        FROM facts GROUP BY GROUPING SETS ((airline, origin), (airline), (origin), ())""",
    "extreme_delay_legs": """
        WITH r AS (SELECT flight_date, airline, flight_num, origin, destination, dep_delay_min,
                          list_filter([CASE WHEN dep_delay_min < -60 THEN 'early_over_60' END,
                                       CASE WHEN dep_delay_min > 720 THEN 'late_over_720' END,
                                       CASE WHEN actual_arr_ts < actual_dep_ts THEN 'arrives_before_departs' END,
                                       CASE WHEN CAST(sched_dep_ts AS DATE) > flight_date THEN 'sched_next_day' END],
                                      lambda x: x IS NOT NULL) AS reasons
                   FROM facts)
        SELECT * FROM r WHERE len(reasons) > 0""",
}


@pytest.fixture(scope="module")
def replayed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    staged = spark.read.parquet(f"{folder}/staged_legs.parquet").toPandas()
    facts = facts_frame(replay(staged)[0])
    out = tempfile.mkdtemp(prefix="facts-")
    facts.astype({"dep_delay_min": "Int32", "arr_delay_min": "Int32"}).to_parquet(os.path.join(out, "facts.parquet"))
    return folder, out


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_view_matches_sql(spark, replayed, name):
    folder, facts_dir = replayed
    ok, msg = same_rows(getattr(flights, name)(spark, folder), EXPECTED[name], facts_dir)
    assert ok, msg


def test_json_export_round_trips(spark, replayed):
    folder, _ = replayed
    job = flights.published_build(spark, folder)
    records = flights.kpi_json_export(spark, folder)
    route = {(r["flight_date"].isoformat(), r["route"]): r for r in job.route_kpi().collect()}
    seen = 0
    for r in records.where(F.col("kpi") == "delay_by_route").collect():
        doc = json.loads(r["record"])
        k = route[(doc["flight_date"], doc["route"])]
        assert doc["flights"] == k["flights"]
        assert doc["avg_dep_delay_min"] == float(k["avg_dep_delay_min"])
        assert doc["p90_dep_delay_min"] == float(k["p90_dep_delay_min"])
        seen += 1
    assert seen == len(route)
    assert records.where(F.col("kpi") == "on_time_by_airport").count() == job.airport_kpi().count()


def test_approximate_p90_rank_and_distinct_tails(spark, replayed):
    folder, _ = replayed
    facts = flights.final_facts(spark, folder)
    d = F.coalesce("dep_delay_min", F.lit(0))
    groups = facts.groupBy("flight_date", F.concat("origin", F.lit("-"), "destination").alias("route")).agg(
        F.sort_array(F.collect_list(d)).alias("v")
    )
    approx = flights.approx_route_day_p90(spark, folder)
    for r in groups.join(approx, ["flight_date", "route"]).collect():
        v, n = r["v"], len(r["v"])
        target = -(-9 * n // 10)
        ranks = [j + 1 for j, x in enumerate(v) if x == r["approx_p90"]]
        assert any(abs(j - target) <= max(1, 0.01 * n) for j in ranks)
    tails = flights.approx_distinct_tails_per_origin_day(spark, folder)
    latest = flights.latest_leg_versions(spark, folder).where("tail_num IS NOT NULL AND tail_num <> ''")
    exact = latest.groupBy("origin", "flight_date").agg(F.count_distinct("tail_num").alias("exact"))
    for r in exact.join(tails, ["origin", "flight_date"]).collect():
        assert abs(r["approx_tails"] - r["exact"]) <= max(1, 0.05 * r["exact"])
