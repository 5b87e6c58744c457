"""Planning jobs against slow, direct calculations on the smallest tables and on made-up legs."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations
from math import log

import numpy as np
import pytest

from punctual.operators import rotations, trends
from punctual.plans import flights, planning


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def facts(spark, folder):
    return planning._sourced_facts(spark, folder).collect()


def two_decimals(value):
    return None if value is None else float(value)


def test_periods_equal_figures_from_all_legs(spark, folder, facts):
    got = {(r["origin"], r["destination"]): r for r in planning.route_delay_before_after(spark, folder).collect()}
    legs = defaultdict(lambda: ([], []))
    for r in facts:
        for own, (first, last) in zip(legs[r["origin"], r["destination"]], (planning.BEFORE, planning.AFTER)):
            own += [r["dep_delay_min"] or 0] if first <= r["flight_date"] <= last else []
    expected = {route: own for route, own in legs.items() if own[0] or own[1]}
    assert got.keys() == expected.keys()
    for route, own in expected.items():
        for delays, name in zip(own, ("before", "after")):
            assert got[route][f"flights_{name}"] == len(delays)
            figures = (np.mean(delays), np.quantile(delays, 0.9)) if delays else (None, None)
            for figure, column in zip(figures, ("avg", "p90")):
                assert two_decimals(got[route][f"{column}_dep_delay_{name}"]) == (None if figure is None else pytest.approx(figure, abs=0.00501))


def test_a_period_of_one_day_equals_the_daily_kpi(spark, folder):
    day = dt.date(2026, 3, 15)
    got = planning.route_delay_before_after(spark, folder, (day, day), (day, day)).collect()
    daily = {r["route"]: r for r in flights.route_day_delay_kpi(spark, folder).where(f"flight_date = '{day}'").collect()}
    assert len(got) == len(daily) > 0
    for r in got:
        kpi = daily[f"{r['origin']}-{r['destination']}"]
        for name in ("before", "after"):
            assert (r[f"flights_{name}"], r[f"avg_dep_delay_{name}"], r[f"p90_dep_delay_{name}"]) == (kpi["flights"], kpi["avg_dep_delay_min"], kpi["p90_dep_delay_min"])


def every_split(values, least):
    """Tries every way to divide the series."""
    n, best = len(values), None
    distance = lambda own: sum(abs(v - statistics.median(own)) for v in own)
    fee = distance(values) / n * log(n)
    for count in range(n // least):
        for cuts in combinations(range(least, n - least + 1), count):
            ends = (*cuts, n)
            parts = [values[a:b] for a, b in zip((0, *cuts), ends)]
            if all(len(p) >= least for p in parts):
                option = (round(sum(map(distance, parts)) + count * fee, 6), len(ends), ends)
                best = option if best is None else min(best, option)
    return list(best[2]) if best else [n]


@pytest.mark.parametrize("seed", range(12))
def test_levels_equal_the_best_of_all_splits(seed):
    draw = random.Random(seed)
    values = [draw.choice([0, 900]) * (i // 5 % 2) + draw.randrange(0, [1, 40, 400][seed % 3]) for i in range(draw.choice([1, 5, 6, 13, 16]))]
    assert trends.split_levels(values, 3) == every_split(values, 3)
    assert trends.split_levels([v + 77 for v in values], 3) == trends.split_levels(values, 3)


def test_levels_cover_every_day_of_a_route(spark, folder):
    series = defaultdict(list)
    for r in flights.route_day_delay_kpi(spark, folder).collect():
        series[r["route"]].append((r["flight_date"], r["avg_dep_delay_min"]))
    stretches = defaultdict(list)
    for r in planning.route_delay_levels(spark, folder).orderBy("from_date").collect():
        stretches[r["route"]].append(r)
    assert stretches.keys() == series.keys()
    for route, own in series.items():
        own.sort()
        for r in stretches[route]:
            part, own = own[: r["days"]], own[r["days"] :]
            assert (r["from_date"], r["to_date"], r["level"]) == (part[0][0], part[-1][0], statistics.median(v for _, v in part))
        assert not own


def test_ranges_of_on_time_shares(spark, folder, facts):
    units = defaultdict(Counter)
    for i, r in enumerate(facts):
        tail = (r["tail_num"] or "").strip(" ")
        units[r["flight_date"].strftime("%Y-%m"), r["origin"]][(r["tail_num"], r["flight_date"]) if tail else i] += 1
    rows = planning.airport_month_on_time_range(spark, folder).collect()
    assert {(r["month"], r["airport"]): (r["flights"], r["units"]) for r in rows} == {k: (v.total(), len(v)) for k, v in units.items()}
    for r in rows:
        assert (r["low_pct"] is None) == (r["units"] < 30)
        assert r["low_pct"] is None or r["low_pct"] <= r["on_time_pct"] <= r["high_pct"]


def test_ranges_cover_the_true_share(spark):
    """Made-up airports whose aircraft are late for whole days, in 30% of cases."""
    draw = random.Random(1)
    legs = []
    for airport in range(200):
        for tail in range(40):
            legs += [(f"A{airport}", f"T{tail}", dt.date(2026, 1, 5), 60 if late else 0) for late in [draw.random() < 0.3] for _ in range(draw.choice([1, 3]))]
    rows = trends.on_time_ranges(spark.createDataFrame(legs, "origin string, tail_num string, flight_date date, dep_delay_min int")).collect()
    assert 0.88 <= statistics.mean(r["low_pct"] <= 70 <= r["high_pct"] for r in rows) <= 0.99


LEGS = "flight_date date, airline string, flight_num string, origin string, destination string, tail_num string, row_id long, seq int, sched_dep_ts timestamp_ntz, sched_arr_ts timestamp_ntz"


def test_double_counted_flights_equal_comparison_of_all_pairs(spark):
    draw = random.Random(2)
    start, legs = dt.datetime(2026, 1, 31, 12), []
    for i in range(160):
        leave = start + dt.timedelta(minutes=30 * draw.randrange(150))
        legs.append((leave.date(), "X", str(i), "AAA", draw.choice(["BBB", "CCC"]), draw.choice(["T1", "T2", "T3", " ", None]), i, i % 7, leave, leave + dt.timedelta(minutes=draw.choice([0, 30, 60, 95]))))
    part = [r for r in legs if (r[5] or "").strip() and r[8] < r[9]]
    group = {r[6]: r[6] for r in part}
    for _ in part:
        for a in part:
            for b in part:
                if a[4:6] == b[4:6] and a[8] < b[9] and b[8] < a[9]:
                    group[a[6]] = group[b[6]] = min(group[a[6]], group[b[6]])
    flights_ = defaultdict(list)
    for r in part:
        flights_[group[r[6]]].append((r[7], r[6]))
    expected = {row: max(own)[1] for own in flights_.values() if len(own) > 1 for _, row in own}
    got = rotations.double_counted(spark.createDataFrame(legs, LEGS)).collect()
    assert {r["row_id"]: r["kept_row_id"] for r in got} == expected and len(got) == len(expected) > 10


def test_only_legs_of_overlapping_flights_are_gone_through_again(spark):
    start = dt.datetime(2026, 3, 1, 8)
    leg = lambda i, tail, leave: (leave.date(), "X", str(i), "AAA", "BBB", tail, i, 1, leave, leave + dt.timedelta(minutes=60))
    legs = [leg(i, f"T{i}", start) for i in range(50)] + [leg(50, "T0", start + dt.timedelta(minutes=30)), leg(51, "T0", start + dt.timedelta(days=40))]
    found = rotations.double_counted(spark.createDataFrame(legs, LEGS))
    assert sorted((r["row_id"], r["kept_row_id"]) for r in found.collect()) == [(0, 50), (50, 50)]
    again = spark.read.parquet(*found.inputFiles())
    assert {r["tail_num"] for r in again.collect()} == {"T0"} and again.count() == 3


def test_lost_connections_equal_comparison_of_all_pairs(spark, folder, facts):
    expected = defaultdict(lambda: [0, 0])
    leaving = defaultdict(list)
    for r in facts:
        leaving[r["origin"]].append(r)
    minutes = lambda n: dt.timedelta(minutes=n)
    for a in facts:
        for b in leaving[a["destination"]] if a["sched_arr_ts"] else []:
            if b["sched_dep_ts"] and b["destination"] != a["origin"] and minutes(45) <= b["sched_dep_ts"] - a["sched_arr_ts"] <= minutes(180):
                expected[a["destination"]][0] += 1
                expected[a["destination"]][1] += (b["actual_dep_ts"] or b["sched_dep_ts"]) - (a["actual_arr_ts"] or a["sched_arr_ts"]) < minutes(45)
    rows = planning.lost_connections_by_airport(spark, folder).collect()
    assert {r["airport"]: [r["connections"], r["lost"]] for r in rows} == expected
    assert all(abs(float(r["lost_pct"]) - 100 * r["lost"] / r["connections"]) <= 0.00501 for r in rows)


def test_ground_peaks_equal_a_count_at_every_moment(spark, folder):
    tails = defaultdict(list)
    for r in flights.latest_leg_versions(spark, folder).collect():
        if (r["tail_num"] or "").strip(" ") and r["actual_dep_ts"] and r["actual_arr_ts"]:
            tails[r["tail_num"]].append((r["actual_dep_ts"], r["actual_arr_ts"], r["row_id"], r["origin"], r["destination"]))
    stays = defaultdict(list)
    for own in tails.values():
        own.sort()
        for a, b in zip(own, own[1:]):
            day = a[1].replace(hour=0, minute=0, second=0, microsecond=0)
            while b[0] > a[1] and b[3] == a[4] and day < b[0]:
                following = day + dt.timedelta(days=1)
                stays[a[4], day].append((max(a[1], day), min(b[0], following)))
                day = following
    expected = {}
    for (airport, day), own in stays.items():
        counts = {t: sum(a <= t < b for a, b in own) for t, _ in own}
        peak = max(counts.values())
        total = sum((b - a).total_seconds() for a, b in own) / 60
        expected[airport, day.date()] = (peak, min(t for t, n in counts.items() if n == peak), pytest.approx(total))
    rows = planning.aircraft_on_ground_peak(spark, folder).collect()
    assert {(r["airport"], r["day"]): (r["peak"], r["peak_from"], r["ground_min"]) for r in rows} == expected and expected


def test_each_double_counted_flight_keeps_one_leg(spark, folder):
    found = planning.double_counted_flights(spark, folder).collect()
    assert sorted(r["row_id"] for r in found if r["row_id"] == r["kept_row_id"]) == sorted({r["kept_row_id"] for r in found})
