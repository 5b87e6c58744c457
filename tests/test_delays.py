"""Golden cases for delay rounding and the KPI aggregates, on rows the tests build."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from punctual.functions.delays import minutes_between
from punctual.operators.kpis import airport_day_kpi, route_day_kpi

BASE = dt.datetime(2026, 1, 10, 8, 0, 0)


@pytest.mark.parametrize(
    "seconds,minutes",
    [(29, 0), (30, 1), (90, 2), (150, 3), (-29, 0), (-30, -1), (-90, -2), (929, 15), (930, 16)],
)
def test_delay_rounds_half_away_from_zero(spark, seconds, minutes):
    df = spark.createDataFrame([(BASE, BASE + dt.timedelta(seconds=seconds))], "s timestamp_ntz, a timestamp_ntz")
    assert df.select(minutes_between("s", "a")).first()[0] == minutes


def test_delay_null_midnight_and_microseconds(spark):
    rows = [
        (None, BASE),
        (BASE, None),
        (dt.datetime(2026, 1, 10, 23, 50), dt.datetime(2026, 1, 11, 0, 20)),
        (BASE, BASE + dt.timedelta(seconds=29, microseconds=999_999)),
        (BASE, BASE + dt.timedelta(seconds=30, microseconds=1)),
    ]
    df = spark.createDataFrame(rows, "s timestamp_ntz, a timestamp_ntz")
    got = [r[0] for r in df.select(minutes_between("s", "a")).collect()]
    assert got == [None, None, 30, 0, 1]


def test_delay_ignores_session_zone_and_daylight_saving(spark):
    rows = [(dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30))]
    df = spark.createDataFrame(rows, "s timestamp_ntz, a timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(minutes_between("s", "a")).first()[0] == 120
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# (delays, flights, mean, p90, on-time share)
AGGREGATES = [
    ([7], 1, "7.00", "7.00", "100.00"),
    ([0, 5, 22, 45], 4, "18.00", "38.10", "50.00"),
    ([None, 10, 20], 3, "10.00", "18.00", "66.67"),
    ([None, None], 2, "0.00", "0.00", "100.00"),
    ([-10, -5, 16], 3, "0.33", "11.80", "66.67"),
    ([15, 16], 2, "15.50", "15.90", "50.00"),
    ([-1] + [0] * 7, 8, "-0.13", "0.00", "100.00"),
    ([1] + [0] * 200, 201, "0.00", "0.00", "100.00"),
    ([2] + [1] * 199, 200, "1.01", "1.00", "100.00"),
    ([0] + [20] * 31, 32, "19.38", "20.00", "3.13"),
]


def _facts(spark, groups):
    rows = []
    for g, (delays, *_rest) in enumerate(groups):
        for i, d in enumerate(delays):
            rows.append((dt.date(2026, 2, 1), "ZQ", f"{g}-{i}", f"A{g}", "BBB", d))
    return spark.createDataFrame(
        rows, "flight_date date, airline string, flight_num string, origin string, destination string, dep_delay_min int"
    )


def test_route_and_airport_kpi_golden_values(spark):
    facts = _facts(spark, AGGREGATES)
    route = {r["route"]: r for r in route_day_kpi(facts).collect()}
    airport = {r["airport"]: r for r in airport_day_kpi(facts).collect()}
    for g, (_delays, flights, mean, p90, share) in enumerate(AGGREGATES):
        r = route[f"A{g}-BBB"]
        assert (r["flights"], r["avg_dep_delay_min"], r["p90_dep_delay_min"]) == (flights, Decimal(mean), Decimal(p90))
        a = airport[f"A{g}"]
        assert (a["flights"], a["on_time_pct"]) == (flights, Decimal(share))


def test_kpi_types(spark):
    facts = _facts(spark, AGGREGATES[:1])
    assert dict(route_day_kpi(facts).dtypes) == {
        "flight_date": "date", "route": "string", "flights": "int",
        "avg_dep_delay_min": "decimal(10,2)", "p90_dep_delay_min": "decimal(10,2)",
    }
    assert dict(airport_day_kpi(facts).dtypes)["on_time_pct"] == "decimal(5,2)"


def test_route_labels_are_case_sensitive_and_directed(spark):
    rows = [
        (dt.date(2026, 2, 1), "ZQ", "1", "ABC", "DEF", 5),
        (dt.date(2026, 2, 1), "ZQ", "2", "DEF", "ABC", 5),
        (dt.date(2026, 2, 1), "ZQ", "3", "abc", "DEF", 5),
    ]
    facts = spark.createDataFrame(
        rows, "flight_date date, airline string, flight_num string, origin string, destination string, dep_delay_min int"
    )
    assert sorted(r["route"] for r in route_day_kpi(facts).collect()) == ["ABC-DEF", "DEF-ABC", "abc-DEF"]
