"""Serving one day, staging after the inbox, and the choice of the busiest hub."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from punctual.operators import network
from punctual.plans import flights


def test_airports_of_a_day_come_best_first(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    day = flights.airport_day_on_time_kpi(spark, folder).where(F.col("flight_date") == dt.date(2026, 3, 15)).collect()
    expected = sorted((tuple(r) for r in day), key=lambda r: (-r[3], r[1].encode()))
    assert expected and [tuple(r) for r in flights.on_time_by_airport_for_date(spark, folder).collect()] == expected


def test_busiest_origin_takes_the_smallest_code_of_a_tie(spark):
    legs = spark.createDataFrame([("C",), ("B",), ("B",), ("A",), ("C",)], "origin string")
    assert network.busiest_origin(legs).first()["airport"] == "B"
