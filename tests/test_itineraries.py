"""Two-leg itineraries on rows worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from flightlens.plans.itineraries import two_leg_itineraries, two_leg_itineraries_from_store
from flightlens.schema import FLIGHT_SCHEMA, SERVING_SCHEMA


def day(n: int) -> datetime.date:
    return datetime.date(2008, 3, n)


def flight(n, num, origin, dest, dep, delay):
    return (day(n), "AA", num, origin, dest, dep, 0.0, None, delay)


@pytest.fixture(scope="module")
def flights(spark):
    rows = [
        flight(1, "1", "AAA", "BBB", 900, 5.0),
        flight(1, "2", "AAA", "BBB", 1000, -3.0),  # better than flight 1
        flight(1, "3", "AAA", "BBB", 1200, -9.0),  # at noon: no half day
        flight(3, "4", "BBB", "CCC", 1300, 2.0),
        flight(3, "5", "BBB", "AAA", 1400, -8.0),  # back to the first origin
        flight(3, "6", "BBB", "BBB", 1400, -8.0),  # goes nowhere
        flight(3, "7", "BBB", "DDD", 1100, -8.0),  # second legs leave in the afternoon
        flight(4, "8", "BBB", "CCC", 1500, 1.0),  # a day later
        flight(3, "9", None, "CCC", 1500, 1.0),
        flight(1, "10", "AAA", None, 900, 1.0),
    ]
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


@pytest.mark.parametrize("gap, second", [(2, ("4", 3, -1.0)), (3, ("8", 4, -2.0))])
def test_legs_meet_after_the_gap(flights, gap, second):
    rows = two_leg_itineraries(flights, gap).select(
        "origin", "via", "dest", "first_date", "second_date", "first_flight_num", "second_flight_num", "total_delay").collect()
    assert [tuple(r) for r in rows] == [("AAA", "BBB", "CCC", day(1), day(second[1]), "2", second[0], second[2])]


def test_a_key_with_two_delays_gives_two_itineraries(spark):
    first = (day(1), "AAA", "BBB", "AA", "1", 900)
    second = (day(3), "BBB", "CCC", "AA", "2", 1300, 4.0)
    store = spark.createDataFrame([(*first, 1.0), (*first, 7.0), (*first, 7.0), second, second], SERVING_SCHEMA)
    assert sorted(r["total_delay"] for r in two_leg_itineraries_from_store(store).collect()) == [5.0, 11.0]


def test_flights_are_read_and_ranked_once(spark, small):
    rows = two_leg_itineraries(spark.read.parquet(f"{small}/flight_records.parquet"))
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in final and final.count("FileScan") == 1
