"""Answers do not depend on row order or partitioning; traffic sums to twice the flights."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens.plans import analytics
from flightlens.sources.tables import read_table
from tests.helpers import spark_rows

QUESTIONS = [
    analytics.airport_traffic,
    analytics.carrier_arrival_delay,
    analytics.top_carriers_by_origin,
    analytics.top_destinations_by_origin,
    analytics.top_carriers_by_route,
    analytics.best_flights_by_half_day,
]


@pytest.mark.parametrize("question", QUESTIONS, ids=lambda f: f.__name__)
def test_row_order_and_partitioning_change_nothing(spark, data_root, question):
    flights = read_table(spark, f"{data_root}/odd", "flight_records")
    shuffled = flights.orderBy(F.xxhash64(*flights.columns)).repartition(5)
    assert spark_rows(question(flights)) == spark_rows(question(shuffled))


def test_traffic_sums_to_all_endpoints(spark, data_root):
    flights = read_table(spark, f"{data_root}/odd", "flight_records")
    total = analytics.airport_traffic(flights).agg(F.sum("movements")).first()[0]
    expected = flights.select(F.count("origin") + F.count("dest")).first()[0]
    assert total == expected


def test_repeated_rows_leave_means_unchanged(spark, data_root):
    flights = read_table(spark, f"{data_root}/sf0.001", "flight_records")
    doubled = flights.unionByName(flights)
    assert spark_rows(analytics.top_carriers_by_route(flights)) == spark_rows(analytics.top_carriers_by_route(doubled))
