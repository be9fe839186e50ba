"""With every message present, each nested-list stream job makes one batch equal to the batch answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flightlens import queries as q
from flightlens.plans import analytics
from flightlens.sources.messages import decode_flight_messages
from flightlens.sources.tables import read_table
from flightlens.streaming import micro_batch

CASES = [
    (q.stream_top_carriers_by_origin, ["origin"], analytics.top_carriers_by_origin, "carrier"),
    (q.stream_top_destinations_by_origin, ["origin"], analytics.top_destinations_by_origin, "dest"),
    (q.stream_top_carriers_by_route, ["origin", "dest"], analytics.top_carriers_by_route, "carrier"),
]


@pytest.mark.parametrize("stream_query,keys,question,label", CASES, ids=lambda c: getattr(c, "__name__", None))
def test_one_batch_ranking_equals_batch(spark, small, stream_query, keys, question, label):
    got = stream_query(spark, small)
    assert {r["batch_id"] for r in got.select("batch_id").distinct().collect()} == {0}
    flat = got.select(*keys, F.inline("ranking")).select(*keys, label, "avg_delay", "rank")
    flights = decode_flight_messages(read_table(spark, small, "flight_messages"))
    expected = question(flights)
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, expected.collect()))
    lists = [r["ranking"] for r in got.collect()]
    assert all([e["rank"] for e in lst] == list(range(1, len(lst) + 1)) for lst in lists)


def test_one_batch_best_flights_equals_batch(spark, small):
    got = q.stream_best_flights_by_half_day(spark, small)
    flat = got.select("flight_date", "origin", "dest", F.inline("best")).select(
        "flight_date", "origin", "dest", "half_day", "carrier", "flight_num", "dep_time", "arr_delay")
    flights = micro_batch.decoded_flights(read_table(spark, small, "flight_messages"), micro_batch.BEST_FLIGHT_YEARS)
    expected = analytics.best_flights_by_half_day(flights)
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, expected.collect()))
    keys = flights.where(
        F.col("flight_date").isNotNull() & F.col("origin").isNotNull() & F.col("dest").isNotNull()
        & F.col("arr_delay").isNotNull() & ~F.isnan("arr_delay")
    ).select("flight_date", "origin", "dest").distinct()
    assert got.count() == keys.count()
