"""Connections, distances between airports, the audit of the serving table, repairs, predictions and the feed report.

All flights, lines and messages are made up for the tests.
"""

from __future__ import annotations

import datetime
import os
from collections import deque

import pytest

from flightlens.plans import jobs, prediction, repair
from flightlens.plans.connections import missed_connections
from flightlens.plans.network import fewest_flights_between_airports
from flightlens.plans.serving import serving_rows
from flightlens.plans.analytics import best_flights_by_half_day
from flightlens.plans.store_audit import audit_best_flight_store
from flightlens.schema import FLIGHT_SCHEMA, LINE_SCHEMA, MESSAGE_SCHEMA, SERVING_SCHEMA
from flightlens.sinks.folders import read_written
from flightlens.sources.messages import read_flight_stream
from flightlens.streaming import cumulative, feed_report, micro_batch
from flightlens.streaming.sink import read_latest_batch

DAY = datetime.date(2008, 3, 1)
NEXT = datetime.date(2008, 3, 2)


def flight(origin, dest, dep=None, dep_delay=None, arr=None, arr_delay=None, day=DAY, carrier="AA", num="1"):
    return (day, carrier, num, origin, dest, dep, dep_delay, arr, arr_delay)


def table(spark, *rows):
    return spark.createDataFrame(list(rows), FLIGHT_SCHEMA)


# --- connections ---------------------------------------------------------------------------

ARRIVES_AT_TEN = flight("AAA", "BBB", 800, 0.0, "1000", 0.0)


@pytest.mark.parametrize("second, expected", [
    (flight("BBB", "CCC", 1030, 0.0), (1, 0)),  # the shortest wait
    (flight("BBB", "CCC", 1300, 0.0), (1, 0)),  # the longest
    (flight("BBB", "CCC", 1029, 0.0), None),
    (flight("BBB", "CCC", 1301, 0.0), None),
    (flight("BBB", "CCC", 1025, -10.0), (1, 1)),  # planned for 10:35, left ten minutes early
    (flight("BBB", "AAA", 1100, 0.0), None),  # back again
    (flight("BBB", "BBB", 1100, 0.0), None),
    (flight("BBB", "CCC", 1100, 0.0, carrier="BB"), None),
    (flight("BBB", "CCC", 1100, 0.0, day=NEXT), None),
    (flight("BBB", "CCC", 1100, float("nan")), None),
    (flight("BBB", "CCC", 1100, None), None),
    (flight("BBB", "CCC", 1060, 0.0), None),  # no time of the clock
    (flight("BBB ", "CCC", 1100, 0.0), None),
])
def test_a_connection_waits_long_enough_but_not_too_long(spark, second, expected):
    rows = missed_connections(table(spark, ARRIVES_AT_TEN, second)).collect()
    assert [tuple(r) for r in rows] == ([] if expected is None else [("BBB", "AA", *expected, expected[1] / expected[0])])


def test_connections_over_midnight_late_arrivals_and_repeats(spark):
    over_night = flight("AAA", "BBB", 2200, 0.0, "0050", 60.0)  # planned for 23:50 of the same day, 60 minutes late
    past_midnight = flight("AAA", "BBB", 2300, 0.0, "0010", 0.0)
    leaves = flight("BBB", "CCC", 100, 0.0, day=NEXT)
    rows = missed_connections(table(spark, over_night, over_night, past_midnight, leaves, leaves)).collect()
    assert [tuple(r) for r in rows] == [("BBB", "AA", 6, 4, 4 / 6)]


# --- distances -----------------------------------------------------------------------------

def _distances(links):
    found = {}
    for start in {a for a, _ in links}:
        steps, queue = {start: 0}, deque([start])
        while queue:
            here = queue.popleft()
            for a, b in links:
                if a == here and b not in steps:
                    steps[b] = steps[here] + 1
                    queue.append(b)
        found |= {(start, end): n for end, n in steps.items() if end != start}
    return found


def test_distances_equal_a_search_from_every_airport(spark):
    chain = [(f"A{i}", f"A{i + 1}") for i in range(7)]
    links = [*chain, ("A3", "HUB"), ("HUB", "A0"), ("HUB", "a0"), ("", "HUB"), ("X", "X "), ("X ", "X")]
    rows = [flight(a, b) for a, b in [*links, *links[:3], ("Y", "Y"), (None, "A0"), ("A0", None)]]
    got = {(r["origin"], r["dest"]): r["flights"] for r in fewest_flights_between_airports(table(spark, *rows)).collect()}
    assert got == _distances(links)
    assert got["A0", "A7"] == 7 and ("Y", "Y") not in got


def test_no_flights_no_distances(spark):
    assert fewest_flights_between_airports(table(spark)).count() == 0
    assert missed_connections(table(spark)).count() == 0


# --- audit ---------------------------------------------------------------------------------

def test_audit_names_every_kind_of_entry(spark):
    flights = table(spark, *[flight("AAA", dest, 900, 0.0, "1000", 5.0) for dest in ("CUR", "OLD", "CON", "MIS")])
    good = ("AA", "1", 900, 5.0)
    rows = [("CUR", *good), ("CUR", *good), ("OLD", "AA", "1", 900, 6.0), ("CON", *good), ("CON", "AA", "2", 900, 5.0), ("UNS", *good), ("CUR", "AA", "1", 1200, 5.0)]
    store = spark.createDataFrame([(DAY, "AAA", *r) for r in rows], SERVING_SCHEMA)
    got = {(r["dest"], r["half_day"]): (r["status"], r["store_rows"], r["delay"]) for r in audit_best_flight_store(flights, store).collect()}
    assert got == {
        ("CUR", "AM"): ("current", 2, 5.0), ("OLD", "AM"): ("outdated", 1, 5.0), ("CON", "AM"): ("conflict", 2, 5.0),
        ("MIS", "AM"): ("missing", 0, 5.0), ("UNS", "AM"): ("unsupported", 1, None), ("CUR", None): ("unsupported", 1, None),
    }


def test_a_store_of_the_best_flights_is_current(spark, small):
    flights = spark.read.parquet(os.path.join(small, "flight_records.parquet"))
    audit = audit_best_flight_store(flights, serving_rows(best_flights_by_half_day(flights)))
    assert [r["status"] for r in audit.select("status").distinct().collect()] == ["current"]


# --- repair --------------------------------------------------------------------------------

FIELDS = "AA,7,ORD,LAX,0800,5,1030,4"


def test_repaired_flights_join_the_table_once(spark, tmp_path):
    lines = [
        f"2008-01-03,{FIELDS}",  # sound
        f"\ufeff\ufeff2008-01-04,{FIELDS}",
        f"2008-01-05,{FIELDS}.002008-01-06,{FIELDS}\r",  # a newline was lost
        f"x2008-01-07,{FIELDS}01/31/2008,{FIELDS}13/31/2008,{FIELDS}",
        "2008-01-08,AA,7,ORD,LAX,NA,NaN,NA,NA",
        "2008-01-09,AA,7,ORD,LAX,,N/A,1030,4",
        "", "\r", "\ufeff",
    ]
    frame = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], LINE_SCHEMA)
    flights, rejected, rest = (str(tmp_path / n) for n in ("flights", "rejected", "rest"))
    jobs.run_ingest(frame, flights, rejected)

    def contents():
        whole = read_written(spark, flights, repair.REPAIRED_SCHEMA)
        left = read_written(spark, rest, repair.REJECTED_SCHEMA)
        return (whole.where("piece IS NULL").count(),
                sorted((r["line_no"], r["piece"], r["flight_date"].isoformat(), r["dep_time"], r["arr_time"], r["arr_delay"]) for r in whole.where("piece > 0").collect()),
                sorted((r["line_no"], r["piece"], r["parse_error"]) for r in left.collect()))

    first = None
    for _ in range(2):
        repair.run_repair(spark.read.parquet(rejected), flights, rest)
        first = first or contents()
        assert contents() == first
    assert first == (
        1,
        [(2, 1, "2008-01-04", 800, "1030", 4.0), (3, 1, "2008-01-05", 800, "1030", 4.0), (3, 2, "2008-01-06", 800, "1030", 4.0),
         (4, 2, "2008-01-07", 800, "1030", 4.0), (4, 3, "2008-01-31", 800, "1030", 4.0), (5, 1, "2008-01-08", None, None, None)],
        [(4, 1, "short_line"), (4, 4, "flight_date"), (6, 1, "dep_delay"), (7, 0, "short_line"), (8, 1, "short_line"), (9, 0, "short_line")],
    )


# --- prediction ----------------------------------------------------------------------------

def test_predictions_beat_the_departure_delay_and_ignore_the_arrivals_of_their_year(spark, medium, tmp_path):
    flights = spark.read.parquet(os.path.join(medium, "flight_records.parquet"))
    predicted = prediction.predict_arrival_delays(flights, str(tmp_path / "model"))
    error, plain = prediction.prediction_errors(predicted)
    assert error <= 0.95 * plain and os.path.isdir(tmp_path / "model")
    unarrived = flights.selectExpr(*[c for c in flights.columns if c != "arr_delay"], "IF(year(flight_date) = 2008, NULL, arr_delay) AS arr_delay")
    again = prediction.predict_arrival_delays(unarrived, str(tmp_path / "again"))
    sums = [frame.selectExpr("count(*)", "round(sum(predicted_delay), 3)").first() for frame in (predicted, again)]
    assert sums[0] == sums[1]


def test_every_departed_flight_gets_a_finite_prediction(spark, tmp_path):
    earlier = [flight("AAA", "BBB", 800, float(i), "1000", i - 4.0, datetime.date(2007, 1 + i % 12, 1), c) for i in range(40) for c in ("AA", "", None)]
    wild = [flight("AAA", "BBB", 800, 1e300, "1000", -1e300, datetime.date(2007, 1, 1))]
    now = [flight(None, None, None, 3.0, carrier=None), flight("NEW", "BBB", 900, 3.0, carrier="ZZ"), flight("NEW", "BBB", 900, 3.0, carrier="ZZ"), flight("AAA", "BBB", 900, 1e308)]
    left_out = [flight("AAA", "BBB"), flight("AAA", "BBB", 900, float("inf")), flight("AAA", "BBB", 900, float("nan"))]
    rows = prediction.predict_arrival_delays(table(spark, *earlier, *wild, *now, *left_out), str(tmp_path / "model")).collect()
    assert sorted(r["dep_delay"] for r in rows) == [3.0, 3.0, 3.0, 1e308]
    assert all(abs(r["predicted_delay"] - r["dep_delay"]) < 50 for r in rows)
    first_year = prediction.predict_arrival_delays(table(spark, *now), str(tmp_path / "none")).collect()
    assert [r["predicted_delay"] for r in first_year] == [r["dep_delay"] for r in first_year] and not os.path.exists(tmp_path / "none")


# --- feed report ---------------------------------------------------------------------------

def test_report_shows_silent_hours_and_counts_late_messages_through_a_restart(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))

    def send(first, *messages):
        rows = [(None, value and value.encode(), topic, 0, first + i, datetime.datetime(2019, 3, 1, hour, minute), 0) for i, (topic, hour, minute, value) in enumerate(messages)]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def run():
        counts = feed_report.hourly_counts(read_flight_stream(spark, "parquet", path=feed))
        handler = cumulative.snapshot_handler(feed_report.with_silent_hours, out)
        micro_batch.start(counts, handler, checkpoint, output_mode="complete").awaitTermination()
        rows = read_latest_batch(spark, out, feed_report.REPORT_SCHEMA).collect()
        return sorted((r["topic"], r["hour"].hour, r["messages"], r["rejected"]) for r in rows)

    good = f"2008-01-03,{FIELDS}"
    send(0, ("2008", 5, 0, good), ("2008", 5, 59, None), ("2008", 8, 0, good), ("2007", 23, 30, "x"), ("2009", 1, 0, good))
    expected = [("2007", 23, 1, 1), ("2008", 5, 2, 1), ("2008", 6, 0, 0), ("2008", 7, 0, 0), ("2008", 8, 1, 0)]
    assert run() == expected and run() == expected
    send(5, ("2008", 6, 30, good), ("2008", 4, 0, "x"))
    assert run() == [("2007", 23, 1, 1), ("2008", 4, 1, 1), ("2008", 5, 2, 1), ("2008", 6, 1, 0), ("2008", 7, 0, 0), ("2008", 8, 1, 0)]
