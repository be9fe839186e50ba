"""Serving-table loads: keyed replacement, idempotence, counts."""

from __future__ import annotations

import datetime

from flightlens.plans.serving import load_best_flights, publish_best_flights
from flightlens.schema import SERVING_SCHEMA
from flightlens.sinks.serving import write_serving_table

D = datetime.date

# Invented serving rows of three days and routes.
FIRST = [
    (D(2007, 12, 31), "JFK", "ORD", "AA", "103", 600, 1.0),
    (D(2008, 1, 3), "ORD", "JFK", "DL", "301", 1159, 4.0),
    (D(2008, 1, 3), "ORD", "LAX", "UA", "200", 930, -8.0),
    (D(2008, 1, 3), "ORD", "LAX", "UA", "201", 1201, 20.0),
    (D(2008, 1, 5), "LAX", "JFK", "AA", "102", 2400, -1.0),
]


def _publish(spark, store_rows, update_rows, target):
    store = spark.createDataFrame(store_rows, SERVING_SCHEMA)
    updates = spark.createDataFrame(update_rows, SERVING_SCHEMA)
    report = write_serving_table(updates, target, store)
    return report.rows_written, sorted(tuple(r) for r in spark.read.parquet(target).collect())


def test_publish_steps(spark, tmp_path):
    written, table = _publish(spark, [], FIRST, str(tmp_path / "v1"))
    assert written == 5 and len(table) == 5
    written, again = _publish(spark, table, FIRST, str(tmp_path / "v2"))
    assert written == 5 and again == table
    written, table3 = _publish(spark, again, [(D(2008, 1, 3), "ORD", "LAX", "UA", "200", 930, -9.0)],
                               str(tmp_path / "v3"))
    assert written == 1 and len(table3) == 5
    assert [r[6] for r in table3 if r[5] == 930] == [-9.0]
    written, table4 = _publish(spark, table3, [(D(2008, 1, 7), "ORD", "LAX", "O'X", "9", 700, 0.0)],
                               str(tmp_path / "v4"))
    assert written == 1 and len(table4) == 6


def test_store_repeats_with_other_keys_stay(spark, tmp_path):
    store = FIRST + [FIRST[0]]
    _, table = _publish(spark, store, [FIRST[1]], str(tmp_path / "t"))
    assert table.count(FIRST[0]) == 2 and len(table) == 6


def test_load_lines_last_wins_and_counts(spark, tmp_path):
    store = spark.createDataFrame(FIRST, SERVING_SCHEMA)
    # Invented load lines: a key repeated later with a new delay, a short line, a padded time.
    values = [
        ("a.txt", 1, "2008-01-03,ORD,LAX,UA,200,930,-9.0"),
        ("a.txt", 2, "2008-01-03,ORD,LAX,UA,200,0930,-12.00"),
        ("a.txt", 3, "2008-01-03,ORD,LAX,UA,200"),
        ("b.txt", 1, "2008-01-09,ORD,LAX,UA,210,1300,2.0"),
    ]
    lines = spark.createDataFrame(values, "file_name string, line_no bigint, value string")
    report = load_best_flights(lines, str(tmp_path / "s1"), store)
    assert report.rows_written == 3 and report.rows_rejected == 1
    table = sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "s1")).collect())
    assert len(table) == 6
    assert [r[6] for r in table if r[5] == 930] == [-12.0]
    again = load_best_flights(lines, str(tmp_path / "s2"), spark.read.parquet(str(tmp_path / "s1")))
    assert sorted(tuple(r) for r in spark.read.parquet(again.target).collect()) == table


def test_refresh_through_text_equals_direct_publication(spark, medium, tmp_path):
    from flightlens.plans import jobs
    from flightlens.queries import refresh_best_flight_store_job

    lines, store = (spark.read.parquet(f"{medium}/{t}.parquet") for t in ("flight_lines", "best_flight_store"))
    parsed = jobs._flights(lines)
    publish_best_flights(parsed, str(tmp_path / "direct"), store)
    key = lambda r: tuple((x is None, str(x)) for x in r)
    direct = spark.read.parquet(str(tmp_path / "direct")).collect()
    assert sorted(refresh_best_flight_store_job(spark, medium).collect(), key=key) == sorted(direct, key=key)
