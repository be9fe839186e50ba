"""Tables that a stream keeps, the merge of both feeds and all answers at once. All flights are made up for the tests."""

from __future__ import annotations

import datetime
import os

import pytest

from flightlens.operators.filters import for_years
from flightlens.plans import analytics, jobs, line_numbers, merge
from flightlens.schema import LINE_SCHEMA, MESSAGE_SCHEMA, SERVING_SCHEMA
from flightlens.sinks.folders import read_written
from flightlens.sources.messages import kafka_options, read_flight_stream
from flightlens.streaming import landing, micro_batch
from tests.test_golden import GOLDEN
from tests.test_jobs import _read_lines

DAY = datetime.date(2008, 1, 3)


def send(spark, folder, lines, first, topic="2008"):
    rows = [(None, None if x is None else x.encode(), topic, 0, first + i, None, 0) for i, x in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_serving_table_follows_the_stream_through_a_restart(spark, tmp_path):
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    stored = [
        (DAY, "ORD", "LAX", "ZZ", "1", 700, -99.0), (DAY, "ORD", "LAX", "ZZ", "1", 700, -99.0), (DAY, "ORD", "LAX", "ZZ", "2", 1200, 1.0),
        (DAY, "ORD", "LAX", "ZZ", "3", 1900, 1.0), (DAY, "ORD", "LAX ", "ZZ", "4", 700, 1.0),
    ]
    store = spark.createDataFrame(stored, SERVING_SCHEMA)

    def run():
        flights = micro_batch.decoded_flights(read_flight_stream(spark, "parquet", [2008], path=feed), [2008])
        handler = micro_batch.batch_handler(analytics.best_flights_with_departure_delay, out, preview_rows=0)
        micro_batch.start(flights, handler, checkpoint).awaitTermination()
        return sorted((r["src"], r["dest"], r["flight"], r["deptime"], r["delay"]) for r in landing.current_table(store, spark.read.parquet(out)).collect())

    kept = [("ORD", "LAX", "2", 1200, 1.0), ("ORD", "LAX", "3", 1900, 1.0), ("ORD", "LAX ", "4", 700, 1.0)]
    send(spark, feed, ["2008-01-03,AA,10,ORD,LAX,0800,5,1030,4", "2008-01-03,AA,11,ORD,LAX,0900,5,1030,9"], 0)
    assert run() == sorted([*kept, ("ORD", "LAX", "10", 800, 4.0)])
    assert run() == sorted([*kept, ("ORD", "LAX", "10", 800, 4.0)])
    # A better flight at another time, a worse one, a resent one, and one of another topic.
    send(spark, feed, ["2008-01-03,AA,12,ORD,LAX,1130,5,1030,-2", "2008-01-03,AA,13,ORD,LAX,0700,5,1030,50", "2008-01-03,AA,10,ORD,LAX,0800,5,1030,4"], 2)
    send(spark, feed, ["2008-01-03,AA,99,ORD,LAX,1130,5,1030,-50"], 0, "2007")
    assert run() == sorted([*kept, ("ORD", "LAX", "12", 1130, -2.0)])


def test_each_message_lands_once_even_if_its_batch_runs_again(spark, tmp_path):
    feed, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "quarantine", "checkpoint"))
    handler = landing.land_messages(table, quarantine)

    def landed():
        rows = [read_written(spark, table, landing.LANDED_SCHEMA), read_written(spark, quarantine, landing.QUARANTINE_SCHEMA)]
        return [sorted(r["offset"] for r in frame.collect()) for frame in rows]

    def run():
        micro_batch.start(read_flight_stream(spark, "parquet", [2008], path=feed), handler, checkpoint).awaitTermination()

    assert landed() == [[], []]
    send(spark, feed, ["2008-01-03,AA,10,ORD,LAX,0800,5,1030,4", None, "2007-12-31,AA,10,ORD,LAX"], 0)
    run()
    assert landed() == [[0, 2], [1]]
    send(spark, feed, ["bad", "2008-01-03,AA,10,ORD,LAX,0800,5,1030,4"], 3)
    run()
    run()
    again = spark.read.parquet(feed).where("offset >= 3")
    handler(again, 1)
    handler(again, 1)
    assert landed() == [[0, 2, 4], [1, 3]]
    assert {name for name in os.listdir(table) if name.startswith("year=")} == {"year=2007", "year=2008"}


def test_merge_counts_copies_in_both_feeds(spark, tmp_path):
    lines = ["2008-01-03,AA,10,ORD,LAX,0800,0,1030,4", "2008-01-03,AA,10,ORD,LAX,0800,-0.0,1030,4.0", "2008-01-03,AA,10,ORD,LAX", "2008-01-03,AA,10,ORD,lax", "x"]
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], LINE_SCHEMA)
    feed, out, bad = (str(tmp_path / n) for n in ("feed", "out", "bad"))
    send(spark, feed, [lines[0], lines[2], lines[2], None], 0)
    send(spark, feed, [lines[0]], 0, "2009")
    merge.run_merge(table, spark.read.parquet(feed), out, bad)
    got = {(r["dest"], r["dep_delay"]): (r["year"], r["line_copies"], r["message_copies"]) for r in spark.read.parquet(out).collect()}
    assert got == {("LAX", 0.0): (2008, 2, 1), ("LAX", None): (2008, 1, 2), ("lax", None): (2008, 1, 0)}
    assert [spark.read.parquet(f"{bad}/{name}").count() for name in ("lines", "messages")] == [1, 1]
    with pytest.raises(FileExistsError):
        merge.run_merge(table, spark.read.parquet(feed), str(tmp_path / "new"), bad)
    assert not os.path.exists(tmp_path / "new")


def test_all_questions_write_what_each_job_writes(spark, tmp_path):
    lines = spark.createDataFrame([(x,) for x in [*GOLDEN.splitlines(), "date,carrier,num,origin,dest"]], "value string")
    together = jobs.run_all_questions(lines, str(tmp_path / "all"))
    for name, run in jobs.JOBS.items():
        alone = run(lines, str(tmp_path / name))
        assert _read_lines(tmp_path / name) == _read_lines(tmp_path / "all" / name) != []
        answer = together.where(together["question"] == name).select(*alone.columns)
        assert sorted(map(str, answer.collect())) == sorted(map(str, alone.collect()))
    with pytest.raises(FileExistsError):
        jobs.run_all_questions(lines, str(tmp_path / "all"))


def test_lines_of_real_files_keep_their_numbers(spark, tmp_path):
    texts = {"a/1.csv": ["\ufeffdate,carrier", "", "x\r", " y ", ""] + [f"line {i % 7}" for i in range(3000)], "b c.csv": ["only"], "é.csv": [""]}
    rows = [(name, i, x) for name, lines in texts.items() for i, x in enumerate(lines, 1)]
    table = spark.createDataFrame(rows[::-1], LINE_SCHEMA).repartition(4)
    folder = str(tmp_path / "files")
    line_numbers.write_text_files(table, folder)
    for size in ("4k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = line_numbers.numbered_again(table, folder)
            assert sorted(map(tuple, found.collect())) == sorted(rows)
            assert not line_numbers.differences(table, found).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    other = found.where("line_no <> 2 OR file_name <> 'a/1.csv'")
    assert [tuple(r) for r in line_numbers.differences(table, other).collect()] == [("a/1.csv", 2, "", None)]


def test_ingest_without_a_clean_line_gives_an_empty_table(spark, tmp_path):
    out, bad = str(tmp_path / "out"), str(tmp_path / "bad")
    table = spark.createDataFrame([("f", 1, "x")], LINE_SCHEMA)
    jobs.run_ingest(table, out, bad)
    assert read_written(spark, out, jobs.INGESTED_SCHEMA).count() == 0
    with pytest.raises(FileExistsError):  # before the table is written
        jobs.run_ingest(table, str(tmp_path / "new"), bad)
    assert not os.path.exists(tmp_path / "new")


def test_years_skip_folders_of_other_years(spark, tmp_path):
    out = str(tmp_path / "out")
    lines = [("f", i, f"{year}-01-03,AA,{i},ORD,LAX,0800,5,1030,4") for i, year in enumerate([2006, 2007, 2008, 2008])]
    jobs.run_ingest(spark.createDataFrame(lines, LINE_SCHEMA), out, None)
    flights = for_years(spark.read.parquet(out), [2008], year_column="year")
    plan = flights._jdf.queryExecution().executedPlan().toString()
    assert flights.count() == 2 and "PartitionFilters: [isnotnull(year" in plan and len(flights.inputFiles()) >= 1
    assert for_years(spark.read.parquet(out), [2006, 2007]).count() == 2


def test_kafka_options_name_topics_and_first_offsets():
    assert kafka_options([1999, 2000]) == {"subscribe": "1999,2000", "startingOffsets": "earliest"}
    assert kafka_options([1999], {"startingOffsets": "latest", "kafka.bootstrap.servers": "b:1"}) == {
        "subscribe": "1999", "startingOffsets": "latest", "kafka.bootstrap.servers": "b:1"}
    assert kafka_options([1999], {"subscribePattern": "19.*"}) == {"subscribePattern": "19.*", "startingOffsets": "earliest"}


def test_preview_prints_the_first_ten_rows_in_order(spark, tmp_path, capsys):
    flights = micro_batch.decoded_flights(spark.createDataFrame(
        [(None, f"2008-01-03,AA,{i},A{i:02d},B{i:02d}".encode(), "2008", 0, i, None, 0) for i in range(12) for _ in range(i + 1)], MESSAGE_SCHEMA))
    handler = micro_batch.batch_handler(micro_batch.airport_traffic_batch, str(tmp_path), micro_batch.airport_traffic_order())
    handler(flights, 0)
    shown = [line.split("|")[1:3] for line in capsys.readouterr().out.splitlines() if line.startswith("|")][1:]
    assert [[cell.strip() for cell in row] for row in shown] == [[f"{side}{i:02d}", str(i + 1)] for i in range(11, 6, -1) for side in "AB"]
