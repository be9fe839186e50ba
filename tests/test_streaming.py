"""Stream jobs: batch isolation, restart from a checkpoint, running totals."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from flightlens.plans import analytics
from flightlens.schema import MESSAGE_SCHEMA
from flightlens.sources.messages import read_flight_stream
from flightlens.streaming import cumulative, micro_batch
from flightlens.streaming.sink import read_batches, read_latest_batch
from tests.test_golden import GOLDEN

LINES = GOLDEN.splitlines()


def _stage(spark, folder):
    """Two message files (lines 1-4, then 5-11) written one after the other, topic = flight year."""
    os.makedirs(folder)
    offset = 0
    for part, chunk in enumerate([LINES[:4], LINES[4:]]):
        rows = []
        for line in chunk:
            rows.append((None, line.encode(), line[:4], 0, offset, None, 0))
            offset += 1
        df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
        df.coalesce(1).write.parquet(f"{folder}/part{part}")
        time.sleep(1.1)


@pytest.fixture()
def feed(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _stage(spark, folder)
    return folder


def _stream(spark, feed, years=range(1988, 2009)):
    stream = read_flight_stream(spark, "parquet", years, path=feed,
                                options={"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"})
    return micro_batch.decoded_flights(stream, years)


def _run(spark, feed, question, out, checkpoint, years=range(1988, 2009)):
    handler = micro_batch.batch_handler(question, out, preview_rows=0)
    micro_batch.start(_stream(spark, feed, years), handler, checkpoint).awaitTermination()


def test_each_batch_stands_alone(spark, feed, tmp_path):
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _run(spark, feed, micro_batch.airport_traffic_batch, out, ckpt)
    schema = analytics.airport_traffic(spark.createDataFrame([], MESSAGE_SCHEMA).selectExpr(
        "CAST(NULL AS STRING) origin", "CAST(NULL AS STRING) dest", "CAST(NULL AS DATE) flight_date",
        "CAST(NULL AS STRING) carrier", "CAST(NULL AS STRING) flight_num")).schema
    rows = {(r["batch_id"], r["airport"]): r["movements"] for r in read_batches(spark, out, schema).collect()}
    assert rows == {(0, "LAX"): 4, (0, "ORD"): 4, (1, "JFK"): 5, (1, "LAX"): 5, (1, "ORD"): 4}

    # A restart with the same checkpoint finds nothing new and adds no batch.
    _run(spark, feed, micro_batch.airport_traffic_batch, out, ckpt)
    assert read_batches(spark, out, schema).count() == len(rows)


def test_carrier_means_per_batch(spark, feed, tmp_path):
    out = str(tmp_path / "out")
    _run(spark, feed, micro_batch.carrier_arrival_delay_batch, out, str(tmp_path / "ckpt"))
    got = {(r["batch_id"], r["carrier"]): r["avg_delay"] for r in spark.read.parquet(out).collect()}
    assert got == {(0, "AA"): -10.0, (0, "UA"): 6.0, (1, "AA"): 0.0, (1, "UA"): 3.0, (1, "DL"): 12.0}


def test_best_flights_lists_per_batch(spark, feed, tmp_path):
    out = str(tmp_path / "out")
    _run(spark, feed, micro_batch.best_flights_by_half_day_batch, out, str(tmp_path / "ckpt"), years=[2008])
    got = {(r["batch_id"], str(r["flight_date"]), r["origin"], r["dest"]): [(e["half_day"], e["flight_num"]) for e in r["best"]]
           for r in spark.read.parquet(out).collect()}
    assert got[(0, "2008-01-03", "ORD", "LAX")] == [("AM", "200"), ("PM", "201")]
    assert got[(1, "2008-01-03", "ORD", "LAX")] == [("PM", "300")]
    assert got[(1, "2008-01-06", "JFK", "LAX")] == []
    assert not any(k[1] == "2007-12-31" for k in got)


def test_running_totals_equal_the_batch_answer(spark, feed, tmp_path):
    root = str(tmp_path / uuid.uuid4().hex)
    state = cumulative.running_route_carrier_means(_stream(spark, feed))
    handler = cumulative.snapshot_handler(cumulative.rank_route_carrier_means, f"{root}/snap")
    micro_batch.start(state, handler, f"{root}/ckpt", output_mode="complete").awaitTermination()
    schema = spark.read.parquet(f"{root}/snap").drop("batch_id").schema
    final = read_latest_batch(spark, f"{root}/snap", schema)
    flights = micro_batch.decoded_flights(spark.read.option("recursiveFileLookup", "true").parquet(feed))
    expected = analytics.top_carriers_by_route(flights)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.select(*final.columns).collect()))
    assert spark.read.parquet(f"{root}/snap").select("batch_id").distinct().count() == 2
