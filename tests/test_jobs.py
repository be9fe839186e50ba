"""Text files in, delimited files out: line numbers, formats, order, strict ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from flightlens.plans import jobs
from flightlens.sources.text import read_text_lines
from tests.test_golden import GOLDEN


def _write_files(folder, contents: dict[str, str]):
    os.makedirs(folder, exist_ok=True)
    for name, text in contents.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write(text)


def _read_lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(folder, name)) as fh:
            out.extend(fh.read().splitlines())
    return out


def test_line_numbers_survive_split_files(spark, tmp_path):
    # Invented lines; a small split size cuts each file into several blocks.
    lines_a = [f"2008-01-{d % 28 + 1:02d},AA,{d},ORD,LAX,0800,{d}.00,1030,{d}.00" for d in range(4000)]
    lines_b = [f"1999-03-{d % 28 + 1:02d},UA,{d},JFK,SFO,1300,-{d}.00,1530,1.00\r" for d in range(2500)]
    folder = str(tmp_path / "in")
    _write_files(folder, {"a.csv": "\n".join(lines_a) + "\n", "b.csv": "\n".join(lines_b)})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = read_text_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["value"]
    assert by_file["a.csv"] == {i + 1: v for i, v in enumerate(lines_a)}
    assert by_file["b.csv"] == {i + 1: v for i, v in enumerate(lines_b)}


@pytest.fixture()
def golden_lines(spark, tmp_path):
    folder = str(tmp_path / "golden")
    _write_files(folder, {"2008.csv": GOLDEN})
    return read_text_lines(spark, folder)


def test_traffic_job_writes_tab_lines_and_refuses_existing_output(spark, golden_lines, tmp_path):
    out = str(tmp_path / "traffic")
    jobs.run_airport_traffic(golden_lines, out)
    assert _read_lines(out) == ["JFK\t5", "LAX\t9", "ORD\t8"]
    with pytest.raises(AnalysisException):
        jobs.run_airport_traffic(golden_lines, out)


def test_ranking_job_lines_in_key_then_rank_order(spark, golden_lines, tmp_path):
    out = str(tmp_path / "rank")
    jobs.run_top_carriers_by_origin(golden_lines, out)
    assert _read_lines(out) == [
        "JFK,AA,-5.0", "JFK,UA,1.0", "LAX,AA,7.0", "LAX,UA,12.0", "ORD,AA,2.5", "ORD,UA,6.0", "ORD,DL,21.0",
    ]


def test_best_flights_job_lines(spark, golden_lines, tmp_path):
    out = str(tmp_path / "best")
    jobs.run_best_flights_by_half_day(golden_lines, out)
    assert _read_lines(out) == [
        "2007-12-31,JFK,ORD,AA,103,600,1.0",
        "2008-01-03,ORD,JFK,DL,301,1159,4.0",
        "2008-01-03,ORD,LAX,UA,200,930,-8.0",
        "2008-01-03,ORD,LAX,UA,201,1201,20.0",
        "2008-01-05,LAX,JFK,AA,102,2400,-1.0",
    ]


def test_saved_means_round_trip_exactly(spark, tmp_path):
    # Invented means that need all 17 digits or an exponent.
    rows = [("A", "X", 1.0 / 3.0), ("A", "Y", -2.0 / 3.0), ("B", "X", 1e-4), ("B", "Y", 5.0)]
    means = spark.createDataFrame(rows, "origin string, carrier string, avg_delay double")
    out = str(tmp_path / "means")
    jobs.write_delimited(means, out, ["origin", "carrier", "avg_delay"])
    back = jobs.read_delimited(spark, out, jobs.SAVED_MEANS_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_ingest_partitions_by_year_and_quarantines(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_files(folder, {"x.csv": GOLDEN + "someday,AA,1,ORD,LAX,0800,5,1030,4\n\n"})
    lines = read_text_lines(spark, folder)
    out, quarantine = str(tmp_path / "flights"), str(tmp_path / "bad")
    jobs.run_ingest(lines, out, quarantine)
    table = spark.read.parquet(out)
    assert sorted(r["year"] for r in table.select("year").distinct().collect()) == [2007, 2008]
    assert table.count() == 11
    bad = {r["line_no"]: r["parse_error"] for r in spark.read.parquet(quarantine).collect()}
    assert bad == {12: "flight_date", 13: "short_line"}


def test_strict_ingest_fails_and_writes_no_table(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_files(folder, {"x.csv": GOLDEN + "2008-01-03,AA,1,ORD,LAX,0800,5,1030,NA\n"})
    out = str(tmp_path / "flights")
    with pytest.raises(ValueError, match="arr_delay"):
        jobs.run_ingest(read_text_lines(spark, folder), out, None, strict=True)
    assert not os.path.exists(out)
    _write_files(folder, {"x.csv": GOLDEN})
    jobs.run_ingest(read_text_lines(spark, folder), out, None, strict=True)
    assert spark.read.parquet(out).count() == 11


def test_line_numbers_hold_when_the_split_changes(spark, tmp_path):
    folder = str(tmp_path / "in")
    _write_files(folder, {"a.csv": "\n".join(str(i) for i in range(1, 20001))})
    lines = read_text_lines(spark, folder)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000 and all(str(r["line_no"]) == r["value"] for r in rows)


def test_fields_that_a_job_does_not_need_are_not_parsed(spark, golden_lines):
    plan = jobs._flights(golden_lines, "airport_traffic")._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower() and "try_cast" not in plan.lower() and " rlike " not in plan.lower()
