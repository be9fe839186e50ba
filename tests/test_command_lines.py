"""The commands as a user runs them, from input files to output files."""

from __future__ import annotations

import os
import subprocess
import sys
import threading
import time

import pytest

from flightlens.plans import jobs, serving
from flightlens.queries import stream_airport_traffic, stream_carrier_arrival_delay
from flightlens.schema import MESSAGE_SCHEMA
from flightlens.streaming import cli
from tests.test_golden import GOLDEN
from tests.test_jobs import _read_lines, _write_files

FIRST_LINES = {
    "airport_traffic": "JFK\t5", "carrier_arrival_delay": "AA\t", "top_carriers_by_origin": "JFK,", "top_destinations_by_origin": "JFK,",
    "top_carriers_by_route": "JFK,", "best_flights_by_half_day": "2007-",
}


@pytest.fixture()
def texts(tmp_path):
    folder = str(tmp_path / "in")
    _write_files(folder, {"2008.csv": GOLDEN})
    return folder


@pytest.mark.parametrize("job", FIRST_LINES)
def test_question_jobs(spark, texts, tmp_path, job):
    out = str(tmp_path / "out")
    jobs.main([job, texts, "--output", out])
    assert _read_lines(out)[0].startswith(FIRST_LINES[job])


def test_ingest_then_load_published_lines(spark, texts, tmp_path, capsys):
    jobs.main(["ingest", texts, "--output", str(tmp_path / "flights"), "--quarantine", str(tmp_path / "bad")])
    assert spark.read.parquet(str(tmp_path / "flights")).count() == 11
    best = str(tmp_path / "best")
    jobs.main(["best_flights_by_half_day", texts, "--output", best])
    serving.main([best, "--target", str(tmp_path / "store")])
    assert f"rows written: {len(_read_lines(best))}, rows rejected: 0" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "store")).count() == len(_read_lines(best))


def test_a_plain_session_needs_no_settings(texts, tmp_path):
    conf = tmp_path / "conf"
    conf.mkdir()
    (conf / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    out = str(tmp_path / "out")
    command = [sys.executable, "-m", "flightlens.plans.jobs", "airport_traffic", texts, "--output", out]
    subprocess.run(command, env=os.environ | {"SPARK_CONF_DIR": str(conf)}, check=True, capture_output=True, timeout=120)
    assert _read_lines(out)[0] == "JFK\t5"


def _send(spark, folder, lines, first):
    rows = [(None, line.encode(), "2008", 0, first + i, None, 0) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("running", [False, True])
def test_stream_job_resumes_and_refuses_another_runs_folder(spark, tmp_path, running):
    feed, out, checkpoint = (str(tmp_path / n) for n in ("feed", "out", "checkpoint"))
    lines = GOLDEN.splitlines()
    command = ["airport_traffic", "--output", out, "--format", "parquet", "--path", feed, "--preview", "0", *["--running"] * running]
    _send(spark, feed, lines[:4], 0)
    cli.main([*command, "--checkpoint", checkpoint])
    _send(spark, feed, lines[4:], 4)
    cli.main([*command, "--checkpoint", checkpoint])
    rows = spark.read.parquet(out)
    last = rows.where("batch_id = 1") if running else rows
    assert last.groupBy().sum("movements").first()[0] == 2 * len(lines)
    with pytest.raises(ValueError, match="another run"):
        cli.main(command)


def test_a_replayed_batch_is_there_once(spark, tmp_path):
    from flightlens.streaming.sink import batch_folder, write_batch

    write_batch(spark.range(3), 0, str(tmp_path))
    os.remove(os.path.join(batch_folder(str(tmp_path), 0), "_SUCCESS"))
    write_batch(spark.range(3), 0, str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_messages_in_a_folder_of_parts_are_all_read_and_in_order(spark, small, tmp_path):
    spark.read.parquet(f"{small}/flight_messages.parquet").repartition(4).write.parquet(str(tmp_path / "flight_messages.parquet"))
    for query, key in ((stream_airport_traffic, "movements"), (stream_carrier_arrival_delay, "avg_delay")):
        parts, whole = query(spark, str(tmp_path)).collect(), query(spark, small).collect()
        assert [r[key] for r in parts] == pytest.approx([r[key] for r in whole]) and len(whole) > 5
        assert [r[key] for r in whole] == sorted((r[key] for r in whole), reverse=key == "movements")


def test_interval_keeps_the_stream_running_for_later_messages(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    lines = GOLDEN.splitlines()
    _send(spark, feed, lines[:4], 0)
    command = ["airport_traffic", "--output", out, "--format", "parquet", "--path", feed, "--preview", "0", "--interval", "1"]
    job = threading.Thread(target=cli.main, args=[command])
    job.start()

    def wait_for(batch):
        until = time.monotonic() + 60
        while not os.path.exists(f"{out}/batch_id={batch}/_SUCCESS"):
            assert job.is_alive() and time.monotonic() < until
            time.sleep(0.2)

    wait_for(0)
    _send(spark, feed, lines[4:], 4)
    wait_for(1)
    for query in spark.streams.active:
        query.stop()
    job.join(60)
    assert not job.is_alive() and spark.read.parquet(out).groupBy().sum("movements").first()[0] == 2 * len(lines)
