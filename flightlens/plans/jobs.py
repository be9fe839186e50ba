"""Batch jobs: raw flight text files in, delimited result files out.

Each job parses every line (see ``sources.flight_lines``), answers one
question over the parsed flights and writes the answer as delimited text,
failing if the output folder exists. A flagged line still counts wherever
the columns a question uses are present; for example a header line is a
flight from airport ``origin`` to ``dest``.

Each ``run_*`` function takes the lines as a DataFrame of
``(value)`` (from ``sources.text`` or a table; ingest also needs file_name and line_no),
writes the output and returns the result as a DataFrame. ``main`` is the
command-line entry point, taking input and output paths.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from flightlens.operators.ranking import lowest_k
from flightlens.plans import analytics
from flightlens.sinks.delimited import read_delimited, write_delimited
from flightlens.sinks.folders import require_new
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightlens.session import build_session, checkpoint_root, scratch_path
from flightlens.sources.flight_lines import _FIELD_SQL, flights_with, parse_flight_fields
from flightlens.sources.text import read_plain_lines, read_text_lines


def _flights(lines: DataFrame, question: str | None = None) -> DataFrame:
    """The flights with the columns that ``question`` reads, all by default; the others are null. Parsed flights are taken as they are."""
    if "value" not in lines.columns:
        return lines
    return flights_with(lines, analytics.READS[question] if question else FLIGHT_COLUMNS)


def _kept(result: DataFrame, keep_result: bool) -> DataFrame:
    """With ``keep_result`` the result is saved once in the checkpoint folder, so
    the write and the caller both read it instead of parsing the input again."""
    if not keep_result:
        return result
    checkpoint_root(result.sparkSession)
    return result.checkpoint()


def run_airport_traffic(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Movements per airport, written as ``airport<TAB>movements``."""
    result = _kept(analytics.airport_traffic(_flights(lines, "airport_traffic")), keep_result)
    write_delimited(result, output, ["airport", "movements"], sep="\t", order_by=["airport"])
    return result


def run_carrier_arrival_delay(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Mean arrival delay per carrier, written as ``carrier<TAB>mean``."""
    result = _kept(analytics.carrier_arrival_delay(_flights(lines, "carrier_arrival_delay")), keep_result)
    write_delimited(result, output, ["carrier", "avg_delay"], sep="\t", order_by=["carrier"])
    return result


def run_top_carriers_by_origin(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Per origin, the ten lowest distinct mean departure delays, as ``origin,carrier,mean``."""
    result = _kept(analytics.top_carriers_by_origin(_flights(lines, "top_carriers_by_origin")), keep_result)
    write_delimited(result, output, ["origin", "carrier", "avg_delay"], order_by=["origin", "rank"])
    return result


def run_top_destinations_by_origin(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Per origin, the ten lowest distinct mean departure delays, as ``origin,dest,mean``."""
    result = _kept(analytics.top_destinations_by_origin(_flights(lines, "top_destinations_by_origin")), keep_result)
    write_delimited(result, output, ["origin", "dest", "avg_delay"], order_by=["origin", "rank"])
    return result


def run_top_carriers_by_route(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Per route, the ten lowest distinct mean arrival delays, as ``origin,dest,carrier,mean``."""
    result = _kept(analytics.top_carriers_by_route(_flights(lines, "top_carriers_by_route")), keep_result)
    write_delimited(result, output, ["origin", "dest", "carrier", "avg_delay"], order_by=["origin", "dest", "rank"])
    return result


def run_best_flights_by_half_day(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Best morning and afternoon flight per day and route, as
    ``date,origin,dest,carrier,flight,dep_time,arr_delay``, AM before PM."""
    result = _kept(analytics.best_flights_by_half_day(_flights(lines, "best_flights_by_half_day")), keep_result)
    write_delimited(
        result,
        output,
        ["flight_date", "origin", "dest", "carrier", "flight_num", "dep_time", "arr_delay"],
        order_by=["flight_date", "origin", "dest", "half_day"],
    )
    return result


# --- the two-stage ranking: saved means in, ranking out ------------------------------------

SAVED_MEANS_SCHEMA = StructType(
    [StructField("origin", StringType()), StructField("carrier", StringType()), StructField("avg_delay", DoubleType())]
)


def save_origin_carrier_means(flights: DataFrame, output: str) -> None:
    """First stage: per (origin, carrier) mean departure delays as ``origin,carrier,mean`` lines."""
    means = analytics.origin_carrier_departure_delay(flights)
    write_delimited(means, output, ["origin", "carrier", "avg_delay"])


def rank_saved_origin_carrier_means(spark: SparkSession, saved: str, k: int = analytics.TOP_K) -> DataFrame:
    """Second stage: read saved means and keep the k lowest distinct means per origin."""
    means = read_delimited(spark, saved, SAVED_MEANS_SCHEMA)
    return lowest_k(means, ["origin"], "avg_delay", "carrier", k)


# --- all questions from one parse -----------------------------------------------------------

ANSWER_COLUMNS = ["airport", "movements", "flight_date", "origin", "dest", "half_day", "carrier", "flight_num", "dep_time",
                  "arr_delay", "avg_delay", "rank"]


def run_all_questions(lines: DataFrame, output: str, keep_result: bool = False) -> DataFrame:
    """Answer every question of ``JOBS`` into its own folder ``output``/<question>, as its own job would.

    The lines are read and parsed once, into a working table. Returns all answers as one table: the question's name and
    the columns of ``ANSWER_COLUMNS``, null where a question has none of them.
    """
    spark = lines.sparkSession
    require_new(spark, *[f"{output}/{name}" for name in JOBS])
    staged = scratch_path(spark, "parsed-flights")
    _flights(lines).write.parquet(staged)
    flights = spark.read.parquet(staged)
    answers = [run(flights, f"{output}/{name}", keep_result).withColumn("question", F.lit(name)) for name, run in JOBS.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), answers).select("question", *ANSWER_COLUMNS)


# --- ingest: typed table partitioned by year, and quarantine -------------------------------

INGESTED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), *FLIGHT_SCHEMA.fields, StructField("year", IntegerType())]
)


def run_ingest(lines: DataFrame, output: str, quarantine: str | None, strict: bool = False) -> None:
    """Write clean flights partitioned by year to ``output`` and flagged lines to ``quarantine``.

    The lines are parsed once, into a working table. With ``strict`` a flagged line stops the job before anything is
    written to ``output``, so the same command works again once the input is mended.
    """
    require_new(lines.sparkSession, output, *([quarantine] if quarantine else []))
    staged = scratch_path(lines.sparkSession, "parsed-lines")
    parse_flight_fields(lines, "value", keep=["file_name", "line_no", "value"]).write.parquet(staged)
    parsed = lines.sparkSession.read.parquet(staged)
    flagged = F.col("parse_error").isNotNull()
    if strict and (bad := parsed.where(flagged).select("file_name", "line_no", "parse_error").first()):
        raise ValueError(f"flagged flight line: {bad['file_name']}:{bad['line_no']} {bad['parse_error']}")
    table = parsed.where(~flagged).select("file_name", "line_no", *FLIGHT_COLUMNS, F.year("flight_date").alias("year"))
    table.write.mode("errorifexists").partitionBy("year").parquet(output)
    if quarantine:
        parsed.where(flagged).select("file_name", "line_no", "value", "parse_error").write.mode("errorifexists").parquet(quarantine)


# --- command line ---------------------------------------------------------------------------

JOBS: dict[str, Callable[[DataFrame, str], DataFrame]] = {
    "airport_traffic": run_airport_traffic,
    "carrier_arrival_delay": run_carrier_arrival_delay,
    "top_carriers_by_origin": run_top_carriers_by_origin,
    "top_destinations_by_origin": run_top_destinations_by_origin,
    "top_carriers_by_route": run_top_carriers_by_route,
    "best_flights_by_half_day": run_best_flights_by_half_day,
}


def main(argv: list[str] | None = None) -> None:
    """``python -m flightlens.plans.jobs JOB INPUT... --output OUT [--quarantine Q] [--strict]``."""
    parser = argparse.ArgumentParser(description="Flight punctuality batch jobs over raw text files.")
    parser.add_argument("job", choices=[*JOBS, "all_questions", "ingest"])
    parser.add_argument("input", nargs="+", help="text files or folders of flight lines")
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine", help="folder for flagged lines (ingest)")
    parser.add_argument("--strict", action="store_true", help="fail on any flagged line (ingest)")
    args = parser.parse_args(argv)

    spark = build_session(f"flightlens-{args.job}")
    if args.job == "ingest":
        if not args.strict and not args.quarantine:
            parser.error("ingest needs --quarantine unless --strict")
        run_ingest(read_text_lines(spark, args.input), args.output, args.quarantine, args.strict)
    elif args.job == "all_questions":
        run_all_questions(read_plain_lines(spark, args.input), args.output)
    else:
        JOBS[args.job](read_plain_lines(spark, args.input), args.output)


if __name__ == "__main__":
    main()


# --- the jobs restated in plain SQL over a view ``flight_lines``, for tests -----------------

def _over_parsed_lines(sql: str) -> str:
    parsed = _FIELD_SQL.format(keep="file_name, line_no", value="value", source="flight_lines")
    return parsed + ", flight_records AS (SELECT * FROM parsed)\n" + sql


AIRPORT_TRAFFIC_JOB_SQL = _over_parsed_lines(analytics.AIRPORT_TRAFFIC_SQL)
CARRIER_ARRIVAL_DELAY_JOB_SQL = _over_parsed_lines(analytics.CARRIER_ARRIVAL_DELAY_SQL)
TOP_CARRIERS_BY_ORIGIN_JOB_SQL = _over_parsed_lines(analytics.TOP_CARRIERS_BY_ORIGIN_SQL)
TOP_DESTINATIONS_BY_ORIGIN_JOB_SQL = _over_parsed_lines(analytics.TOP_DESTINATIONS_BY_ORIGIN_SQL)
TOP_CARRIERS_BY_ROUTE_JOB_SQL = _over_parsed_lines(analytics.TOP_CARRIERS_BY_ROUTE_SQL)
BEST_FLIGHTS_BY_HALF_DAY_JOB_SQL = _over_parsed_lines(analytics.BEST_FLIGHTS_BY_HALF_DAY_SQL)

INGEST_FLIGHT_LINES_SQL = (
    _FIELD_SQL.format(keep="file_name, line_no", value="value", source="flight_lines")
    + "SELECT file_name, line_no, flight_date, carrier, flight_num, origin, dest, dep_time, dep_delay, arr_time, "
    + "arr_delay, CAST(year(flight_date) AS INTEGER) AS year FROM parsed WHERE parse_error IS NULL"
)

# Saving and reading the means back loses no bits, so the ranking equals the direct one.
RANK_SAVED_ORIGIN_CARRIER_MEANS_SQL = analytics.TOP_CARRIERS_BY_ORIGIN_SQL

ANSWER_ALL_QUESTIONS_SQL = _over_parsed_lines(f"SELECT question, {', '.join(ANSWER_COLUMNS)} FROM (" + " UNION ALL BY NAME ".join(
    [f"SELECT '{name}' AS question, * FROM ({sql}) {name}" for name, sql in {
        "best_flights_by_half_day": analytics.BEST_FLIGHTS_BY_HALF_DAY_SQL,
        "airport_traffic": analytics.AIRPORT_TRAFFIC_SQL,
        "carrier_arrival_delay": analytics.CARRIER_ARRIVAL_DELAY_SQL,
        "top_carriers_by_origin": analytics.TOP_CARRIERS_BY_ORIGIN_SQL,
        "top_destinations_by_origin": analytics.TOP_DESTINATIONS_BY_ORIGIN_SQL,
        "top_carriers_by_route": analytics.TOP_CARRIERS_BY_ROUTE_SQL,
    }.items()]) + ") answers")
