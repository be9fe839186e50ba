"""Loads into the serving table of best flights.

``publish_best_flights`` computes the best morning and afternoon flight per
day and route from flight records and upserts them. ``load_best_flights``
loads text files of serving lines: among well-formed lines with one key the
last one, in (file_name, line_no) order, wins. Both are keyed on
``schema.SERVING_KEY`` and are idempotent: loading the same input twice
gives the same table.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from flightlens.plans.analytics import BEST_FLIGHTS_BY_HALF_DAY_SQL, best_flights_by_half_day
from flightlens.schema import SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from flightlens.sinks.serving import WriteReport, write_serving_table
from flightlens.session import build_session
from flightlens.sources.serving_lines import PARSE_BEST_FLIGHT_LINES_SQL, parse_best_flight_lines
from flightlens.sources.text import read_text_lines


def serving_rows(best: DataFrame) -> DataFrame:
    """Best-flight rows in the serving table's columns; nulls stay null."""
    return best.select(
        F.col("flight_date").alias("date"),
        F.col("origin").alias("src"),
        F.col("dest"),
        F.col("carrier"),
        F.col("flight_num").alias("flight"),
        F.col("dep_time").alias("deptime"),
        F.col("arr_delay").alias("delay"),
    )


def publish_best_flights(
    flights: DataFrame,
    target: str,
    store: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> WriteReport:
    """Upsert the best flights of ``flights`` into the serving table."""
    return write_serving_table(serving_rows(best_flights_by_half_day(flights)), target, store, fmt, options)


def latest_well_formed(parsed: DataFrame) -> DataFrame:
    """Per key, the last well-formed line in (file_name, line_no) order."""
    order = Window.partitionBy(*SERVING_KEY).orderBy(F.col("file_name").desc(), F.col("line_no").desc())
    good = parsed.where(F.col("well_formed"))
    return good.withColumn("_last", F.row_number().over(order)).where(F.col("_last") == 1).select(*SERVING_COLUMNS)


@dataclass
class LoadReport:
    """What a load of serving lines did."""

    rows_written: int
    rows_rejected: int
    rejected: DataFrame
    target: str


def load_best_flights(
    lines: DataFrame,
    target: str,
    store: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> LoadReport:
    """Load serving lines of (file_name, line_no, value) into the serving table.

    ``rows_written`` counts the well-formed lines, ``rows_rejected`` the
    others; ``rejected`` lists them lazily for a caller that keeps them.
    """
    obs = Observation("serving_load")
    parsed = parse_best_flight_lines(lines).observe(
        obs,
        F.count(F.when(F.col("well_formed"), 1)).alias("well_formed"),
        F.count(F.when(~F.col("well_formed"), 1)).alias("rejected"),
    )
    write_serving_table(latest_well_formed(parsed), target, store, fmt, options)
    counts = obs.get
    kept = ["file_name", "line_no", "value"]
    return LoadReport(
        rows_written=int(counts.get("well_formed", 0)),
        rows_rejected=int(counts.get("rejected", 0)),
        rejected=parse_best_flight_lines(lines, kept).where(~F.col("well_formed")).select(*kept),
        target=target,
    )


def main(argv: list[str] | None = None) -> None:
    """``python -m flightlens.plans.serving INPUT... --store CURRENT --target NEW``: load text files of best flights."""
    parser = argparse.ArgumentParser(description="Load text files of best flights into the serving table.")
    parser.add_argument("input", nargs="+", help="text files or folders of best-flight lines")
    parser.add_argument("--store", help="folder of the current table; without it the target starts empty")
    parser.add_argument("--target", required=True, help="folder of the new version of the table")
    args = parser.parse_args(argv)
    spark = build_session("flightlens-load-best-flights")
    store = spark.read.parquet(args.store) if args.store else spark.createDataFrame([], SERVING_SCHEMA)
    report = load_best_flights(read_text_lines(spark, args.input), args.target, store)
    print(f"rows written: {report.rows_written}, rows rejected: {report.rows_rejected}")


# --- the loads restated in plain SQL over the tables as views, for tests ---------------------

def _replace_keys_sql(updates: str) -> str:
    return f"""
WITH updates AS ({updates})
SELECT s.* FROM best_flight_store s
WHERE NOT EXISTS (SELECT 1 FROM updates u
                  WHERE u.date = s.date AND u.src = s.src AND u.dest = s.dest AND u.deptime = s.deptime)
UNION ALL
SELECT date, src, dest, carrier, flight, deptime, delay FROM updates
"""


PUBLISH_BEST_FLIGHTS_SQL = _replace_keys_sql(
    "SELECT flight_date AS date, origin AS src, dest, carrier, flight_num AS flight, dep_time AS deptime, "
    f"arr_delay AS delay FROM ({BEST_FLIGHTS_BY_HALF_DAY_SQL}) best"
)

LOAD_BEST_FLIGHTS_SQL = _replace_keys_sql(
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, src, dest, deptime "
    "ORDER BY file_name DESC, line_no DESC) AS r "
    f"FROM ({PARSE_BEST_FLIGHT_LINES_SQL}) parsed WHERE well_formed) latest WHERE r = 1"
)


if __name__ == "__main__":
    main()
