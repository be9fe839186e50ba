"""Stream jobs that keep tables: flight messages landed as typed rows, and the serving table of best flights.

``land_messages`` writes every micro-batch to two tables, typed flights and rejected messages. Both have the batch's number
as their last partition column, and a batch that runs again replaces its own partitions only, so that each message is in
one of the tables, once.

The serving table needs no state in the stream either: every batch adds its own best flights, and the best of all batches'
best flights is the best flight so far. ``current_table`` puts them in place of the stored flights of the same half day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from flightlens.functions.timeofday import half_day
from flightlens.operators.ranking import best_row
from flightlens.plans.analytics import BEST_FLIGHTS_BY_HALF_DAY_SQL, HALF_DAY_KEY, best_flight_order
from flightlens.plans.serving import serving_rows
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA, SERVING_COLUMNS
from flightlens.sources.flight_lines import parse_flight_fields
from flightlens.sources.messages import ALL_YEARS, decoded_messages_sql, message_text

_PLACE = [StructField("topic", StringType()), StructField("partition", IntegerType()), StructField("offset", LongType())]
LANDED_SCHEMA = StructType([*_PLACE, *FLIGHT_SCHEMA.fields, StructField("year", IntegerType())])
QUARANTINE_SCHEMA = StructType(
    [*_PLACE, StructField("timestamp", TimestampType()), StructField("value", StringType()), StructField("parse_error", StringType())]
)


def land_messages(table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function over flight messages: clean flights to ``table`` by year, the others to ``quarantine``."""

    def write(rows: DataFrame, path: str, *partitions: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)

    def handle(messages: DataFrame, batch_id: int) -> None:
        keep = ["topic", "partition", "offset", "timestamp", "value"]
        parsed = parse_flight_fields(message_text(messages), "line", keep=keep).withColumn("batch_id", F.lit(batch_id)).persist()
        try:
            clean = parsed.where("parse_error IS NULL").withColumn("year", F.year("flight_date"))
            write(clean.select(*LANDED_SCHEMA.fieldNames(), "batch_id"), table, "year", "batch_id")
            rejected = parsed.where("parse_error IS NOT NULL").withColumn("value", F.col("value").cast("string"))
            write(rejected.select(*QUARANTINE_SCHEMA.fieldNames(), "batch_id"), quarantine, "batch_id")
        finally:
            parsed.unpersist()

    return handle


def current_table(store: DataFrame, streamed: DataFrame) -> DataFrame:
    """The serving table after a stream of best flights: ``store`` with the half days that ``streamed`` has replaced.

    ``streamed`` holds the best flights of every batch with their departure delay. A streamed flight replaces all stored
    rows of its date, route and half day, whatever their delay; stored departures at exactly 1200 belong to no half day
    and stay, and so do repeated rows.
    """
    best = best_row(streamed, HALF_DAY_KEY, best_flight_order())
    replaced = best.select(F.col("flight_date").alias("date"), F.col("origin").alias("src"), "dest", "half_day")
    kept = store.withColumn("half_day", half_day(F.col("deptime"))).join(replaced, ["date", "src", "dest", "half_day"], "left_anti")
    return kept.select(*SERVING_COLUMNS).union(serving_rows(best))


# --- the final tables restated in plain SQL over ``flight_messages`` and ``best_flight_store``, for tests -------

STREAM_INGEST_FLIGHT_MESSAGES_SQL = (
    decoded_messages_sql(ALL_YEARS)
    + f'SELECT topic, "partition", "offset", {", ".join(FLIGHT_COLUMNS)}, CAST(year(flight_date) AS INTEGER) AS year '
    + "FROM parsed WHERE parse_error IS NULL"
)

STREAM_PUBLISH_BEST_FLIGHTS_SQL = (
    decoded_messages_sql((2008,))
    + f", flight_records AS (SELECT * FROM parsed), best AS ({BEST_FLIGHTS_BY_HALF_DAY_SQL})\n"
    + """SELECT flight_date AS date, origin AS src, dest, carrier, flight_num AS flight, dep_time AS deptime, arr_delay AS delay FROM best
UNION ALL
SELECT date, src, dest, carrier, flight, deptime, delay FROM best_flight_store s
WHERE deptime = 1200 OR NOT EXISTS (
  SELECT 1 FROM best b WHERE b.flight_date = s.date AND b.origin = s.src AND b.dest = s.dest AND (b.dep_time < 1200) = (s.deptime < 1200))
"""
)
