"""Merge the flights of the text files and of the message feed into one table that holds each flight once.

Flights are the same when all nine columns are. Both feeds are parsed once into a working table; copies are then counted in
one grouping, which combines them inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA
from flightlens.session import scratch_path
from flightlens.sinks.folders import require_new
from flightlens.sources.flight_lines import _FIELD_SQL, parse_flight_fields
from flightlens.sources.messages import ALL_YEARS, decoded_messages_sql, message_text, select_topics

MERGED_SCHEMA = StructType(
    [*FLIGHT_SCHEMA.fields, StructField("year", IntegerType()), StructField("line_copies", LongType()), StructField("message_copies", LongType())]
)


def merged_flights(line_flights: DataFrame, message_flights: DataFrame) -> DataFrame:
    """One row per distinct flight with its copies in either input; nulls are equal, and so are 0 and -0."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = line_flights.select(*FLIGHT_COLUMNS, one.alias("lines"), none.alias("messages")).union(
        message_flights.select(*FLIGHT_COLUMNS, none, one))
    merged = both.groupBy(*FLIGHT_COLUMNS).agg(F.sum("lines").alias("line_copies"), F.sum("messages").alias("message_copies"))
    return merged.withColumn("year", F.year("flight_date")).select(*MERGED_SCHEMA.fieldNames())


def run_merge(lines: DataFrame, messages: DataFrame, output: str, quarantine: str) -> None:
    """Write the merged flights by year to ``output`` and what fails parsing to ``quarantine``/lines and /messages.

    ``lines`` has (file_name, line_no, value), ``messages`` the columns of a message source; only the yearly topics count.
    """
    spark = lines.sparkSession
    require_new(spark, output, quarantine)

    def parsed(rows: DataFrame, value: str, keep: list[str], name: str) -> DataFrame:
        staged = scratch_path(spark, f"parsed-{name}")
        parse_flight_fields(rows, value, keep=keep).write.parquet(staged)
        table = spark.read.parquet(staged)
        rejected = table.where("parse_error IS NOT NULL").select(*keep, "parse_error")
        rejected.withColumn("value", F.col("value").cast("string")).write.parquet(f"{quarantine}/{name}")
        return table.where("parse_error IS NULL")

    from_lines = parsed(lines, "value", ["file_name", "line_no", "value"], "lines")
    of_topics = message_text(select_topics(messages, ALL_YEARS))
    from_messages = parsed(of_topics, "line", ["topic", "partition", "offset", "timestamp", "value"], "messages")
    merged_flights(from_lines, from_messages).write.partitionBy("year").parquet(output)


# The merge restated in plain SQL over the views ``flight_lines`` and ``flight_messages``, for tests.
_COLUMNS = ", ".join(FLIGHT_COLUMNS)
_ZEROS = _COLUMNS.replace("dep_delay", "dep_delay + 0.0 AS dep_delay").replace("arr_delay", "arr_delay + 0.0 AS arr_delay")
MERGE_FLIGHT_SOURCES_SQL = f"""
SELECT {_COLUMNS}, CAST(year(flight_date) AS INTEGER) AS year, CAST(sum(l) AS BIGINT) AS line_copies, CAST(sum(m) AS BIGINT) AS message_copies
FROM (SELECT {_ZEROS}, 1 AS l, 0 AS m FROM ({_FIELD_SQL.format(keep="file_name, line_no", value="value", source="flight_lines")}
        SELECT * FROM parsed WHERE parse_error IS NULL) a
      UNION ALL
      SELECT {_ZEROS}, 0, 1 FROM ({decoded_messages_sql(ALL_YEARS)} SELECT * FROM parsed WHERE parse_error IS NULL) b) both_feeds
GROUP BY {_COLUMNS}
"""
