"""Stream job that watches the feed itself: messages and rejected messages per topic and hour of producer time.

The state is one pair of counts per topic and hour, so a late message still counts in its own hour. After every batch the
whole report is published again, with the hours in which a topic was silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from flightlens.sources.flight_lines import parse_flight_fields
from flightlens.sources.messages import ALL_YEARS, decoded_messages_sql, message_text

REPORT_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("hour", TimestampType()), StructField("messages", LongType()), StructField("rejected", LongType()),
])


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Messages and rejected messages per topic and clock hour (UTC), for hours that have any. Needs no watermark."""
    parsed = parse_flight_fields(message_text(messages), "line", keep=["topic", "timestamp"])
    hours = parsed.groupBy("topic", F.window("timestamp", "1 hour").alias("span"))
    counts = hours.agg(F.count("*").alias("messages"), F.count("parse_error").alias("rejected"))
    return counts.select("topic", F.col("span.start").alias("hour"), "messages", "rejected")


def with_silent_hours(counts: DataFrame) -> DataFrame:
    """Add an hour of no messages wherever a topic has none between its first and its last hour."""
    one = F.expr("INTERVAL 1 HOUR")
    following = F.lead("hour").over(Window.partitionBy("topic").orderBy("hour"))
    until = counts.withColumn("last", F.coalesce(following - one, F.col("hour")))
    hours = until.withColumn("each", F.explode(F.sequence("hour", "last", one)))
    heard = F.col("each") == F.col("hour")
    number = [F.when(heard, F.col(c)).otherwise(0).alias(c) for c in ("messages", "rejected")]
    return hours.select("topic", F.col("each").alias("hour"), *number)


# The final report restated in plain SQL over a view ``flight_messages``, for tests.
STREAM_FEED_REPORT_SQL = (
    decoded_messages_sql(ALL_YEARS, keep='topic, "timestamp"')
    + """, hours AS (
  SELECT topic, unnest(generate_series(date_trunc('hour', min("timestamp")), date_trunc('hour', max("timestamp")), INTERVAL 1 HOUR)) AS hour
  FROM parsed GROUP BY topic
)
SELECT h.topic, h.hour, count(p.topic) AS messages, count(p.parse_error) AS rejected
FROM hours h LEFT JOIN parsed p ON p.topic = h.topic AND date_trunc('hour', p."timestamp") = h.hour
GROUP BY h.topic, h.hour
"""
)
