"""Flight messages: one flight line per message value, one topic per year.

The stream jobs subscribe to yearly topics. A message's topic decides
whether it is read, not its flight date, so a flight filed under a
neighbouring year's topic is still read with that topic. The message value is
a flight line in UTF-8 and parses exactly like a line of the text files; a
null value (a tombstone) parses as an empty line.

The same functions serve a batch read of a message table and a stream read
from a broker, since both yield ``topic, partition, offset, value``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.schema import MESSAGE_SCHEMA
from flightlens.sources.flight_lines import _FIELD_SQL, parse_flight_fields

# The yearly topics of the flight feed.
ALL_YEARS = tuple(range(1988, 2009))


def topics_for(years: Iterable[int]) -> list[str]:
    """Topic names of the given years: the four-digit year as text."""
    return [f"{int(y):04d}" for y in years]


def select_topics(messages: DataFrame, years: Iterable[int] = ALL_YEARS) -> DataFrame:
    """Keep the messages of the yearly topics of ``years``."""
    return messages.where(F.col("topic").isin(topics_for(years)))


def message_text(messages: DataFrame) -> DataFrame:
    """Add ``line``: the value as UTF-8 text, an empty line for a null value."""
    return messages.withColumn("line", F.coalesce(F.col("value").cast("string"), F.lit("")))


def decode_flight_messages(messages: DataFrame, years: Iterable[int] = ALL_YEARS) -> DataFrame:
    """Typed flight rows of the messages of the yearly topics of ``years``.

    Columns: topic, partition, offset, the nine flight columns, parse_error.
    Resent copies of a message stay separate rows.
    """
    return parse_flight_fields(
        message_text(select_topics(messages, years)), "line", keep=["topic", "partition", "offset"]
    )


def quarantine_flight_messages(messages: DataFrame, years: Iterable[int] = ALL_YEARS) -> DataFrame:
    """Messages of the topics whose line is flagged, with the reason."""
    decoded = parse_flight_fields(
        message_text(select_topics(messages, years)),
        "line",
        keep=["topic", "partition", "offset", "timestamp", "value"],
    )
    return decoded.where(F.col("parse_error").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("value").cast("string").alias("value"),
        "parse_error",
    )


def kafka_options(years: Iterable[int] = ALL_YEARS, options: dict[str, str] | None = None) -> dict[str, str]:
    """Options of the Kafka source: the yearly topics from the earliest offset, unless ``options`` say otherwise."""
    chosen = dict(options or {})
    if not {"subscribe", "subscribePattern", "assign"} & chosen.keys():
        chosen["subscribe"] = ",".join(topics_for(years))
    return {"startingOffsets": "earliest"} | chosen


def read_flight_stream(
    spark: SparkSession,
    source_format: str,
    years: Iterable[int] = ALL_YEARS,
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the yearly flight topics as a streaming DataFrame.

    With ``source_format="kafka"`` the topics go into ``subscribe`` and, unless
    ``options`` say otherwise, reading starts at the earliest offset, so a run
    without a checkpoint replays everything. Any other format (for example a
    folder of Parquet files holding message records, used where no broker is
    reachable) is read with the message schema and filtered to the topics.
    """
    years = list(years)
    reader = spark.readStream.format(source_format)
    if source_format == "kafka":
        stream = reader.options(**kafka_options(years, options)).load()
        return stream.select("key", "value", "topic", "partition", "offset", "timestamp")
    stream = reader.schema(MESSAGE_SCHEMA).options(**(options or {})).load(path)
    return select_topics(stream, years)


# The decode restated in plain SQL over a view ``flight_messages``, for tests.
def _messages_of_topics_sql(years: Iterable[int]) -> str:
    topics = ", ".join(f"'{t}'" for t in topics_for(years))
    return (
        '(SELECT topic, "partition", "offset", "timestamp", decode(value) AS text, '
        f"coalesce(decode(value), '') AS line FROM flight_messages WHERE topic IN ({topics}))"
    )


def decoded_messages_sql(years: Iterable[int], keep: str = 'topic, "partition", "offset"') -> str:
    """A WITH chain whose last table, ``parsed``, holds the decoded messages of ``years``."""
    return _FIELD_SQL.format(keep=keep, value="line", source=_messages_of_topics_sql(years))


DECODE_FLIGHT_MESSAGES_SQL = decoded_messages_sql(ALL_YEARS) + "SELECT * FROM parsed"

QUARANTINE_FLIGHT_MESSAGES_SQL = (
    decoded_messages_sql(ALL_YEARS, keep='topic, "partition", "offset", "timestamp", text')
    + 'SELECT topic, "partition", "offset", "timestamp", text AS value, parse_error FROM parsed '
    + "WHERE parse_error IS NOT NULL"
)
