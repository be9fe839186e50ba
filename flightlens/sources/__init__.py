"""Readers for flight text files, message streams and Parquet tables."""

from flightlens.sources.flight_lines import flights_of, parse_flight_fields, parse_flight_lines, quarantine_flight_lines
from flightlens.sources.messages import (
    ALL_YEARS,
    decode_flight_messages,
    quarantine_flight_messages,
    read_flight_stream,
    select_topics,
    topics_for,
)
from flightlens.sources.serving_lines import parse_best_flight_lines
from flightlens.sources.tables import read_table, table_path
from flightlens.sources.text import read_text_lines

__all__ = [
    "ALL_YEARS",
    "decode_flight_messages",
    "flights_of",
    "parse_best_flight_lines",
    "parse_flight_fields",
    "parse_flight_lines",
    "quarantine_flight_lines",
    "quarantine_flight_messages",
    "read_flight_stream",
    "read_table",
    "read_text_lines",
    "select_topics",
    "table_path",
    "topics_for",
]
