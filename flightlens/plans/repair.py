"""Repair flight lines that failed parsing and add the flights they hold to the typed table.

Most rejected lines are sound but for a detail: a byte-order mark, a lost newline that glues flights together, a date written
month first, or a word such as ``NA`` for a missing number. What still fails goes to a quarantine of pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from flightlens.functions.parsing import strip_ws
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.session import scratch_path
from flightlens.sinks.folders import read_written
from flightlens.sources.flight_lines import _FIELD_SQL, parse_flight_fields

_PLACE = [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("piece", LongType())]
REPAIRED_SCHEMA = StructType([*_PLACE, *FLIGHT_SCHEMA.fields, StructField("year", IntegerType())])
REJECTED_SCHEMA = StructType([*_PLACE, StructField("value", StringType()), StructField("parse_error", StringType())])
PIECE_KEY = [f.name for f in _PLACE]

BYTE_ORDER_MARK = "\ufeff"
# A flight starts with its date, written either way.
FLIGHT_START = "[0-9]{4}-[0-9]{2}-[0-9]{2},|[0-9]{2}/[0-9]{2}/[0-9]{4},"
MISSING = ["", "NA", "NaN"]


def _iso_date(text: Column) -> Column:
    return F.regexp_replace(strip_ws(text), r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")


def _no_missing_word(text: Column) -> Column:
    return F.when(~text.isin(MISSING), text)


_REPAIRS = {"flight_date": _iso_date} | dict.fromkeys(["dep_time", "dep_delay", "arr_time", "arr_delay"], _no_missing_word)


def repaired_pieces(rejected: DataFrame) -> DataFrame:
    """Cut each line of (file_name, line_no, value) into flights and parse these anew.

    Pieces count from 1 within their line. A line with nothing in it gives one piece 0, which fails like any short line.
    """
    text = F.ltrim(F.col("value"), F.lit(BYTE_ORDER_MARK))
    cut = F.filter(F.split(text, f"(?={FLIGHT_START})", -1), lambda piece: piece != "")
    pieces = rejected.select("file_name", "line_no", F.posexplode_outer(cut).alias("position", "piece_text")).select(
        "file_name", "line_no", F.coalesce(F.col("position") + 1, F.lit(0)).cast("long").alias("piece"),
        F.rtrim(F.coalesce("piece_text", F.lit("")), F.lit("\r")).alias("value"))
    return parse_flight_fields(pieces, "value", keep=[*PIECE_KEY, "value"], repairs=_REPAIRS)


def _add_new(rows: DataFrame, path: str, schema: StructType, *partitions: str) -> None:
    """Append the rows whose piece the table at ``path`` doesn't have yet."""
    there = read_written(rows.sparkSession, path, schema).where("piece IS NOT NULL").select(*PIECE_KEY)
    new = rows.select(*schema.fieldNames()).join(there, PIECE_KEY, "left_anti")
    new.select(*schema.fieldNames()).write.mode("append").partitionBy(*partitions).parquet(path)


def run_repair(rejected: DataFrame, table: str, still_rejected: str) -> None:
    """Add the flights found in ``rejected`` lines to ``table``, by year, and the other pieces to ``still_rejected``.

    ``table`` is the one that the ingest job writes; flights added here have their ``piece`` set. Running the job again, also
    after a failure halfway, adds only what is not there yet.
    """
    spark = rejected.sparkSession
    staged = scratch_path(spark, "repaired-pieces")
    repaired_pieces(rejected).write.parquet(staged)
    pieces = spark.read.parquet(staged)
    _add_new(pieces.where("parse_error IS NULL").withColumn("year", F.year("flight_date")), table, REPAIRED_SCHEMA, "year")
    _add_new(pieces.where("parse_error IS NOT NULL"), still_rejected, REJECTED_SCHEMA)


# The repair restated in plain SQL over a view ``flight_lines``, for tests: the rejected lines are cut into pieces, and these
# parsed like lines whose missing words are null.
_REJECTED = _FIELD_SQL.format(keep="file_name, line_no, value", value="value", source="flight_lines") + "SELECT * FROM parsed WHERE parse_error IS NOT NULL"
_PIECES = rf"""(
  SELECT file_name, line_no, CAST(i AS BIGINT) AS piece,
         regexp_replace(rtrim(pieces[i], chr(13)), '^[\x00-\x20]*([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}})[\x00-\x20]*,', '\3-\1-\2,') AS value
  FROM (SELECT file_name, line_no, pieces, unnest(range(1, len(pieces) + 1)) AS i
        FROM (SELECT file_name, line_no, list_filter(string_split(
                regexp_replace(ltrim(value, chr(65279)), '({FLIGHT_START})', chr(30) || '\1', 'g'), chr(30)), lambda p: p <> '') AS pieces
              FROM ({_REJECTED}) rejected) cut) numbered) pieces"""
_PIECE_FIELDS_SQL = _FIELD_SQL.replace("FROM split\n", "FROM known\n").replace(
    "), raw AS (",
    "), known AS (SELECT * REPLACE (list_transform(f, lambda x, i: CASE WHEN i < 6 OR x NOT IN ('', 'NA', 'NaN') THEN x END) AS f) FROM split), raw AS (",
)
REPAIR_FLIGHT_LINES_SQL = (
    _PIECE_FIELDS_SQL.format(keep="file_name, line_no, piece", value="value", source=_PIECES)
    + "SELECT * EXCLUDE (parse_error), CAST(year(flight_date) AS INTEGER) AS year FROM parsed WHERE parse_error IS NULL"
)
