"""Turn raw flight lines into typed flight columns.

A flight line holds nine comma-separated fields in the order of
``schema.FLIGHT_COLUMNS``. Parsing is lenient and explains itself: a field
that fails its format becomes null, and ``parse_error`` names the first
failing column in field order, or ``short_line`` for a line of fewer than five
fields (whose nine columns are then all null). Fields past the end of a line
are null without error; fields after the ninth are ignored.

The analytics read the parsed columns, so a flagged line still counts
wherever the columns a question uses are present. ``quarantine`` lists the
flagged lines, and ``clean`` keeps the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import field, parse_date, parse_decimal, parse_int, split_fields
from flightlens.schema import FLIGHT_COLUMNS, FLIGHT_SCHEMA

# Fewer fields than this leave no airport pair, and the line is short.
MIN_FIELDS = 5

# Typed fields that can fail, in field order, with their parsers.
_TYPED = {"flight_date": parse_date, "dep_time": parse_int, "dep_delay": parse_decimal, "arr_delay": parse_decimal}


def pick_flight_fields(df: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """Only the named flight columns of the text column ``value``; the other fields are not parsed."""
    split = df.select(split_fields(F.col(value)).alias("_fields"))
    enough = F.size("_fields") >= MIN_FIELDS
    raw = split.select(*[F.when(enough, field(F.col("_fields"), FLIGHT_COLUMNS.index(c))).alias(c) for c in columns])
    # As in parse_flight_fields, a one-row generator keeps the parse from being copied into later filters.
    return raw.select(F.inline(F.array(F.struct(*[_TYPED.get(c, lambda x: x)(F.col(c)).alias(c) for c in columns]))))


def flights_with(df: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """All nine flight columns of the text column ``value``; those not named are null and cost nothing."""
    picked = pick_flight_fields(df, columns, value)
    return picked.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FLIGHT_SCHEMA])


def parse_flight_fields(
    df: DataFrame,
    value: str = "value",
    keep: list[str] | None = None,
    repairs: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse the text column ``value`` into the nine flight columns plus ``parse_error``.

    ``keep`` lists input columns to carry in front of the parsed ones. ``repairs`` changes the text of the named fields
    before they are typed; a field that it makes null is missing, which is no error.
    """
    keep = list(keep or [])
    repairs = repairs or {}
    split = df.select(*keep, split_fields(F.col(value)).alias("_fields"))
    raw = split.select(
        *keep,
        (F.size("_fields") < MIN_FIELDS).alias("_short"),
        *[repairs.get(name, lambda x: x)(field(F.col("_fields"), i)).alias(f"_raw_{name}") for i, name in enumerate(FLIGHT_COLUMNS)],
    )

    def typed(name: str) -> Column:
        source = F.col(f"_raw_{name}")
        value_col = _TYPED[name](source) if name in _TYPED else source
        return F.when(~F.col("_short"), value_col)

    parsed = raw.select(
        *keep,
        "_short",
        *[F.col(f"_raw_{name}") for name in _TYPED],
        *[typed(name).alias(name) for name in FLIGHT_COLUMNS],
    )
    error = F.when(F.col("_short"), F.lit("short_line"))
    for name in _TYPED:
        error = error.when(F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull(), F.lit(name))
    row = F.struct(*[F.col(c) for c in FLIGHT_COLUMNS], error.alias("parse_error"))
    # The parse is computed once per line. Handing its result through a
    # one-row generator stops the optimizer from copying the whole parse into
    # every later filter (predicate push-down substitutes column definitions),
    # which would repeat the split and the pattern matches per condition.
    return parsed.select(*keep, F.inline(F.array(row)))


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """One typed row per line of (file_name, line_no, value), with parse_error."""
    return parse_flight_fields(lines, "value", keep=["file_name", "line_no"])


def flights_of(parsed: DataFrame) -> DataFrame:
    """The nine flight columns of parsed lines, flagged or not.

    The analytics use whatever columns a line provides, as the batch jobs do.
    """
    return parsed.select(*FLIGHT_COLUMNS)


def quarantine_flight_lines(lines: DataFrame) -> DataFrame:
    """Every line whose parse is flagged, unchanged, with the reason."""
    parsed = parse_flight_fields(lines, "value", keep=["file_name", "line_no", "value"])
    return parsed.where(F.col("parse_error").isNotNull()).select("file_name", "line_no", "value", "parse_error")


# The parse restated in plain SQL over a view ``flight_lines``, for tests.
_FIELD_SQL = r"""
WITH split AS (
  SELECT {keep}, string_split(regexp_replace({value}, ',+$', ''), ',') AS f
  FROM {source}
), raw AS (
  SELECT {keep}, len(f) < 5 AS short, f[1] AS r_date, f[2] AS carrier, f[3] AS flight_num, f[4] AS origin,
         f[5] AS dest, f[6] AS r_dep_time, f[7] AS r_dep_delay, f[8] AS arr_time, f[9] AS r_arr_delay,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_date,
         regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dep_time,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_dep_delay,
         regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_arr_delay
  FROM split
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS p_date,
    CASE WHEN regexp_full_match(t_dep_time, '[+-]?[0-9]+') THEN TRY_CAST(t_dep_time AS INTEGER) END AS p_dep_time,
    CASE WHEN regexp_full_match(t_dep_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t_dep_delay AS DOUBLE)) THEN TRY_CAST(t_dep_delay AS DOUBLE) END AS p_dep_delay,
    CASE WHEN regexp_full_match(t_arr_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t_arr_delay AS DOUBLE)) THEN TRY_CAST(t_arr_delay AS DOUBLE) END AS p_arr_delay
  FROM raw
), parsed AS (
  SELECT {keep},
    CASE WHEN NOT short THEN p_date END AS flight_date,
    CASE WHEN NOT short THEN carrier END AS carrier,
    CASE WHEN NOT short THEN flight_num END AS flight_num,
    CASE WHEN NOT short THEN origin END AS origin,
    CASE WHEN NOT short THEN dest END AS dest,
    CASE WHEN NOT short THEN p_dep_time END AS dep_time,
    CASE WHEN NOT short THEN p_dep_delay END AS dep_delay,
    CASE WHEN NOT short THEN arr_time END AS arr_time,
    CASE WHEN NOT short THEN p_arr_delay END AS arr_delay,
    CASE WHEN short THEN 'short_line'
         WHEN r_date IS NOT NULL AND p_date IS NULL THEN 'flight_date'
         WHEN r_dep_time IS NOT NULL AND p_dep_time IS NULL THEN 'dep_time'
         WHEN r_dep_delay IS NOT NULL AND p_dep_delay IS NULL THEN 'dep_delay'
         WHEN r_arr_delay IS NOT NULL AND p_arr_delay IS NULL THEN 'arr_delay' END AS parse_error
  FROM typed
)
"""

PARSE_FLIGHT_LINES_SQL = (
    _FIELD_SQL.format(keep="file_name, line_no", value="value", source="flight_lines")
    + "SELECT * FROM parsed"
)

QUARANTINE_FLIGHT_LINES_SQL = (
    _FIELD_SQL.format(keep="file_name, line_no, value", value="value", source="flight_lines")
    + "SELECT file_name, line_no, value, parse_error FROM parsed WHERE parse_error IS NOT NULL"
)
