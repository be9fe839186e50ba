"""Parse the text files that feed the serving table of best flights.

A line holds ``date,src,dest,carrier,flight,deptime,delay``. Trailing empty
fields are dropped and the line splits on commas with no quoting, so an
apostrophe or quote stays in a code. A line is well formed when all seven
fields are present and date, deptime and delay parse strictly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import field, parse_date, parse_decimal, parse_int, split_fields
from flightlens.schema import SERVING_COLUMNS


def _parse_time(text: Column) -> Column:
    """A departure time in digits only; null otherwise."""
    return F.when(~text.rlike("[+-]"), parse_int(text))


_TYPED = {"date": parse_date, "deptime": _parse_time, "delay": parse_decimal}


def parse_best_flight_lines(lines: DataFrame, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """One typed row per line of (file_name, line_no, value), with ``well_formed``; ``keep`` lists the input columns to carry along."""
    split = lines.select(*keep, split_fields(F.col("value")).alias("_fields"))
    raw = split.select(
        *keep,
        F.size("_fields").alias("_n"),
        *[field(F.col("_fields"), i).alias(name) for i, name in enumerate(SERVING_COLUMNS)],
    )
    typed = raw.select(
        *keep,
        "_n",
        *[(_TYPED[c](F.col(c)) if c in _TYPED else F.col(c)).alias(c) for c in SERVING_COLUMNS],
    )
    ok = F.col("_n") >= len(SERVING_COLUMNS)
    for name in _TYPED:
        ok = ok & F.col(name).isNotNull()
    return typed.select(*keep, *SERVING_COLUMNS, ok.alias("well_formed"))


# The parse restated in plain SQL over a view ``best_flight_lines``, for tests.
PARSE_BEST_FLIGHT_LINES_SQL = r"""
WITH split AS (
  SELECT file_name, line_no, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM best_flight_lines
), raw AS (
  SELECT file_name, line_no, len(f) AS n, f[2] AS src, f[3] AS dest, f[4] AS carrier, f[5] AS flight,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_date,
         regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_deptime,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t_delay
  FROM split
), typed AS (
  SELECT file_name, line_no, n,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(t_date, '%Y-%m-%d') AS DATE) END AS date,
    src, dest, carrier, flight,
    CASE WHEN regexp_full_match(t_deptime, '[+-]?[0-9]+') THEN TRY_CAST(t_deptime AS INTEGER) END AS deptime,
    CASE WHEN regexp_full_match(t_delay, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
          AND isfinite(TRY_CAST(t_delay AS DOUBLE)) THEN TRY_CAST(t_delay AS DOUBLE) END AS delay
  FROM raw
)
SELECT file_name, line_no, date, src, dest, carrier, flight, deptime, delay,
       n >= 7 AND date IS NOT NULL AND deptime IS NOT NULL AND delay IS NOT NULL AS well_formed
FROM typed
"""
