"""Column expressions that split and type positional text fields.

Everything here is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python on the hot path.

Field rules shared by the flight lines and the serving-table lines:

* trailing empty fields are dropped before splitting on commas; there is no
  quoting, so a quote character is part of the value;
* text fields are kept exactly as written (case, spaces, empty strings);
* typed fields ignore surrounding white space (any character of code 32 or
  below) and must then match their strict format, otherwise they are null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the line formats define it: every character of code 32 or below.
WHITE_SPACE = "".join(chr(c) for c in range(33))

# A calendar date written as YYYY-MM-DD.
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# An integer in digits with an optional sign; leading zeros allowed.
_INT_RE = r"^[+-]?[0-9]+\z"
# A finite decimal number: optional sign, digits with an optional fraction,
# and an optional exponent. NaN, Infinity and hexadecimal forms do not match.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def split_fields(line: Column) -> Column:
    """Split a line on commas after dropping its trailing empty fields.

    A line that is empty, or holds only commas, gives one empty field, so its
    field count is 1.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",", -1)


def field(fields: Column, index: int) -> Column:
    """Zero-based field access; null past the end of the line."""
    return F.get(fields, index)


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing characters of code 32 or below."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_date(text: Column) -> Column:
    """Strict YYYY-MM-DD date; null for anything else, including 2008-02-30."""
    s = strip_ws(text)
    return F.when(s.rlike(_DATE_RE), F.try_to_date(s, "yyyy-MM-dd"))


def parse_int(text: Column) -> Column:
    """Integer in digits with an optional sign (0930 is 930); null otherwise."""
    s = strip_ws(text)
    return F.when(s.rlike(_INT_RE), s.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Finite decimal number; null for empty, NA, NaN, Infinity or overflow."""
    s = strip_ws(text)
    d = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL_RE) & (F.abs(d) < F.lit(float("inf"))), d)


def usable(value: Column) -> Column:
    """True for a measure that can enter a mean: non-null and not NaN."""
    return value.isNotNull() & ~F.isnan(value)
