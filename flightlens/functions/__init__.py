"""Column expressions used by the sources and operators."""

from flightlens.functions.parsing import (
    field,
    parse_date,
    parse_decimal,
    parse_int,
    split_fields,
    strip_ws,
    usable,
)
from flightlens.functions.timeofday import half_day

__all__ = [
    "field",
    "half_day",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "split_fields",
    "strip_ws",
    "usable",
]
