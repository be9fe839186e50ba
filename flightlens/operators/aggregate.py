"""Counts, means and nested lists per key.

Counts and means are ordinary ``groupBy`` aggregates, so Spark combines them
partially inside each map task before the shuffle: a hot key (one airport
holding a third of all rows) ships one partial row per task, not its rows.
Means are unrounded ``sum / count`` in double precision; whole-minute delays
sum exactly, so equal fractions give equal means whatever the row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(*names: str) -> Column:
    """True when every named column is non-null."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Row count per key, as a bigint column ``name``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def mean_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    name: str = "avg_delay",
    count_name: str | None = None,
) -> DataFrame:
    """Unrounded mean of ``value`` per key; optionally the number of values too.

    The caller filters out unusable values and null keys first.
    """
    aggs = [F.avg(value).alias(name)]
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    return df.groupBy(*keys).agg(*aggs)


def nest(df: DataFrame, keys: Sequence[str], fields: Sequence[str], name: str) -> DataFrame:
    """Gather each key's rows into one array of structs, sorted by the fields in order.

    Use it after a per-key limit so that every list stays small.
    """
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
