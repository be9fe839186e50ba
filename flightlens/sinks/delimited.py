"""Delimited text output: one line per row, fields joined by a separator.

Lines are built with built-in expressions and written with the text writer,
so nothing is quoted or escaped: a code holding a quote or an apostrophe is
written as it is. A null field is written as an empty string, keeping every
field in its place. Doubles are written unrounded in Java's shortest
round-trip form (``5.0``, ``-3.3333333333333335``, ``1.0E-4``), which reads
back to the same double.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def delimited_line(columns: Sequence[str], sep: str) -> Column:
    """One text line from ``columns``, nulls as empty fields."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *parts).alias("value")


def write_delimited(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    sep: str = ",",
    order_by: Sequence[Column | str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``columns`` of ``df`` as delimited lines into the folder ``path``.

    ``order_by`` sorts the output globally: part files are range partitions
    written in order, and lines within a part keep the order. By default the
    write fails if ``path`` exists.
    """
    out = df.orderBy(*order_by) if order_by else df
    out.select(delimited_line(columns, sep)).write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read delimited lines back with the given schema; fields are split with no quoting.

    Each field is cast to its column type; missing trailing fields are null.
    """
    fields = F.split(F.col("value"), sep, -1)
    return spark.read.text(path).select(
        *[F.get(fields, i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )
