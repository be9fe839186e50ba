"""Per-group rankings: the k lowest scores and the best row.

Both are window functions filtered on their rank. Spark plans a filter on
``row_number``/``dense_rank`` as a ``WindowGroupLimit`` on both sides of the
shuffle, so each map task forwards at most k rows per group and a hot group
never ships all its rows to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLLAPSE = "collapse"
KEEP = "keep"


def lowest_k(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    label: str,
    k: int = 10,
    ties: str = COLLAPSE,
    rank_name: str = "rank",
) -> DataFrame:
    """Per group of ``keys``, the rows with the k lowest ``score`` values, ranked from 1.

    ``ties="collapse"`` ranks distinct scores by dense rank and keeps one row
    per score, labelled with the smallest label that has it (binary string
    order), so a group has min(k, distinct scores) rows. ``ties="keep"`` orders
    by score and then label and keeps the first k rows, tied labels included.
    Output columns: keys, label, score, rank (bigint).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    group = Window.partitionBy(*keys)
    if ties == COLLAPSE:
        ranked = df.withColumn(rank_name, F.dense_rank().over(group.orderBy(F.col(score).asc())))
        kept = ranked.where(F.col(rank_name) <= k)
        out = kept.groupBy(*keys, score, rank_name).agg(F.min(label).alias(label))
    elif ties == KEEP:
        order = group.orderBy(F.col(score).asc(), F.col(label).asc())
        out = df.withColumn(rank_name, F.row_number().over(order)).where(F.col(rank_name) <= k)
    else:
        raise ValueError(f"ties must be '{COLLAPSE}' or '{KEEP}', not {ties!r}")
    return out.select(*keys, label, score, F.col(rank_name).cast("bigint").alias(rank_name))


def best_row(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per group of ``keys``, the single row that sorts first by ``order``.

    Give ``order`` enough columns to make the choice deterministic.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def top_n(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows of a total order, numbered 1 to n in column ``position``.

    The limit runs before the numbering, so only n rows reach the final window.
    """
    head = df.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias(position), *df.columns)
