"""Connected components of a graph in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import scratch_path


# Shuffle files of a finished write are of no more use; by default they stay until the session's garbage is collected.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written to the shared working folder and read back: later steps neither repeat it nor lose it."""
    spark = frame.sparkSession
    path, before = scratch_path(spark, name), spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return spark.read.schema(frame.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots, given links (a, b) of longs; the root is the component's least node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its smaller ones, to the
    least node it knows. The number of rounds grows with the logarithm of the longest path, and a node with very many
    links only ever passes on one row for each.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    tree, before = stored(links.select(high, low).where("node > root").distinct(), "links"), None
    while True:
        both = tree.union(tree.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        moved = small.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = stored(moved.union(least.select("node", "least")).distinct(), "links")
        now = tree.agg(F.count("*"), F.sum(F.hash("node", "root").cast("long"))).first()
        if now == before:
            return tree
        before = now
