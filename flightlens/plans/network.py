"""Distances in the network of airports: how many flights lead from one to another.

The search runs from all airports at once, one flight further in every step. A step joins only the pairs that the step before
it found, and is written to the shared working folder, so the plan stays short and a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import scratch_path


def fewest_flights_between_airports(flights: DataFrame) -> DataFrame:
    """For every two different airports with a way from ``origin`` to ``dest``, the smallest number of ``flights`` on it.

    Every record of a flight between two different airports links them in its direction, cancelled or not. There is no
    upper limit on the number of flights.
    """
    spark, folder = flights.sparkSession, scratch_path(flights.sparkSession, "airport_pairs")

    def stored(pairs: DataFrame, steps: int) -> DataFrame:
        pairs.withColumn("flights", F.lit(steps).cast("long")).write.parquet(f"{folder}/{steps}")
        return spark.read.parquet(f"{folder}/{steps}")

    steps = 1
    found = newest = stored(flights.where(F.col("origin") != F.col("dest")).select("origin", "dest").distinct(), steps)
    onward = found.select(F.col("origin").alias("via"), F.col("dest").alias("next"))
    while not newest.isEmpty():
        steps += 1
        further = newest.join(onward, F.col("dest") == F.col("via")).where(F.col("origin") != F.col("next"))
        reached = further.select("origin", F.col("next").alias("dest")).distinct()
        newest = stored(reached.join(found, ["origin", "dest"], "left_anti"), steps)
        found = found.union(newest)
    return found
