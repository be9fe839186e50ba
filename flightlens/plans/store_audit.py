"""Audit of the serving table: does it hold the best flights that the flight records give today?

The rows of both sides are grouped together by day, route and half day, so neither side is joined or broadcast, and a key
that only one side has is found like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.timeofday import half_day
from flightlens.plans.analytics import BEST_FLIGHTS_BY_HALF_DAY_SQL, best_flights_by_half_day

AUDIT_KEY = ["date", "src", "dest", "half_day"]
ENTRY = ["carrier", "flight", "deptime", "delay"]


def audit_best_flight_store(flights: DataFrame, store: DataFrame) -> DataFrame:
    """One row per day, route and half day of either side, with the best flight (null if there is none) and a ``status``.

    ``missing``: the table has no row. ``unsupported``: no flight record stands behind the table's rows, as for every
    departure at exactly 1200. ``conflict``: its rows differ from each other. ``current``: they equal the best flight.
    ``outdated``: they don't. ``store_rows`` counts the table's rows, repeats included.
    """
    stored = store.select("date", "src", "dest", half_day(F.col("deptime")).alias("half_day"), F.struct(*ENTRY).alias("stored"))
    best = best_flights_by_half_day(flights).select(
        F.col("flight_date").alias("date"), F.col("origin").alias("src"), "dest", "half_day",
        F.struct("carrier", F.col("flight_num").alias("flight"), F.col("dep_time").alias("deptime"), F.col("arr_delay").alias("delay")).alias("best"),
    )
    both = stored.unionByName(best, allowMissingColumns=True).groupBy(*AUDIT_KEY).agg(
        F.count("stored").alias("store_rows"), F.min("stored").alias("low"), F.max("stored").alias("high"), F.max("best").alias("best"))
    status = (
        F.when(F.col("store_rows") == 0, "missing")
        .when(F.col("best").isNull(), "unsupported")
        .when(~F.col("low").eqNullSafe(F.col("high")), "conflict")
        .when(F.col("low").eqNullSafe(F.col("best")), "current")
        .otherwise("outdated")
    )
    return both.select(*AUDIT_KEY, status.alias("status"), "store_rows", "best.*")


# The audit restated in plain SQL over the views ``flight_records`` and ``best_flight_store``, for tests.
AUDIT_BEST_FLIGHT_STORE_SQL = f"""
WITH best AS ({BEST_FLIGHTS_BY_HALF_DAY_SQL}), stored AS (
  SELECT date, src, dest, CASE WHEN deptime < 1200 THEN 'AM' WHEN deptime > 1200 THEN 'PM' END AS half_day,
         count(*) AS store_rows, count(DISTINCT (carrier, flight, deptime, delay + 0.0)) AS entries,
         min(carrier) AS carrier, min(flight) AS flight, min(deptime) AS deptime, min(delay) AS delay
  FROM best_flight_store GROUP BY ALL
)
SELECT coalesce(s.date, b.flight_date) AS date, coalesce(s.src, b.origin) AS src, coalesce(s.dest, b.dest) AS dest,
       coalesce(s.half_day, b.half_day) AS half_day,
       CASE WHEN s.store_rows IS NULL THEN 'missing' WHEN b.origin IS NULL THEN 'unsupported' WHEN entries > 1 THEN 'conflict'
            WHEN s.carrier IS NOT DISTINCT FROM b.carrier AND s.flight IS NOT DISTINCT FROM b.flight_num
             AND s.deptime IS NOT DISTINCT FROM b.dep_time AND s.delay IS NOT DISTINCT FROM b.arr_delay THEN 'current'
            ELSE 'outdated' END AS status,
       coalesce(s.store_rows, 0) AS store_rows, b.carrier, b.flight_num AS flight, b.dep_time AS deptime, b.arr_delay AS delay
FROM stored s FULL JOIN best b ON s.date = b.flight_date AND s.src = b.origin AND s.dest = b.dest AND s.half_day = b.half_day
"""
