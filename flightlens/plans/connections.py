"""Planned connections between two flights of one carrier, and how many of them delays broke.

Flights with the same times and delays are counted before they meet. Arrivals and departures are then joined on airport,
carrier and a slot of the timetable as long as the longest wait, so a busy airport's flights are spread over all days and
hours, and a flight meets only those of the few slots within its reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.operators.aggregate import not_null

SHORTEST_WAIT = 30
LONGEST_WAIT = 180
DAY = 1440


def planned_minute(time: Column, delay: Column) -> Column:
    """Minute of the day, from 0, that an event at ``time`` (hhmm) with ``delay`` minutes was planned for.

    Null if the time is none of the clock (2400 is midnight), or if the delay is null or not finite.
    """
    on_clock = time.between(0, 2400) & (time % 100 < 60)
    minutes = F.floor(time / 100) * 60 + time % 100
    return F.when(on_clock & (F.abs(delay) < float("inf")), F.pmod(minutes - delay, F.lit(float(DAY))))


def missed_connections(flights: DataFrame, shortest: int = SHORTEST_WAIT, longest: int = LONGEST_WAIT) -> DataFrame:
    """Per airport and carrier: planned connections, how many were missed, and their share.

    A connection is a flight X to Y and one Y to Z, with three different airports, planned to leave ``shortest`` to
    ``longest`` minutes after the first one's planned arrival. It is missed if their delays leave less than ``shortest``.
    An arrival earlier in the day than its departure is on the next day. Repeated flights count each time.
    """
    departure, arrival = F.col("departure"), F.col("arrival")
    times = F.struct(
        planned_minute(F.col("dep_time"), F.col("dep_delay")).alias("departure"),
        planned_minute(F.col("arr_time").try_cast("int"), F.col("arr_delay")).alias("arrival"),
    )
    # The one-row generator keeps the times from being worked out again wherever they are used.
    planned = flights.where(not_null("flight_date", "carrier") & (F.col("origin") != F.col("dest"))).select(
        "carrier", "origin", "dest", "dep_delay", "arr_delay", (F.unix_date("flight_date") * DAY).alias("midnight"), F.inline(F.array(times)),
    ).where(departure.isNotNull())
    lands = F.col("midnight") + arrival + F.when(arrival < departure, DAY).otherwise(0)
    arrivals = (
        planned.where(arrival.isNotNull())
        .groupBy(F.col("dest").alias("airport"), "carrier", "origin", lands.alias("lands"), "arr_delay").agg(F.count("*").alias("arrivals"))
        .withColumn("slot", F.explode(F.sequence(F.floor((F.col("lands") + shortest) / longest), F.floor((F.col("lands") + longest) / longest))))
    )
    departures = (
        planned.groupBy(F.col("origin").alias("airport"), "carrier", "dest", (F.col("midnight") + departure).alias("leaves"), "dep_delay")
        .agg(F.count("*").alias("departures"))
        .withColumn("slot", F.floor(F.col("leaves") / longest))
    )
    wait = F.col("leaves") - F.col("lands")
    pairs = arrivals.join(departures, ["airport", "carrier", "slot"]).where(wait.between(shortest, longest) & (F.col("origin") != F.col("dest")))
    number = F.col("arrivals") * F.col("departures")
    missed = wait + F.col("dep_delay") - F.col("arr_delay") < shortest
    counted = pairs.groupBy("airport", "carrier").agg(
        F.sum(number).alias("connections"), F.sum(F.when(missed, number).otherwise(0)).alias("missed"))
    return counted.withColumn("missed_share", F.col("missed") / F.col("connections"))


def _planned_sql(time: str, delay: str) -> str:
    return (f"CASE WHEN {time} BETWEEN 0 AND 2400 AND {time} % 100 < 60 AND isfinite({delay}) "
            f"THEN (({time} // 100 * 60 + {time} % 100 - {delay}) % 1440 + 1440) % 1440 END")


# The count restated in plain SQL over a view ``flight_records``, for tests.
MISSED_CONNECTIONS_SQL = f"""
WITH planned AS (
  SELECT carrier, origin, dest, dep_delay, arr_delay, (flight_date - DATE '1970-01-01') * 1440 AS midnight,
         {_planned_sql("dep_time", "dep_delay")} AS departure, {_planned_sql("TRY_CAST(arr_time AS INTEGER)", "arr_delay")} AS arrival
  FROM flight_records WHERE flight_date IS NOT NULL AND origin <> dest
), timed AS (
  SELECT *, midnight + departure AS leaves, midnight + arrival + CASE WHEN arrival < departure THEN 1440 ELSE 0 END AS lands
  FROM planned WHERE departure IS NOT NULL
)
SELECT airport, carrier, count(*) AS connections, count(*) FILTER (wait + late < 30) AS missed,
       count(*) FILTER (wait + late < 30) / count(*) AS missed_share
FROM (SELECT a.dest AS airport, a.carrier, b.leaves - a.lands AS wait, b.dep_delay - a.arr_delay AS late
      FROM timed a JOIN timed b ON a.carrier = b.carrier AND a.dest = b.origin AND a.origin <> b.dest
       AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180) pairs
GROUP BY airport, carrier
"""
