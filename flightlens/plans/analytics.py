"""The punctuality questions as pure DataFrame -> DataFrame functions.

Every function takes flight records with the columns of
``schema.FLIGHT_SCHEMA`` (a table, parsed text lines or one micro-batch of a
stream) and returns a lazy plan. Codes are compared exactly: case, padding
and the empty string make distinct airports and carriers. Repeated rows count
each time. A mean is over usable values only (non-null, not NaN).

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``flight_records``; the tests run it on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.parsing import usable
from flightlens.functions.timeofday import half_day
from flightlens.operators.aggregate import count_by, mean_by, not_null
from flightlens.operators.filters import endpoints
from flightlens.operators.ranking import COLLAPSE, best_row, lowest_k, top_n

TOP_K = 10

# The flight columns that each question reads; lines and messages need no other field parsed.
READS = {
    "airport_traffic": ["origin", "dest"],
    "carrier_arrival_delay": ["carrier", "arr_delay"],
    "top_carriers_by_origin": ["origin", "carrier", "dep_delay"],
    "top_destinations_by_origin": ["origin", "dest", "dep_delay"],
    "top_carriers_by_route": ["origin", "dest", "carrier", "arr_delay"],
    "best_flights_by_half_day": ["flight_date", "origin", "dest", "carrier", "flight_num", "dep_time", "dep_delay", "arr_delay"],
}


# --- traffic and carrier means ------------------------------------------------------------

def airport_traffic(flights: DataFrame) -> DataFrame:
    """Movements per airport: one per flight at its origin and one at its destination."""
    moves = endpoints(flights.select("origin", "dest", "flight_date", "carrier", "flight_num"))
    return count_by(moves.select("airport"), ["airport"], "movements")


AIRPORT_TRAFFIC_SQL = """
SELECT airport, count(*) AS movements
FROM (SELECT origin AS airport FROM flight_records UNION ALL SELECT dest FROM flight_records) m
WHERE airport IS NOT NULL
GROUP BY airport
"""


def carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay per carrier over its flights with a usable arrival delay."""
    rows = flights.where(not_null("carrier") & usable(F.col("arr_delay")))
    return mean_by(rows, ["carrier"], "arr_delay")


CARRIER_ARRIVAL_DELAY_SQL = """
SELECT carrier, avg(arr_delay) AS avg_delay
FROM flight_records
WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
GROUP BY carrier
"""


def carrier_punctuality_by_year(flights: DataFrame) -> DataFrame:
    """Per flight year, every carrier's rank by mean arrival delay and the change against the year before."""
    rows = flights.where(not_null("flight_date", "carrier") & usable(F.col("arr_delay")))
    yearly = rows.groupBy(F.year("flight_date").alias("year"), "carrier").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("avg_delay"))
    by_year, by_carrier = Window.partitionBy("year").orderBy("avg_delay"), Window.partitionBy("carrier").orderBy("year")
    follows = F.lag("year").over(by_carrier) == F.col("year") - 1
    change = F.when(follows, F.col("avg_delay") - F.lag("avg_delay").over(by_carrier))
    return yearly.select("year", "carrier", "flights", "avg_delay", F.rank().over(by_year).cast("long").alias("rank"), change.alias("change"))


CARRIER_PUNCTUALITY_BY_YEAR_SQL = """
WITH yearly AS (
  SELECT CAST(year(flight_date) AS INTEGER) AS year, carrier, count(*) AS flights, avg(arr_delay) AS avg_delay
  FROM flight_records
  WHERE flight_date IS NOT NULL AND carrier IS NOT NULL AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)
  GROUP BY ALL
)
SELECT y.year, y.carrier, y.flights, y.avg_delay, rank() OVER (PARTITION BY y.year ORDER BY y.avg_delay) AS rank,
  y.avg_delay - p.avg_delay AS change
FROM yearly y LEFT JOIN yearly p ON p.carrier = y.carrier AND p.year = y.year - 1
"""


def busiest_airports_top10(flights: DataFrame) -> DataFrame:
    """The ten airports with the most movements, numbered from the busiest."""
    traffic = airport_traffic(flights)
    return top_n(traffic, [F.col("movements").desc(), F.col("airport").asc()], TOP_K)


BUSIEST_AIRPORTS_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movements DESC, airport) AS BIGINT) AS position, airport, movements
FROM ({AIRPORT_TRAFFIC_SQL}) t
ORDER BY movements DESC, airport
LIMIT 10
"""


def punctual_carriers_top10(flights: DataFrame) -> DataFrame:
    """The ten carriers with the lowest mean arrival delay, numbered from the most punctual."""
    means = carrier_arrival_delay(flights)
    return top_n(means, [F.col("avg_delay").asc(), F.col("carrier").asc()], TOP_K)


PUNCTUAL_CARRIERS_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_delay, carrier) AS BIGINT) AS position, carrier, avg_delay
FROM ({CARRIER_ARRIVAL_DELAY_SQL}) t
ORDER BY avg_delay, carrier
LIMIT 10
"""


# --- group means and their rankings -------------------------------------------------------

# (keys, label, measure) of the three rankings.
_ORIGIN_CARRIER = (["origin"], "carrier", "dep_delay")
_ORIGIN_DEST = (["origin"], "dest", "dep_delay")
_ROUTE_CARRIER = (["origin", "dest"], "carrier", "arr_delay")


def _group_means(flights: DataFrame, keys: list[str], label: str, measure: str, count_name: str | None) -> DataFrame:
    rows = flights.where(not_null(*keys, label) & usable(F.col(measure))).select(*keys, label, measure)
    return mean_by(rows, [*keys, label], measure, "avg_delay", count_name)


def _ranking(flights: DataFrame, spec: tuple, k: int, ties: str) -> DataFrame:
    keys, label, measure = spec
    return lowest_k(_group_means(flights, keys, label, measure, None), keys, "avg_delay", label, k, ties)


def origin_carrier_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay and number of flights per (origin, carrier)."""
    keys, label, measure = _ORIGIN_CARRIER
    return _group_means(flights, keys, label, measure, "flights")


def origin_dest_departure_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay and number of flights per (origin, dest)."""
    keys, label, measure = _ORIGIN_DEST
    return _group_means(flights, keys, label, measure, "flights")


def route_carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    """Mean arrival delay and number of flights per (origin, dest, carrier)."""
    keys, label, measure = _ROUTE_CARRIER
    return _group_means(flights, keys, label, measure, "flights")


def top_carriers_by_origin(flights: DataFrame, k: int = TOP_K, ties: str = COLLAPSE) -> DataFrame:
    """Per origin, the k lowest mean departure delays among its carriers."""
    return _ranking(flights, _ORIGIN_CARRIER, k, ties)


def top_destinations_by_origin(flights: DataFrame, k: int = TOP_K, ties: str = COLLAPSE) -> DataFrame:
    """Per origin, the k lowest mean departure delays among its destinations."""
    return _ranking(flights, _ORIGIN_DEST, k, ties)


def top_carriers_by_route(flights: DataFrame, k: int = TOP_K, ties: str = COLLAPSE) -> DataFrame:
    """Per directed route, the k lowest mean arrival delays among its carriers."""
    return _ranking(flights, _ROUTE_CARRIER, k, ties)


def _means_sql(keys: list[str], label: str, measure: str, with_count: bool) -> str:
    cols = ", ".join([*keys, label])
    nn = " AND ".join(f"{c} IS NOT NULL" for c in [*keys, label])
    count = f", count({measure}) AS flights" if with_count else ""
    return (
        f"SELECT {cols}, avg({measure}) AS avg_delay{count} FROM flight_records "
        f"WHERE {nn} AND {measure} IS NOT NULL AND NOT isnan({measure}) GROUP BY {cols}"
    )


def _collapse_sql(keys: list[str], label: str, measure: str) -> str:
    ks = ", ".join(keys)
    return f"""
SELECT {ks}, min({label}) AS {label}, avg_delay, CAST(r AS BIGINT) AS rank
FROM (SELECT *, dense_rank() OVER (PARTITION BY {ks} ORDER BY avg_delay) AS r
      FROM ({_means_sql(keys, label, measure, False)}) means) ranked
WHERE r <= 10
GROUP BY {ks}, avg_delay, r
"""


def _keep_sql(keys: list[str], label: str, measure: str) -> str:
    ks = ", ".join(keys)
    return f"""
SELECT {ks}, {label}, avg_delay, CAST(r AS BIGINT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY {ks} ORDER BY avg_delay, {label}) AS r
      FROM ({_means_sql(keys, label, measure, False)}) means) ranked
WHERE r <= 10
"""


ORIGIN_CARRIER_DEPARTURE_DELAY_SQL = _means_sql(*_ORIGIN_CARRIER, True)
ORIGIN_DEST_DEPARTURE_DELAY_SQL = _means_sql(*_ORIGIN_DEST, True)
ROUTE_CARRIER_ARRIVAL_DELAY_SQL = _means_sql(*_ROUTE_CARRIER, True)
TOP_CARRIERS_BY_ORIGIN_SQL = _collapse_sql(*_ORIGIN_CARRIER)
TOP_DESTINATIONS_BY_ORIGIN_SQL = _collapse_sql(*_ORIGIN_DEST)
TOP_CARRIERS_BY_ROUTE_SQL = _collapse_sql(*_ROUTE_CARRIER)
TOP_CARRIERS_BY_ORIGIN_KEEP_TIES_SQL = _keep_sql(*_ORIGIN_CARRIER)
TOP_DESTINATIONS_BY_ORIGIN_KEEP_TIES_SQL = _keep_sql(*_ORIGIN_DEST)
TOP_CARRIERS_BY_ROUTE_KEEP_TIES_SQL = _keep_sql(*_ROUTE_CARRIER)


# --- best morning and afternoon flight ----------------------------------------------------

HALF_DAY_KEY = ["flight_date", "origin", "dest", "half_day"]


def best_flight_order() -> list:
    """Lowest arrival delay first; tie-breaks each ascending with nulls last."""
    return [
        F.col("arr_delay").asc(),
        F.col("dep_time").asc_nulls_last(),
        F.col("carrier").asc_nulls_last(),
        F.col("flight_num").asc_nulls_last(),
        F.col("dep_delay").asc_nulls_last(),
    ]


def eligible_for_best(flights: DataFrame) -> DataFrame:
    """Flights with a day, a route and a usable arrival delay, labelled by half day.

    ``half_day`` is null for a departure at exactly 1200 or without a time.
    """
    rows = flights.where(not_null("flight_date", "origin", "dest") & usable(F.col("arr_delay")))
    return rows.select(
        "flight_date", "origin", "dest", half_day(F.col("dep_time")).alias("half_day"),
        "carrier", "flight_num", "dep_time", "dep_delay", "arr_delay",
    )


def best_flights_with_departure_delay(flights: DataFrame) -> DataFrame:
    """The best flight per (flight_date, origin, dest, half_day), dep_delay included."""
    eligible = eligible_for_best(flights).where(F.col("half_day").isNotNull())
    return best_row(eligible, HALF_DAY_KEY, best_flight_order())


def best_flights_by_half_day(flights: DataFrame) -> DataFrame:
    """Per day and directed route, the lowest-arrival-delay morning and afternoon flight.

    A departure at exactly 1200 is neither, so a day and route has zero, one
    or two rows. There is no year filter.
    """
    return best_flights_with_departure_delay(flights).select(
        *HALF_DAY_KEY, "carrier", "flight_num", "dep_time", "arr_delay"
    )


BEST_FLIGHTS_BY_HALF_DAY_SQL = """
SELECT flight_date, origin, dest, half_day, carrier, flight_num, dep_time, arr_delay
FROM (SELECT *, row_number() OVER (
        PARTITION BY flight_date, origin, dest, half_day
        ORDER BY arr_delay, dep_time NULLS LAST, carrier NULLS LAST, flight_num NULLS LAST, dep_delay NULLS LAST) AS r
      FROM (SELECT *, CASE WHEN dep_time < 1200 THEN 'AM' ELSE 'PM' END AS half_day
            FROM flight_records
            WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
              AND dep_time IS NOT NULL AND dep_time <> 1200
              AND arr_delay IS NOT NULL AND NOT isnan(arr_delay)) eligible) ranked
WHERE r = 1
"""
