"""Two-leg itineraries: a morning flight X->Y, then an afternoon flight Y->Z days later.

Legs pair on the connecting airport and the second leg's date. All legs are
dealt by that key once, and both sides of the join read the same shuffle, so
the flights are read and ranked a single time. The output is every pair, so its
size is the product of the legs meeting at each (airport, date); a hub
airport makes large but bounded groups (at most one leg per origin on the
morning side and one per destination on the afternoon side of each day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.timeofday import half_day
from flightlens.plans.analytics import BEST_FLIGHTS_BY_HALF_DAY_SQL, best_flights_by_half_day

GAP_DAYS = 2


def pair_legs(legs: DataFrame, src: str, dst: str, date: str, payload: list[str], gap_days: int) -> DataFrame:
    """Pair morning legs X->Y on day d with afternoon legs Y->Z on day d + gap_days.

    ``legs`` has a ``half_day`` column. X, Y and Z must be three different
    codes. Payload columns get the prefixes ``first_`` and ``second_``.
    """
    morning = F.col("half_day") == "AM"
    leg = F.struct("half_day", F.when(morning, F.col(src)).otherwise(F.col(dst)).alias("end"), *payload)
    met = legs.where(F.col("half_day").isNotNull()).select(
        F.when(morning, F.col(dst)).otherwise(F.col(src)).alias("via"),
        F.when(morning, F.date_add(date, gap_days)).otherwise(F.col(date)).alias("second_date"),
        leg.alias("leg"),
    )
    # Filters do not pass the one-row generator, so both sides of the join have the same plan up to it and share its shuffle.
    dealt = met.repartition("via", "second_date").select("via", "second_date", F.inline(F.array("leg")))
    first = dealt.where("half_day = 'AM'").select(
        F.col("end").alias("origin"), "via", F.date_sub("second_date", gap_days).alias("first_date"), "second_date",
        *[F.col(c).alias(f"first_{c}") for c in payload],
    )
    second = dealt.where("half_day = 'PM'").select(
        "via", F.col("end").alias("dest"), "second_date", *[F.col(c).alias(f"second_{c}") for c in payload],
    )
    pairs = first.join(second, ["via", "second_date"]).where(
        (F.col("origin") != F.col("via")) & (F.col("via") != F.col("dest")) & (F.col("origin") != F.col("dest"))
    )
    first_delay, second_delay = f"first_{payload[-1]}", f"second_{payload[-1]}"
    return pairs.select(
        "origin", "via", "dest", "first_date", "second_date",
        *[f"first_{c}" for c in payload], *[f"second_{c}" for c in payload],
        (F.col(first_delay) + F.col(second_delay)).alias("total_delay"),
    )


def two_leg_itineraries(flights: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Pairs of best morning and best afternoon flights, from flight records."""
    best = best_flights_by_half_day(flights)
    return pair_legs(best, "origin", "dest", "flight_date", ["carrier", "flight_num", "dep_time", "arr_delay"], gap_days)


def two_leg_itineraries_from_store(store: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Pairs of morning and afternoon legs from the distinct rows of the serving table."""
    legs = store.distinct().withColumn("half_day", half_day(F.col("deptime")))
    return pair_legs(legs, "src", "dest", "date", ["carrier", "flight", "deptime", "delay"], gap_days)


# --- the pairings restated in plain SQL over the tables as views, for tests ------------------

def _pairs_sql(legs: str, src: str, dst: str, date: str, payload: list[str], gap_days: int) -> str:
    first = ", ".join(f"a.{c} AS first_{c}" for c in payload)
    second = ", ".join(f"b.{c} AS second_{c}" for c in payload)
    delay = payload[-1]
    return f"""
WITH legs AS ({legs})
SELECT a.{src} AS origin, a.{dst} AS via, b.{dst} AS dest, a.{date} AS first_date, b.{date} AS second_date,
       {first}, {second}, a.{delay} + b.{delay} AS total_delay
FROM legs a JOIN legs b
  ON a.half_day = 'AM' AND b.half_day = 'PM' AND b.{src} = a.{dst} AND b.{date} = a.{date} + {gap_days}
WHERE a.{src} <> a.{dst} AND b.{src} <> b.{dst} AND a.{src} <> b.{dst}
"""


TWO_LEG_ITINERARIES_SQL = _pairs_sql(
    BEST_FLIGHTS_BY_HALF_DAY_SQL, "origin", "dest", "flight_date",
    ["carrier", "flight_num", "dep_time", "arr_delay"], GAP_DAYS,
)

TWO_LEG_ITINERARIES_FROM_STORE_SQL = _pairs_sql(
    "SELECT *, CASE WHEN deptime < 1200 THEN 'AM' WHEN deptime > 1200 THEN 'PM' END AS half_day "
    "FROM (SELECT DISTINCT * FROM best_flight_store) s",
    "src", "dest", "date", ["carrier", "flight", "deptime", "delay"], GAP_DAYS,
)
