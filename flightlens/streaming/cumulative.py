"""Stream jobs that keep running totals across micro-batches.

The running state is a Structured Streaming aggregation: counts, and sums
with counts behind each mean, live in the state store and are saved with the
checkpoint, so a restart from the checkpoint neither recounts nor skips a
message. After every micro-batch the complete current answer (``complete``
output mode) is finished in ``foreachBatch`` (rankings need a static frame)
and published as that batch's snapshot folder; the newest snapshot is the
current result.

The state holds one row per group: per airport, per carrier, per route and
carrier, and for the best flights per day, route and half day. The first three
are bounded by the code lists; the best-flight state grows with the days of
the topic read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.parsing import usable
from flightlens.operators.aggregate import not_null
from flightlens.operators.filters import endpoints
from flightlens.operators.ranking import lowest_k
from flightlens.plans import analytics
from flightlens.sources.messages import ALL_YEARS, decoded_messages_sql
from flightlens.streaming.sink import write_batch


def snapshot_handler(finish: Callable[[DataFrame], DataFrame], output_root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that finishes the running state and writes the snapshot."""

    def handle(state: DataFrame, batch_id: int) -> None:
        write_batch(finish(state), batch_id, output_root)

    return handle


# --- running aggregates over a stream of flights, and how each is finished --------------------

def running_airport_traffic(flights: DataFrame) -> DataFrame:
    moves = endpoints(flights.select("origin", "dest", "flight_date", "carrier", "flight_num"))
    return moves.groupBy("airport").agg(F.count(F.lit(1)).alias("movements"))


def running_carrier_arrival_delay(flights: DataFrame) -> DataFrame:
    rows = flights.where(not_null("carrier") & usable(F.col("arr_delay")))
    return rows.groupBy("carrier").agg(F.avg("arr_delay").alias("avg_delay"))


def running_route_carrier_means(flights: DataFrame) -> DataFrame:
    rows = flights.where(not_null("origin", "dest", "carrier") & usable(F.col("arr_delay")))
    return rows.groupBy("origin", "dest", "carrier").agg(F.avg("arr_delay").alias("avg_delay"))


def rank_route_carrier_means(state: DataFrame) -> DataFrame:
    return lowest_k(state, ["origin", "dest"], "avg_delay", "carrier", analytics.TOP_K)


def running_origin_means(label: str) -> Callable[[DataFrame], DataFrame]:
    """The running mean departure delay of every origin and ``label``, a carrier or destination."""

    def aggregate(flights: DataFrame) -> DataFrame:
        rows = flights.where(not_null("origin", label) & usable(F.col("dep_delay")))
        return rows.groupBy("origin", label).agg(F.avg("dep_delay").alias("avg_delay"))

    return aggregate


def rank_origin_means(label: str) -> Callable[[DataFrame], DataFrame]:
    """Finish ``running_origin_means``: per origin, the ten lowest distinct means."""
    return lambda state: lowest_k(state, ["origin"], "avg_delay", label, analytics.TOP_K)


def _nulls_last(name: str) -> list:
    """Sort key parts that order a nullable column ascending with nulls last."""
    return [F.col(name).isNull().alias(f"{name}_missing"), F.col(name).alias(name)]


def running_best_flights(flights: DataFrame) -> DataFrame:
    """Per (flight_date, origin, dest, half_day) the minimum of the best-flight sort key.

    The struct compares field by field in the order of
    ``analytics.best_flight_order()``, with a missing-flag before each nullable
    field so that nulls sort last, and so picks the same flight as the batch
    ranking.
    """
    eligible = analytics.eligible_for_best(flights).where(F.col("half_day").isNotNull())
    key = F.struct(
        F.col("arr_delay"),
        F.col("dep_time"),
        *_nulls_last("carrier"),
        *_nulls_last("flight_num"),
        *_nulls_last("dep_delay"),
    )
    return eligible.groupBy(*analytics.HALF_DAY_KEY).agg(F.min(key).alias("best"))


def unpack_best_flights(state: DataFrame) -> DataFrame:
    return state.select(
        *analytics.HALF_DAY_KEY, "best.carrier", "best.flight_num", "best.dep_time", "best.arr_delay"
    )


# --- the final snapshot over the whole feed, restated in SQL over ``flight_messages`` ---------

def _whole_feed_sql(question_sql: str, years=ALL_YEARS) -> str:
    return decoded_messages_sql(years) + ", flight_records AS (SELECT * FROM parsed)\n" + question_sql


CUMULATIVE_AIRPORT_TRAFFIC_SQL = _whole_feed_sql(analytics.AIRPORT_TRAFFIC_SQL)
CUMULATIVE_CARRIER_ARRIVAL_DELAY_SQL = _whole_feed_sql(analytics.CARRIER_ARRIVAL_DELAY_SQL)
CUMULATIVE_TOP_CARRIERS_BY_ORIGIN_SQL = _whole_feed_sql(analytics.TOP_CARRIERS_BY_ORIGIN_SQL)
CUMULATIVE_TOP_DESTINATIONS_BY_ORIGIN_SQL = _whole_feed_sql(analytics.TOP_DESTINATIONS_BY_ORIGIN_SQL)
CUMULATIVE_TOP_CARRIERS_BY_ROUTE_SQL = _whole_feed_sql(analytics.TOP_CARRIERS_BY_ROUTE_SQL)
CUMULATIVE_BEST_FLIGHTS_BY_HALF_DAY_SQL = _whole_feed_sql(analytics.BEST_FLIGHTS_BY_HALF_DAY_SQL, (2008,))
