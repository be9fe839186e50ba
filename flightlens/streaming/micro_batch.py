"""Stream jobs that answer a question per micro-batch.

Each micro-batch is answered alone from its own messages: nothing carries
over, so the stream keeps no state and a batch's rows depend only on what it
read. The flight messages are decoded on the stream (a stateless
projection), and ``foreachBatch`` runs the batch form of the question on each
micro-batch, which is a static DataFrame and so may rank and sort. Each
result is kept once (``persist``), printed (its first rows) and written to
its own folder.

Without a checkpoint a run replays the topics from the earliest offset into a
fresh checkpoint; with one it resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators.aggregate import nest
from flightlens.operators.ranking import best_row
from flightlens.plans import analytics
from flightlens.schema import FLIGHT_COLUMNS
from flightlens.sources.flight_lines import flights_with
from flightlens.sources.messages import ALL_YEARS, decoded_messages_sql, message_text, select_topics
from flightlens.streaming.sink import preview, write_batch

BatchQuestion = Callable[[DataFrame], DataFrame]


def decoded_flights(messages: DataFrame, years: Iterable[int] = ALL_YEARS, question: str | None = None) -> DataFrame:
    """Flight columns of the messages of the yearly topics, flagged lines included.

    A micro-batch is decoded before its question is asked, so the optimizer cannot drop unused fields. Name the question
    (see ``analytics.READS``) to parse only what it reads; the other columns are then null.
    """
    columns = analytics.READS[question] if question else FLIGHT_COLUMNS
    return flights_with(message_text(select_topics(messages, years)), columns, "line")


def batch_handler(
    question: BatchQuestion,
    output_root: str,
    order_by: Sequence[Column | str] | None = None,
    preview_rows: int = 10,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: answer, print the head, write the batch folder."""

    def handle(flights: DataFrame, batch_id: int) -> None:
        result = question(flights)
        if order_by:
            result = result.orderBy(*order_by)
        result = result.persist()
        try:
            if preview_rows:
                preview(result, preview_rows)
            write_batch(result, batch_id, output_root)
        finally:
            result.unpersist()

    return handle


def start(
    flights: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Start a stream that hands every micro-batch of ``flights`` to ``handler``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"processingTime": "30 seconds"}``; the default processes what is
    available and stops.
    """
    writer = flights.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


# --- the per-batch questions ---------------------------------------------------------------

def airport_traffic_batch(flights: DataFrame) -> DataFrame:
    return analytics.airport_traffic(flights)


def airport_traffic_order() -> list[Column]:
    """Busiest first, then by airport."""
    return [F.col("movements").desc(), F.col("airport").asc()]


def carrier_arrival_delay_batch(flights: DataFrame) -> DataFrame:
    return analytics.carrier_arrival_delay(flights)


def carrier_arrival_delay_order() -> list[Column]:
    """Most punctual first, then by carrier."""
    return [F.col("avg_delay").asc(), F.col("carrier").asc()]


def top_carriers_by_origin_batch(flights: DataFrame) -> DataFrame:
    """One row per origin: its ranked carriers as a list, lowest mean first."""
    ranked = analytics.top_carriers_by_origin(flights)
    return nest(ranked, ["origin"], ["rank", "carrier", "avg_delay"], "ranking")


def top_destinations_by_origin_batch(flights: DataFrame) -> DataFrame:
    """One row per origin: its ranked destinations as a list, lowest mean first."""
    ranked = analytics.top_destinations_by_origin(flights)
    return nest(ranked, ["origin"], ["rank", "dest", "avg_delay"], "ranking")


def top_carriers_by_route_batch(flights: DataFrame) -> DataFrame:
    """One row per directed route: its ranked carriers as a list, lowest mean first."""
    ranked = analytics.top_carriers_by_route(flights)
    return nest(ranked, ["origin", "dest"], ["rank", "carrier", "avg_delay"], "ranking")


def best_flights_by_half_day_batch(flights: DataFrame) -> DataFrame:
    """One row per (flight_date, origin, dest) with a usable arrival delay.

    ``best`` lists the best morning and afternoon flight, AM first, each with
    its departure delay. A key whose only such flights leave at exactly 1200
    (or without a departure time) gets an empty list: its group is ranked like
    the others and then left out of the list.
    """
    eligible = analytics.eligible_for_best(flights)
    best = best_row(eligible, analytics.HALF_DAY_KEY, analytics.best_flight_order())
    entry = F.struct("half_day", "carrier", "flight_num", "dep_time", "dep_delay", "arr_delay")
    listed = F.when(F.col("half_day").isNotNull(), entry)
    return best.groupBy("flight_date", "origin", "dest").agg(F.sort_array(F.collect_list(listed)).alias("best"))


# The best-flight stream reads the topic of this year only.
BEST_FLIGHT_YEARS = (2008,)


# --- with every message present the stream makes one batch, batch 0; restated in SQL -------

def _one_batch_sql(question_sql: str, years: Iterable[int] = ALL_YEARS) -> str:
    return (
        decoded_messages_sql(years)
        + ", flight_records AS (SELECT * FROM parsed)\n"
        + f"SELECT CAST(0 AS BIGINT) AS batch_id, * FROM ({question_sql}) answer"
    )


STREAM_AIRPORT_TRAFFIC_SQL = _one_batch_sql(analytics.AIRPORT_TRAFFIC_SQL)
STREAM_CARRIER_ARRIVAL_DELAY_SQL = _one_batch_sql(analytics.CARRIER_ARRIVAL_DELAY_SQL)
STREAM_BUSIEST_AIRPORTS_SQL = (
    f"SELECT batch_id, row_number() OVER w AS position, airport, movements FROM ({STREAM_AIRPORT_TRAFFIC_SQL}) traffic "
    "WINDOW w AS (PARTITION BY batch_id ORDER BY movements DESC, airport) QUALIFY position <= 10"
)
