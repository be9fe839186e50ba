"""Every named query as a function of (spark, tables_dir).

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``:
``flight_records`` (typed flights), ``flight_lines`` (raw text lines with
file name and line number), ``flight_messages`` (the message feed, one topic
per year), ``best_flight_store`` (the serving table) and
``best_flight_lines`` (text lines waiting to be loaded into it).

Queries that write files (the batch jobs, the loads and the stream jobs)
write into a fresh folder under the session's checkpoint folder and return
what they wrote, read back or as computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.operators.filters import endpoints, for_years, with_half_day
from flightlens.operators.ranking import KEEP
from flightlens.plans import (
    analytics, connections, itineraries, jobs, line_numbers, merge, network, prediction, repair, serving, store_audit,
)
from flightlens.sinks.folders import read_written
from flightlens.sources import flight_lines as lines_src
from flightlens.sources import messages as messages_src
from flightlens.sources import serving_lines
from flightlens.schema import FLIGHT_SCHEMA
from flightlens.session import scratch_path
from flightlens.sources.tables import read_table
from flightlens.sources.text import read_text_lines
from flightlens.streaming import cumulative, feed_report, landing, micro_batch
from flightlens.streaming import sink as stream_sink


def _flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


# --- questions over flight_records ---------------------------------------------------------

def airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.airport_traffic(_flights(spark, tables_dir))


def carrier_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_arrival_delay(_flights(spark, tables_dir))


def top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_carriers_by_origin(_flights(spark, tables_dir))


def top_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_destinations_by_origin(_flights(spark, tables_dir))


def top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_carriers_by_route(_flights(spark, tables_dir))


def top_carriers_by_origin_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_carriers_by_origin(_flights(spark, tables_dir), ties=KEEP)


def top_destinations_by_origin_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_destinations_by_origin(_flights(spark, tables_dir), ties=KEEP)


def top_carriers_by_route_keep_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_carriers_by_route(_flights(spark, tables_dir), ties=KEEP)


def best_flights_by_half_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.best_flights_by_half_day(_flights(spark, tables_dir))


def busiest_airports_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.busiest_airports_top10(_flights(spark, tables_dir))


def punctual_carriers_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.punctual_carriers_top10(_flights(spark, tables_dir))


def carrier_punctuality_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.carrier_punctuality_by_year(_flights(spark, tables_dir))


def origin_carrier_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.origin_carrier_departure_delay(_flights(spark, tables_dir))


def origin_dest_departure_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.origin_dest_departure_delay(_flights(spark, tables_dir))


def route_carrier_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.route_carrier_arrival_delay(_flights(spark, tables_dir))


def flight_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return endpoints(_flights(spark, tables_dir))


def flights_for_years(spark: SparkSession, tables_dir: str, years: tuple[int, ...] = (2008,)) -> DataFrame:
    return for_years(_flights(spark, tables_dir), years)


def half_day_of_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_half_day(_flights(spark, tables_dir))


# --- parsing of raw lines and messages ------------------------------------------------------

def _written(rows: DataFrame, name: str) -> DataFrame:
    folder = scratch_path(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def parse_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_src.parse_flight_lines(read_table(spark, tables_dir, "flight_lines"))


def quarantine_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine folder; return what it holds."""
    return _written(lines_src.quarantine_flight_lines(read_table(spark, tables_dir, "flight_lines")), "quarantined_lines")


def decode_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages_src.decode_flight_messages(read_table(spark, tables_dir, "flight_messages"))


def quarantine_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rejected messages to a quarantine folder; return what it holds."""
    return _written(messages_src.quarantine_flight_messages(read_table(spark, tables_dir, "flight_messages")), "quarantined_messages")


def parse_best_flight_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving_lines.parse_best_flight_lines(read_table(spark, tables_dir, "best_flight_lines"))


# --- batch jobs over raw lines ---------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_lines")


def airport_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_airport_traffic(_lines(spark, tables_dir), scratch_path(spark, "airport_traffic"), True)


def carrier_arrival_delay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_carrier_arrival_delay(_lines(spark, tables_dir), scratch_path(spark, "carrier_arrival_delay"), True)


def top_carriers_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_top_carriers_by_origin(_lines(spark, tables_dir), scratch_path(spark, "top_carriers_by_origin"), True)


def top_destinations_by_origin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_top_destinations_by_origin(
        _lines(spark, tables_dir), scratch_path(spark, "top_destinations_by_origin"), True
    )


def top_carriers_by_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_top_carriers_by_route(_lines(spark, tables_dir), scratch_path(spark, "top_carriers_by_route"), True)


def best_flights_by_half_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.run_best_flights_by_half_day(
        _lines(spark, tables_dir), scratch_path(spark, "best_flights_by_half_day"), True
    )


def ingest_flight_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the lines, then return the typed table as written."""
    out = scratch_path(spark, "ingest")
    jobs.run_ingest(_lines(spark, tables_dir), f"{out}/flights", f"{out}/quarantine", strict)
    return read_written(spark, f"{out}/flights", jobs.INGESTED_SCHEMA)


def repair_flight_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the lines, then repair what was rejected; return the flights that the repair added to the typed table."""
    out = scratch_path(spark, "repair")
    jobs.run_ingest(_lines(spark, tables_dir), f"{out}/flights", f"{out}/quarantine")
    repair.run_repair(spark.read.parquet(f"{out}/quarantine"), f"{out}/flights", f"{out}/still_rejected")
    return read_written(spark, f"{out}/flights", repair.REPAIRED_SCHEMA).where("piece IS NOT NULL")


def predict_arrival_delay_job(spark: SparkSession, tables_dir: str, test_year: int = prediction.TEST_YEAR) -> DataFrame:
    """Train on earlier years, save the model, print its error beside that of the departure delay; return the predictions."""
    predicted = prediction.predict_arrival_delays(_flights(spark, tables_dir), scratch_path(spark, "arrival_delay_model"), test_year)
    model_error, plain_error = prediction.prediction_errors(predicted)
    print(f"root mean squared error in {test_year}, minutes: {model_error}; departure delay as the prediction: {plain_error}")
    return predicted


def answer_all_questions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All six answers from one parse, each saved in its own folder; returned as one table."""
    return jobs.run_all_questions(_lines(spark, tables_dir), scratch_path(spark, "all_questions"), True)


def merge_flight_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the flights of the text lines and of the messages; return the merged table as written."""
    out = scratch_path(spark, "merged")
    merge.run_merge(_lines(spark, tables_dir), read_table(spark, tables_dir, "flight_messages"), f"{out}/flights", f"{out}/quarantine")
    return read_written(spark, f"{out}/flights", merge.MERGED_SCHEMA)


def flight_lines_line_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines as text files and number them again from these; print how many differ from the table."""
    lines, folder = _lines(spark, tables_dir), scratch_path(spark, "text_files")
    line_numbers.write_text_files(lines, folder)
    found = line_numbers.numbered_again(lines, folder)
    print(f"lines that differ from the table: {line_numbers.differences(lines, found).count()}")
    return found


def rank_saved_origin_carrier_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save per-origin carrier means as text, then rank them from the saved folder."""
    saved = scratch_path(spark, "origin_carrier_means")
    jobs.save_origin_carrier_means(_flights(spark, tables_dir), saved)
    return jobs.rank_saved_origin_carrier_means(spark, saved)


# --- serving table ---------------------------------------------------------------------------

def publish_best_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the best flights into a copy of the serving table; return that table."""
    target = scratch_path(spark, "best_flight_store")
    store = read_table(spark, tables_dir, "best_flight_store")
    serving.publish_best_flights(_flights(spark, tables_dir), target, store)
    return spark.read.parquet(target)


def load_best_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the serving lines into a copy of the serving table; return that table."""
    target = scratch_path(spark, "best_flight_store")
    store = read_table(spark, tables_dir, "best_flight_store")
    serving.load_best_flights(read_table(spark, tables_dir, "best_flight_lines"), target, store)
    return spark.read.parquet(target)


def refresh_best_flight_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the best flights of the raw lines as text, load that text into a copy of the serving table; return the table."""
    saved, target = scratch_path(spark, "best_flight_text"), scratch_path(spark, "best_flight_store")
    jobs.run_best_flights_by_half_day(_lines(spark, tables_dir), saved)
    serving.load_best_flights(read_text_lines(spark, saved), target, read_table(spark, tables_dir, "best_flight_store"))
    return spark.read.parquet(target)


def audit_best_flight_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_audit.audit_best_flight_store(_flights(spark, tables_dir), read_table(spark, tables_dir, "best_flight_store"))


# --- itineraries and connections -------------------------------------------------------------

def two_leg_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.two_leg_itineraries(_flights(spark, tables_dir))


def two_leg_itineraries_from_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return itineraries.two_leg_itineraries_from_store(read_table(spark, tables_dir, "best_flight_store"))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return connections.missed_connections(_flights(spark, tables_dir))


def fewest_flights_between_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return network.fewest_flights_between_airports(_flights(spark, tables_dir))


# --- stream jobs -----------------------------------------------------------------------------
# The message table stands in for the broker: it is read as a file stream with
# the message schema, every message already present, no rate limit and a fresh
# checkpoint, so each run replays the topics in one micro-batch.

def _messages(spark: SparkSession, tables_dir: str, years) -> DataFrame:
    path = f"{tables_dir}/{{flight_messages.parquet}}"  # the braces let a file or a folder match
    return messages_src.read_flight_stream(spark, "parquet", years, path=path)


def _message_stream(spark: SparkSession, tables_dir: str, years, question: str) -> DataFrame:
    return micro_batch.decoded_flights(_messages(spark, tables_dir, years), years, question)


def _per_batch(spark, tables_dir, name, question, order_by=None, years=messages_src.ALL_YEARS) -> DataFrame:
    root = scratch_path(spark, f"stream_{name}")
    flights = _message_stream(spark, tables_dir, years, name)
    handler = micro_batch.batch_handler(question, f"{root}/batches", order_by)
    micro_batch.start(flights, handler, f"{root}/checkpoint").awaitTermination()
    schema = question(spark.createDataFrame([], FLIGHT_SCHEMA)).schema
    return stream_sink.read_batches(spark, f"{root}/batches", schema).orderBy("batch_id", *(order_by or []))


def stream_airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "airport_traffic", micro_batch.airport_traffic_batch,
                      micro_batch.airport_traffic_order())


def stream_busiest_airports_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest airports of every batch, from the batches' full results."""
    traffic = stream_airport_traffic(spark, tables_dir)
    busiest_first = Window.partitionBy("batch_id").orderBy(*micro_batch.airport_traffic_order())
    ranked = traffic.withColumn("position", F.row_number().over(busiest_first).cast("long"))
    return ranked.where("position <= 10").select("batch_id", "position", "airport", "movements")


def stream_carrier_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "carrier_arrival_delay", micro_batch.carrier_arrival_delay_batch,
                      micro_batch.carrier_arrival_delay_order())


def stream_top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "top_carriers_by_origin", micro_batch.top_carriers_by_origin_batch)


def stream_top_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "top_destinations_by_origin",
                      micro_batch.top_destinations_by_origin_batch)


def stream_top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "top_carriers_by_route", micro_batch.top_carriers_by_route_batch)


def stream_best_flights_by_half_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _per_batch(spark, tables_dir, "best_flights_by_half_day", micro_batch.best_flights_by_half_day_batch,
                      years=micro_batch.BEST_FLIGHT_YEARS)


def stream_publish_best_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the best flights of the 2008 topic over the serving table; return the table as it then stands."""
    streamed = _per_batch(spark, tables_dir, "best_flights_by_half_day", analytics.best_flights_with_departure_delay,
                          years=micro_batch.BEST_FLIGHT_YEARS)
    return landing.current_table(read_table(spark, tables_dir, "best_flight_store"), streamed)


def stream_ingest_flight_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the yearly topics in a table by year and a quarantine; return the table as written."""
    out = scratch_path(spark, "stream_ingest")
    handler = landing.land_messages(f"{out}/flights", f"{out}/quarantine")
    micro_batch.start(_messages(spark, tables_dir, messages_src.ALL_YEARS), handler, f"{out}/checkpoint").awaitTermination()
    return read_written(spark, f"{out}/flights", landing.LANDED_SCHEMA)


def stream_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the yearly topics' messages per hour, publishing the whole report after each batch; return the last one."""
    root = scratch_path(spark, "feed_report")
    counts = feed_report.hourly_counts(_messages(spark, tables_dir, messages_src.ALL_YEARS))
    handler = cumulative.snapshot_handler(feed_report.with_silent_hours, f"{root}/reports")
    micro_batch.start(counts, handler, f"{root}/checkpoint", output_mode="complete").awaitTermination()
    return stream_sink.read_latest_batch(spark, f"{root}/reports", feed_report.REPORT_SCHEMA)


def _running(spark, tables_dir, name, aggregate, finish=None, years=messages_src.ALL_YEARS) -> DataFrame:
    root = scratch_path(spark, f"cumulative_{name}")
    state = aggregate(_message_stream(spark, tables_dir, years, name))
    finish = finish or (lambda df: df)
    handler = cumulative.snapshot_handler(finish, f"{root}/snapshots")
    micro_batch.start(state, handler, f"{root}/checkpoint", output_mode="complete").awaitTermination()
    schema = finish(aggregate(spark.createDataFrame([], FLIGHT_SCHEMA))).schema
    return stream_sink.read_latest_batch(spark, f"{root}/snapshots", schema)


def cumulative_airport_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "airport_traffic", cumulative.running_airport_traffic)


def cumulative_carrier_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "carrier_arrival_delay", cumulative.running_carrier_arrival_delay)


def cumulative_top_carriers_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "top_carriers_by_origin", cumulative.running_origin_means("carrier"),
                    cumulative.rank_origin_means("carrier"))


def cumulative_top_destinations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "top_destinations_by_origin", cumulative.running_origin_means("dest"),
                    cumulative.rank_origin_means("dest"))


def cumulative_top_carriers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "top_carriers_by_route", cumulative.running_route_carrier_means,
                    cumulative.rank_route_carrier_means)


def cumulative_best_flights_by_half_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _running(spark, tables_dir, "best_flights_by_half_day", cumulative.running_best_flights,
                    cumulative.unpack_best_flights, years=micro_batch.BEST_FLIGHT_YEARS)
