"""Command-line entry point for the stream jobs.

    python -m flightlens.streaming.cli top_carriers_by_route --output /out/routes \\
        --option kafka.bootstrap.servers=broker:9092 --interval 30

Per-batch jobs (``airport_traffic``, ``carrier_arrival_delay``,
``top_carriers_by_origin``, ``top_destinations_by_origin``,
``top_carriers_by_route``, ``best_flights_by_half_day``) write each
micro-batch's answer to ``<output>/batch_id=<n>`` and print its first rows.
With ``--running`` the jobs keep
running totals instead and publish the complete current answer after each
batch. Without ``--checkpoint`` a run replays the topics from the earliest
offset into a fresh checkpoint under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from flightlens.sources.messages import ALL_YEARS, read_flight_stream
from flightlens.streaming import cumulative, micro_batch
from flightlens.streaming.sink import require_own_root

PER_BATCH = {
    "airport_traffic": (micro_batch.airport_traffic_batch, micro_batch.airport_traffic_order, ALL_YEARS),
    "carrier_arrival_delay": (
        micro_batch.carrier_arrival_delay_batch, micro_batch.carrier_arrival_delay_order, ALL_YEARS),
    "top_carriers_by_origin": (micro_batch.top_carriers_by_origin_batch, None, ALL_YEARS),
    "top_destinations_by_origin": (micro_batch.top_destinations_by_origin_batch, None, ALL_YEARS),
    "top_carriers_by_route": (micro_batch.top_carriers_by_route_batch, None, ALL_YEARS),
    "best_flights_by_half_day": (micro_batch.best_flights_by_half_day_batch, None, micro_batch.BEST_FLIGHT_YEARS),
}

RUNNING = {
    "airport_traffic": (cumulative.running_airport_traffic, None, ALL_YEARS),
    "carrier_arrival_delay": (cumulative.running_carrier_arrival_delay, None, ALL_YEARS),
    "top_carriers_by_origin": (
        cumulative.running_origin_means("carrier"), cumulative.rank_origin_means("carrier"), ALL_YEARS),
    "top_destinations_by_origin": (
        cumulative.running_origin_means("dest"), cumulative.rank_origin_means("dest"), ALL_YEARS),
    "top_carriers_by_route": (
        cumulative.running_route_carrier_means, cumulative.rank_route_carrier_means, ALL_YEARS),
    "best_flights_by_half_day": (
        cumulative.running_best_flights, cumulative.unpack_best_flights, micro_batch.BEST_FLIGHT_YEARS),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Flight punctuality stream jobs over the yearly topics.")
    parser.add_argument("job", choices=sorted(PER_BATCH))
    parser.add_argument("--output", required=True, help="root folder of the per-batch result folders")
    parser.add_argument("--format", default="kafka", help="stream source format (default kafka)")
    parser.add_argument("--path", help="source folder, for file-based formats")
    parser.add_argument("--option", action="append", default=[], help="source option key=value, repeatable")
    parser.add_argument("--interval", type=int, help="micro-batch interval in seconds; default: run once")
    parser.add_argument("--checkpoint", help="checkpoint folder to resume from; default: replay everything")
    parser.add_argument("--running", action="store_true", help="keep running totals across batches")
    parser.add_argument("--preview", type=int, default=10, help="rows printed per batch")
    args = parser.parse_args(argv)

    from flightlens.session import build_session, scratch_path

    spark = build_session(f"flightlens-stream-{args.job}")
    options = dict(kv.split("=", 1) for kv in args.option)
    checkpoint = args.checkpoint or scratch_path(spark, f"checkpoint-{args.job}")
    require_own_root(spark, args.output, checkpoint)
    trigger = {"processingTime": f"{args.interval} seconds"} if args.interval else {"availableNow": True}

    if args.running:
        if args.job not in RUNNING:
            parser.error(f"--running supports {', '.join(sorted(RUNNING))}")
        aggregate, finish, years = RUNNING[args.job]
        flights = micro_batch.decoded_flights(read_flight_stream(spark, args.format, years, args.path, options), years, args.job)
        handler = cumulative.snapshot_handler(finish or (lambda df: df), args.output)
        query = micro_batch.start(aggregate(flights), handler, checkpoint, trigger, output_mode="complete")
    else:
        question, order, years = PER_BATCH[args.job]
        flights = micro_batch.decoded_flights(read_flight_stream(spark, args.format, years, args.path, options), years, args.job)
        handler = micro_batch.batch_handler(question, args.output, order() if order else None, args.preview)
        query = micro_batch.start(flights, handler, checkpoint, trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
