"""Every query with an SQL restatement equals it on DuckDB, at two scales and on odd data."""

from __future__ import annotations

import os

import duckdb
import pytest

from flightlens import queries as q
from flightlens.operators import filters as op
from flightlens.plans import analytics as a
from flightlens.plans import connections as cn
from flightlens.plans import itineraries as it
from flightlens.plans import jobs as jb
from flightlens.plans import line_numbers as ln
from flightlens.plans import merge as mg
from flightlens.plans import repair as rp
from flightlens.plans import serving as sv
from flightlens.plans import store_audit as sa
from flightlens.sources import flight_lines as fl
from flightlens.sources import messages as fm
from flightlens.sources import serving_lines as sl
from flightlens.streaming import cumulative as cu
from flightlens.streaming import feed_report as fr
from flightlens.streaming import landing as ld
from flightlens.streaming import micro_batch as mb
from tests.helpers import frame_rows, spark_rows

TABLES = ["flight_records", "flight_lines", "flight_messages", "best_flight_store", "best_flight_lines"]

CASES = {
    "airport_traffic": (q.airport_traffic, a.AIRPORT_TRAFFIC_SQL),
    "carrier_arrival_delay": (q.carrier_arrival_delay, a.CARRIER_ARRIVAL_DELAY_SQL),
    "top_carriers_by_origin": (q.top_carriers_by_origin, a.TOP_CARRIERS_BY_ORIGIN_SQL),
    "top_destinations_by_origin": (q.top_destinations_by_origin, a.TOP_DESTINATIONS_BY_ORIGIN_SQL),
    "top_carriers_by_route": (q.top_carriers_by_route, a.TOP_CARRIERS_BY_ROUTE_SQL),
    "top_carriers_by_origin_keep_ties": (q.top_carriers_by_origin_keep_ties, a.TOP_CARRIERS_BY_ORIGIN_KEEP_TIES_SQL),
    "top_destinations_by_origin_keep_ties": (
        q.top_destinations_by_origin_keep_ties, a.TOP_DESTINATIONS_BY_ORIGIN_KEEP_TIES_SQL),
    "top_carriers_by_route_keep_ties": (q.top_carriers_by_route_keep_ties, a.TOP_CARRIERS_BY_ROUTE_KEEP_TIES_SQL),
    "best_flights_by_half_day": (q.best_flights_by_half_day, a.BEST_FLIGHTS_BY_HALF_DAY_SQL),
    "busiest_airports_top10": (q.busiest_airports_top10, a.BUSIEST_AIRPORTS_TOP10_SQL),
    "punctual_carriers_top10": (q.punctual_carriers_top10, a.PUNCTUAL_CARRIERS_TOP10_SQL),
    "origin_carrier_departure_delay": (q.origin_carrier_departure_delay, a.ORIGIN_CARRIER_DEPARTURE_DELAY_SQL),
    "origin_dest_departure_delay": (q.origin_dest_departure_delay, a.ORIGIN_DEST_DEPARTURE_DELAY_SQL),
    "route_carrier_arrival_delay": (q.route_carrier_arrival_delay, a.ROUTE_CARRIER_ARRIVAL_DELAY_SQL),
    "flight_endpoints": (q.flight_endpoints, op.FLIGHT_ENDPOINTS_SQL),
    "flights_for_years": (q.flights_for_years, op.FLIGHTS_FOR_YEARS_SQL),
    "half_day_of_flights": (q.half_day_of_flights, op.HALF_DAY_OF_FLIGHTS_SQL),
    "parse_flight_lines": (q.parse_flight_lines, fl.PARSE_FLIGHT_LINES_SQL),
    "quarantine_flight_lines": (q.quarantine_flight_lines, fl.QUARANTINE_FLIGHT_LINES_SQL),
    "decode_flight_messages": (q.decode_flight_messages, fm.DECODE_FLIGHT_MESSAGES_SQL),
    "quarantine_flight_messages": (q.quarantine_flight_messages, fm.QUARANTINE_FLIGHT_MESSAGES_SQL),
    "parse_best_flight_lines": (q.parse_best_flight_lines, sl.PARSE_BEST_FLIGHT_LINES_SQL),
    "airport_traffic_job": (q.airport_traffic_job, jb.AIRPORT_TRAFFIC_JOB_SQL),
    "carrier_arrival_delay_job": (q.carrier_arrival_delay_job, jb.CARRIER_ARRIVAL_DELAY_JOB_SQL),
    "top_carriers_by_origin_job": (q.top_carriers_by_origin_job, jb.TOP_CARRIERS_BY_ORIGIN_JOB_SQL),
    "top_destinations_by_origin_job": (q.top_destinations_by_origin_job, jb.TOP_DESTINATIONS_BY_ORIGIN_JOB_SQL),
    "top_carriers_by_route_job": (q.top_carriers_by_route_job, jb.TOP_CARRIERS_BY_ROUTE_JOB_SQL),
    "best_flights_by_half_day_job": (q.best_flights_by_half_day_job, jb.BEST_FLIGHTS_BY_HALF_DAY_JOB_SQL),
    "ingest_flight_lines": (q.ingest_flight_lines, jb.INGEST_FLIGHT_LINES_SQL),
    "rank_saved_origin_carrier_means": (q.rank_saved_origin_carrier_means, jb.RANK_SAVED_ORIGIN_CARRIER_MEANS_SQL),
    "publish_best_flights": (q.publish_best_flights, sv.PUBLISH_BEST_FLIGHTS_SQL),
    "load_best_flights": (q.load_best_flights, sv.LOAD_BEST_FLIGHTS_SQL),
    "two_leg_itineraries": (q.two_leg_itineraries, it.TWO_LEG_ITINERARIES_SQL),
    "two_leg_itineraries_from_store": (q.two_leg_itineraries_from_store, it.TWO_LEG_ITINERARIES_FROM_STORE_SQL),
    "stream_airport_traffic": (q.stream_airport_traffic, mb.STREAM_AIRPORT_TRAFFIC_SQL),
    "stream_carrier_arrival_delay": (q.stream_carrier_arrival_delay, mb.STREAM_CARRIER_ARRIVAL_DELAY_SQL),
    "cumulative_airport_traffic": (q.cumulative_airport_traffic, cu.CUMULATIVE_AIRPORT_TRAFFIC_SQL),
    "cumulative_carrier_arrival_delay": (q.cumulative_carrier_arrival_delay, cu.CUMULATIVE_CARRIER_ARRIVAL_DELAY_SQL),
    "cumulative_top_carriers_by_origin": (q.cumulative_top_carriers_by_origin, cu.CUMULATIVE_TOP_CARRIERS_BY_ORIGIN_SQL),
    "cumulative_top_destinations_by_origin": (
        q.cumulative_top_destinations_by_origin, cu.CUMULATIVE_TOP_DESTINATIONS_BY_ORIGIN_SQL),
    "stream_busiest_airports_top10": (q.stream_busiest_airports_top10, mb.STREAM_BUSIEST_AIRPORTS_SQL),
    "carrier_punctuality_by_year": (q.carrier_punctuality_by_year, a.CARRIER_PUNCTUALITY_BY_YEAR_SQL),
    "cumulative_top_carriers_by_route": (q.cumulative_top_carriers_by_route, cu.CUMULATIVE_TOP_CARRIERS_BY_ROUTE_SQL),
    "cumulative_best_flights_by_half_day": (
        q.cumulative_best_flights_by_half_day, cu.CUMULATIVE_BEST_FLIGHTS_BY_HALF_DAY_SQL),
    "stream_publish_best_flights": (q.stream_publish_best_flights, ld.STREAM_PUBLISH_BEST_FLIGHTS_SQL),
    "stream_ingest_flight_messages": (q.stream_ingest_flight_messages, ld.STREAM_INGEST_FLIGHT_MESSAGES_SQL),
    "merge_flight_sources_job": (q.merge_flight_sources_job, mg.MERGE_FLIGHT_SOURCES_SQL),
    "answer_all_questions_job": (q.answer_all_questions_job, jb.ANSWER_ALL_QUESTIONS_SQL),
    "repair_flight_lines_job": (q.repair_flight_lines_job, rp.REPAIR_FLIGHT_LINES_SQL),
    "audit_best_flight_store": (q.audit_best_flight_store, sa.AUDIT_BEST_FLIGHT_STORE_SQL),
    "missed_connections": (q.missed_connections, cn.MISSED_CONNECTIONS_SQL),
    "stream_feed_report": (q.stream_feed_report, fr.STREAM_FEED_REPORT_SQL),
    "flight_lines_line_numbers": (q.flight_lines_line_numbers, ln.FLIGHT_LINES_LINE_NUMBERS_SQL),
}

SCALES = ["sf0.001", "odd"]


def _duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_sql(spark, data_root, scale, name):
    tables_dir = os.path.join(data_root, scale)
    query, sql = CASES[name]
    got = query(spark, tables_dir)
    expected = _duck(tables_dir).sql(sql).df()
    assert list(expected.columns) == got.columns
    assert spark_rows(got) == frame_rows(expected)
