"""Physical plans: no Python on the hot path, bounded rankings, pushed-down scans."""

from __future__ import annotations

from flightlens import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_udfs(spark, small):
    for query in (q.top_carriers_by_origin, q.best_flights_by_half_day, q.parse_flight_lines, q.two_leg_itineraries):
        plan = _plan(query(spark, small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranking_limits_each_group_before_the_shuffle(spark, small):
    df = q.top_carriers_by_origin(spark, small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, small):
    df = q.carrier_arrival_delay(spark, small)
    plan = _plan(df)
    assert "ReadSchema: struct<carrier:string,arr_delay:double>" in plan or "struct<carrier:string,arr_delay:double>" in plan


def test_year_filter_reaches_the_scan(spark, small):
    plan = _plan(q.flights_for_years(spark, small))
    assert "PushedFilters" in plan and "flight_date" in plan.split("PushedFilters")[1][:400]


def test_streams_parse_only_the_fields_of_their_question(spark, small):
    from flightlens.sources.tables import read_table
    from flightlens.streaming.micro_batch import decoded_flights

    messages = read_table(spark, small, "flight_messages")
    whole, traffic = _optimized(decoded_flights(messages)).lower(), _optimized(decoded_flights(messages, question="airport_traffic")).lower()
    for parsing in ("gettimestamp", "rlike("):
        assert parsing in whole and parsing not in traffic


def test_parse_runs_once_before_filters(spark, small):
    from flightlens.plans import analytics, jobs
    from flightlens.sources.tables import read_table

    lines = read_table(spark, small, "flight_lines")
    plan = _optimized(analytics.best_flights_by_half_day(jobs._flights(lines)))
    # The filter on arr_delay sits above the generator, so the split is not repeated inside it.
    assert plan.count("split(") == 1
