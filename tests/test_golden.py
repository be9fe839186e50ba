"""Hand-worked answers over a few invented flight lines."""

from __future__ import annotations

import pytest

from flightlens.operators.ranking import KEEP
from flightlens.plans import analytics
from flightlens.sources.flight_lines import flights_of, parse_flight_lines

# Invented flights. Line 3 has the lowest delay but leaves at noon; lines 4 and 5
# tie on arrival delay; line 8 has seven fields and line 9 five; line 11 is a
# noon-only day and route.
GOLDEN = """\
2008-01-03,AA,100,ORD,LAX,0800,5.00,1030,10.00
2008-01-03,UA,200,ORD,LAX,0930,-3.00,1150,-8.00
2008-01-03,AA,101,ORD,LAX,1200,0.00,1410,-30.00
2008-01-03,UA,201,ORD,LAX,1201,15.00,1440,20.00
2008-01-03,DL,300,ORD,LAX,1800,40.00,2040,20.00
2008-01-03,DL,301,ORD,JFK,1159,2.00,1500,4.00
2008-01-05,AA,102,LAX,JFK,2400,7.00,0810,-1.00
2008-01-05,UA,202,LAX,JFK,0700,12.00,,
2008-01-05,DL,302,LAX,ORD,,,,
2007-12-31,AA,103,JFK,ORD,0600,-5.00,0745,1.00
2008-01-06,UA,203,JFK,LAX,1200,1.00,1520,3.00
"""


@pytest.fixture(scope="module")
def flights(spark):
    lines = [("golden.csv", i + 1, v) for i, v in enumerate(GOLDEN.splitlines())]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, value string")
    return flights_of(parse_flight_lines(df)).cache()


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_airport_traffic(flights):
    assert _rows(analytics.airport_traffic(flights)) == [("JFK", "5"), ("LAX", "9"), ("ORD", "8")]


def test_carrier_arrival_delay(flights):
    assert _rows(analytics.carrier_arrival_delay(flights)) == [("AA", "-5.0"), ("DL", "12.0"), ("UA", "5.0")]


def test_top_carriers_by_origin(flights):
    assert _rows(analytics.top_carriers_by_origin(flights)) == sorted([
        ("JFK", "AA", "-5.0", "1"), ("JFK", "UA", "1.0", "2"), ("LAX", "AA", "7.0", "1"),
        ("LAX", "UA", "12.0", "2"), ("ORD", "AA", "2.5", "1"), ("ORD", "UA", "6.0", "2"), ("ORD", "DL", "21.0", "3"),
    ])


def test_top_destinations_by_origin(flights):
    assert _rows(analytics.top_destinations_by_origin(flights)) == sorted([
        ("JFK", "ORD", "-5.0", "1"), ("JFK", "LAX", "1.0", "2"), ("LAX", "JFK", "9.5", "1"),
        ("ORD", "JFK", "2.0", "1"), ("ORD", "LAX", "11.4", "2"),
    ])


def test_top_carriers_by_route(flights):
    assert _rows(analytics.top_carriers_by_route(flights)) == sorted([
        ("JFK", "LAX", "UA", "3.0", "1"), ("JFK", "ORD", "AA", "1.0", "1"), ("LAX", "JFK", "AA", "-1.0", "1"),
        ("ORD", "JFK", "DL", "4.0", "1"), ("ORD", "LAX", "AA", "-10.0", "1"), ("ORD", "LAX", "UA", "6.0", "2"),
        ("ORD", "LAX", "DL", "20.0", "3"),
    ])


def test_best_flights_by_half_day(flights):
    assert _rows(analytics.best_flights_by_half_day(flights)) == sorted([
        ("2007-12-31", "JFK", "ORD", "AM", "AA", "103", "600", "1.0"),
        ("2008-01-03", "ORD", "JFK", "AM", "DL", "301", "1159", "4.0"),
        ("2008-01-03", "ORD", "LAX", "AM", "UA", "200", "930", "-8.0"),
        ("2008-01-03", "ORD", "LAX", "PM", "UA", "201", "1201", "20.0"),
        ("2008-01-05", "LAX", "JFK", "PM", "AA", "102", "2400", "-1.0"),
    ])


def test_traffic_sums_to_twice_the_endpoints(flights):
    total = sum(r["movements"] for r in analytics.airport_traffic(flights).collect())
    assert total == 2 * flights.count()


# One origin, 13 invented carriers with one flight each; delays 1, 2, 2, 3, ... 12.
TIES = [1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]


@pytest.fixture(scope="module")
def tied(spark):
    rows = [("2008-01-01", f"C{i + 1:02d}", "1", "ORD", "LAX", 900, float(d), "1000", 0.0) for i, d in enumerate(TIES)]
    df = spark.createDataFrame(rows, "d string, carrier string, flight_num string, origin string, dest string, "
                                     "dep_time int, dep_delay double, arr_time string, arr_delay double")
    return df.selectExpr("CAST(d AS DATE) AS flight_date", *df.columns[1:])


def test_collapsed_ties_keep_ten_distinct_means(tied):
    ranked = analytics.top_carriers_by_origin(tied).orderBy("rank").collect()
    assert [r["carrier"] for r in ranked] == ["C01", "C02", "C04", "C05", "C06", "C07", "C08", "C09", "C10", "C11"]
    assert [r["rank"] for r in ranked] == list(range(1, 11))


def test_kept_ties_list_each_carrier(tied):
    ranked = analytics.top_carriers_by_origin(tied, ties=KEEP).orderBy("rank").collect()
    assert [r["carrier"] for r in ranked] == [f"C{i:02d}" for i in range(1, 11)]
