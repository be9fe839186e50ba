"""Line parsing: malformed and unusual lines."""

from __future__ import annotations

import datetime

import pytest

from flightlens.sources.flight_lines import parse_flight_lines, quarantine_flight_lines
from flightlens.sources.serving_lines import parse_best_flight_lines

# Invented lines, each with the parse it should give:
# (value, parse_error, selected columns as a dict)
CASES = [
    ("", "short_line", {"flight_date": None, "origin": None}),
    ("2008-01-03,AA,1,ORD", "short_line", {"carrier": None}),
    (",,,,,,,,", "short_line", {}),
    ("2008-01-03,AA,1,ORD,LAX,0800,,1030,4", "dep_delay", {"dep_delay": None, "arr_delay": 4.0}),
    ("2008-01-03,AA,1,ORD,LAX,,5,1030,4", "dep_time", {"dep_time": None, "dep_delay": 5.0}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5,1030,NA", "arr_delay", {"arr_delay": None}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5,1030,NaN", "arr_delay", {"arr_delay": None}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5,1030,Infinity", "arr_delay", {"arr_delay": None}),
    ("someday,AA,1,ORD,LAX,0800,5,1030,4", "flight_date", {"flight_date": None, "origin": "ORD"}),
    ("07/03/1996,AA,1,ORD,LAX,0800,5,1030,4", "flight_date", {"flight_date": None}),
    ("2008-02-30,AA,1,ORD,LAX,0800,5,1030,4", "flight_date", {"flight_date": None}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5,1030,4,extra", None, {"arr_delay": 4.0}),
    ("2008-01-03,AA,1,,LAX,0800,5,1030,4", None, {"origin": ""}),
    ('2008-01-03,"AA",1,ORD,ORD,0800,5,1030,4', None, {"carrier": '"AA"', "dest": "ORD"}),
    ("2008-01-03,aa ,1,ORD,LAX,0930,-3.00,1150,-8.00\r", None, {"carrier": "aa ", "dep_time": 930, "arr_delay": -8.0}),
    ("2008-01-03,AA,1,ORD,LAX,,,,", None, {"dep_time": None, "arr_time": None}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5.00,,\r", "arr_delay", {"arr_time": ""}),
    ("2008-01-03,AA,1,ORD,LAX,+0800,-1.,1030, 4 ", None, {"dep_time": 800, "dep_delay": -1.0, "arr_delay": 4.0}),
    ("﻿2008-01-03,AA,1,ORD,LAX,0800,5,1030,4", "flight_date", {}),
    ("flight_date,carrier,flight_num,origin,dest,dep_time,dep_delay,arr_time,arr_delay", "flight_date",
     {"origin": "origin", "dest": "dest"}),
    ("2008-01-03,AA,1,ORD,LAX,0800,5.00,1030,-23.001994-12-10,WL", "arr_delay", {"dep_delay": 5.0}),
    ("2008-01-03,AA,1,ORD,LAX,99999999999,5,1030,4", "dep_time", {"dep_time": None}),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [("t.csv", i + 1, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    return {r["line_no"]: r.asDict() for r in parse_flight_lines(df).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line(parsed, index):
    value, error, expected = CASES[index]
    row = parsed[index + 1]
    assert row["parse_error"] == error, value
    for column, v in expected.items():
        assert row[column] == v, (value, column)


def test_clean_line_types(parsed):
    row = parsed[15]
    assert row["flight_date"] == datetime.date(2008, 1, 3)
    assert row["flight_num"] == "1" and row["arr_time"] == "1150"


def test_quarantine_is_exactly_the_flagged_lines(spark):
    rows = [("t.csv", i + 1, v) for i, (v, _, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    flagged = {r["line_no"]: r for r in quarantine_flight_lines(df).collect()}
    assert set(flagged) == {i + 1 for i, (_, e, _) in enumerate(CASES) if e}
    assert all(flagged[n]["value"] == CASES[n - 1][0] for n in flagged)


def test_serving_lines(spark):
    # Invented serving lines: well formed, padded, short, bad time, apostrophe code.
    values = [
        "2008-05-04,ABC,XYZ,AB,2849,1109,-10.0",
        "2008-05-04,ABC,XYZ,AB,2849,0930,-8.00\r",
        "2008-11-10,AAS,YHA,RI,4174,0544",
        "2008-10-28,YUG,IQX,MQ,7895,20:25,-9.00",
        "2008-01-07,ORD,LAX,O'X,9,700,0.0",
        "",
    ]
    df = spark.createDataFrame([("b.txt", i + 1, v) for i, v in enumerate(values)],
                               "file_name string, line_no bigint, value string")
    rows = {r["line_no"]: r for r in parse_best_flight_lines(df).collect()}
    assert [rows[i]["well_formed"] for i in range(1, 7)] == [True, True, False, False, True, False]
    assert rows[2]["deptime"] == 930 and rows[2]["delay"] == -8.0
    assert rows[3]["delay"] is None and rows[4]["deptime"] is None
    assert rows[5]["carrier"] == "O'X"
