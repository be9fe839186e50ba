"""Row filters and reshaping of flight records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.timeofday import half_day


def for_years(flights: DataFrame, years: Iterable[int] = (2008,), year_column: str | None = None) -> DataFrame:
    """Flights whose flight_date falls in one of the calendar ``years``.

    The test is a date range per year rather than ``year(flight_date)``, so it
    reaches the Parquet scan as a pushed filter and can skip row groups. On a
    table partitioned by the flight's year, as the ingest jobs write it, name
    that column in ``year_column``: folders of other years are then not read.
    """
    cond = F.lit(False)
    years = sorted({int(y) for y in years})
    if year_column:
        flights = flights.where(F.col(year_column).isin(years))
    for y in years:
        cond = cond | F.col("flight_date").between(F.lit(f"{y:04d}-01-01").cast("date"), F.lit(f"{y:04d}-12-31").cast("date"))
    return flights.where(cond)


def endpoints(flights: DataFrame) -> DataFrame:
    """Each flight as two movements: a departure at its origin, an arrival at its dest.

    A movement whose airport is null is dropped. A flight from an airport to
    itself gives two rows for it.
    """
    moves = F.explode(
        F.array(
            F.struct(F.col("origin").alias("airport"), F.lit("departure").alias("role")),
            F.struct(F.col("dest").alias("airport"), F.lit("arrival").alias("role")),
        )
    ).alias("m")
    return (
        flights.select(moves, "flight_date", "carrier", "flight_num")
        .select("m.airport", "m.role", "flight_date", "carrier", "flight_num")
        .where(F.col("airport").isNotNull())
    )


def with_half_day(flights: DataFrame) -> DataFrame:
    """Add ``half_day``: 'AM' before 1200, 'PM' after, null at 1200 or without a time."""
    return flights.withColumn("half_day", half_day(F.col("dep_time")))


# The operators over a view ``flight_records`` restated in plain SQL, for tests.
FLIGHT_ENDPOINTS_SQL = """
SELECT origin AS airport, 'departure' AS role, flight_date, carrier, flight_num FROM flight_records WHERE origin IS NOT NULL
UNION ALL
SELECT dest AS airport, 'arrival' AS role, flight_date, carrier, flight_num FROM flight_records WHERE dest IS NOT NULL
"""

FLIGHTS_FOR_YEARS_SQL = "SELECT * FROM flight_records WHERE year(flight_date) IN (2008)"

HALF_DAY_OF_FLIGHTS_SQL = """
SELECT *, CASE WHEN dep_time < 1200 THEN 'AM' WHEN dep_time > 1200 THEN 'PM' END AS half_day FROM flight_records
"""
