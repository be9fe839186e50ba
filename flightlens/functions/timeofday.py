"""The morning/afternoon split of departure times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Departures are hhmm integers; 1200 is the boundary and belongs to neither half.
NOON = 1200


def half_day(dep_time: Column) -> Column:
    """'AM' below 1200, 'PM' above it, null at exactly 1200 or for a null time.

    There is no range check: 2400 (midnight) is 'PM' and 0 is 'AM'.
    """
    return F.when(dep_time < NOON, F.lit("AM")).when(dep_time > NOON, F.lit("PM"))
