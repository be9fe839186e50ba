"""Schemas of the flight record, the serving row and the raw inputs."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine positional fields of a flight line, in file order.
FLIGHT_COLUMNS = [
    "flight_date",
    "carrier",
    "flight_num",
    "origin",
    "dest",
    "dep_time",
    "dep_delay",
    "arr_time",
    "arr_delay",
]

FLIGHT_SCHEMA = StructType(
    [
        StructField("flight_date", DateType()),
        StructField("carrier", StringType()),
        StructField("flight_num", StringType()),
        StructField("origin", StringType()),
        StructField("dest", StringType()),
        StructField("dep_time", IntegerType()),
        StructField("dep_delay", DoubleType()),
        StructField("arr_time", StringType()),
        StructField("arr_delay", DoubleType()),
    ]
)

# Raw text lines with their place in the input.
LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

# Message records as a Kafka source delivers them.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
    ]
)

# The seven positional fields of a serving-table line, in file order.
SERVING_COLUMNS = ["date", "src", "dest", "carrier", "flight", "deptime", "delay"]

SERVING_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("src", StringType()),
        StructField("dest", StringType()),
        StructField("carrier", StringType()),
        StructField("flight", StringType()),
        StructField("deptime", IntegerType()),
        StructField("delay", DoubleType()),
    ]
)

# Key of the serving table: a morning and an afternoon flight of one day and
# route both survive because the departure time is part of the key.
SERVING_KEY = ["date", "src", "dest", "deptime"]
