"""Writers: delimited text files, per-batch folders and the serving table."""

from flightlens.sinks.delimited import delimited_line, read_delimited, write_delimited
from flightlens.sinks.serving import WriteReport, upsert, write_serving_table

__all__ = ["WriteReport", "delimited_line", "read_delimited", "upsert", "write_delimited", "write_serving_table"]
