"""Write a table of text lines out as text files, and number the lines again from the files alone.

This checks the numbered text reader against real files that are cut into several blocks, and restores line numbers where a
table has lost them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.sources.text import read_text_lines


def _named(lines: DataFrame) -> DataFrame:
    """A number for every file name: a row for each file."""
    return lines.select("file_name").distinct().select("file_name", F.row_number().over(Window.orderBy("file_name")).alias("file"))


def write_text_files(lines: DataFrame, folder: str) -> None:
    """One text file per file_name, in ``folder``/file=<number>, with its values in the order of line_no."""
    numbered = lines.join(F.broadcast(_named(lines)), "file_name").select("file", "line_no", "value")
    ordered = numbered.repartition("file").sortWithinPartitions("file", "line_no")
    ordered.select("file", "value").write.partitionBy("file").option("lineSep", "\n").text(folder)


def numbered_again(lines: DataFrame, folder: str) -> DataFrame:
    """(file_name, line_no, value) of the files that ``write_text_files`` made of ``lines``, numbered from the files alone."""
    found = read_text_lines(lines.sparkSession, folder)
    found = found.withColumn("file", F.regexp_extract("file_name", "/file=([0-9]+)/[^/]*$", 1).cast("int"))
    return found.drop("file_name").join(F.broadcast(_named(lines)), "file").select("file_name", "line_no", "value")


def differences(lines: DataFrame, found: DataFrame) -> DataFrame:
    """Places whose text differs: file_name, line_no, the value in the table and in the files; null where there is none."""
    there = lines.select("file_name", "line_no", F.col("value").alias("in_table"))
    both = there.join(found.withColumnRenamed("value", "in_files"), ["file_name", "line_no"], "full")
    return both.where(~F.col("in_table").eqNullSafe(F.col("in_files")))


# Numbered again, lines are what they were, as long as the table's own numbers have no gap.
FLIGHT_LINES_LINE_NUMBERS_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_no, value FROM flight_lines
"""
