"""Read text files line by line, plainly or with each line's 1-based number.

Spark's text source splits large files into blocks read by different tasks, so a line's number in its file is not
known inside the task that reads it, and the blocks may differ from one reading to the next. The numbered reader
therefore reads the text once into a working table that keeps each line's block and place. The lines of each block are
counted from that table, and a running sum over a file's blocks gives the number of lines before each.

Spark drops a byte-order mark at the start of a file. The numbered reader puts it back, as part of the first line: a file
that is three bytes longer than its lines had one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.session import scratch_path

BYTE_ORDER_MARK = "\ufeff"
COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst)$"  # their size says nothing about their lines


def _text(spark: SparkSession, paths: str | list[str], line_sep: str) -> DataFrame:
    return spark.read.option("lineSep", line_sep).option("recursiveFileLookup", "true").text(paths)


def read_plain_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """Lines of text files as (value), in one pass. A carriage return before the newline stays part of the line."""
    return _text(spark, paths, line_sep)


def read_text_lines(spark: SparkSession, paths: str | list[str], line_sep: str = "\n") -> DataFrame:
    """Lines of text files as (file_name, line_no, value), through a working table under the shared folder.

    ``line_sep`` defaults to a bare newline so that a carriage return before it stays part of the line, as the line
    formats expect. Directories are read recursively.
    """
    staged = scratch_path(spark, "text-lines")
    _text(spark, paths, line_sep).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("pos"),
        "value",
    ).write.parquet(staged)
    lines = spark.read.parquet(staged)
    blocks = lines.groupBy("file_name", "block_start").agg(
        F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + len(line_sep.encode())).alias("bytes"), F.first("file_size").alias("file_size"))
    per_file = Window.partitionBy("file_name").orderBy("block_start")
    # line_no = lines before the block + (pos - first_pos) + 1
    shift = F.sum("lines").over(per_file) - F.col("lines") - F.col("first_pos") + 1
    # The last line may lack its separator.
    surplus = F.col("file_size") - F.sum("bytes").over(Window.partitionBy("file_name"))
    marked = surplus.between(3 - len(line_sep.encode()), 3) & ~F.col("file_name").rlike(COMPRESSED)
    blocks = blocks.select("file_name", "block_start", shift.alias("shift"), marked.alias("marked"))
    line_no = F.col("pos") + F.col("shift")
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return lines.join(blocks, ["file_name", "block_start"]).select("file_name", line_no.alias("line_no"), value.alias("value"))
