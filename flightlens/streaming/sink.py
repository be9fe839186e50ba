"""Per-batch output folders for stream jobs.

Each micro-batch's result goes to its own folder ``<root>/batch_id=<n>``, so
reading ``<root>`` as a table gives every batch with its ``batch_id``.

A batch can run again after a failure: Structured Streaming replays the last
uncommitted batch from the checkpoint. Its folder is then overwritten, so a
batch is there once, whether the first attempt wrote all, part or nothing of
it. A run with a new checkpoint starts again at batch 0 and would overwrite
another run's folders; ``require_own_root`` refuses that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightlens.sinks.folders import exists


def batch_folder(root: str, batch_id: int) -> str:
    """The folder of micro-batch ``batch_id`` under ``root``."""
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def require_own_root(spark: SparkSession, root: str, checkpoint: str) -> None:
    """Raise if ``root`` already holds batches that the run of ``checkpoint`` cannot have written."""
    if exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        return
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/batch_id=*")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        raise ValueError(f"{root} holds batches of another run: resume with its checkpoint or choose a new output folder")


def write_batch(result: DataFrame, batch_id: int, root: str, fmt: str = "parquet") -> None:
    """Write one batch's result to its folder, in place of an earlier attempt's."""
    result.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def preview(result: DataFrame, rows: int = 10) -> None:
    """Print the first rows of a batch's result, as a console sink would."""
    result.show(rows, truncate=False)


def read_batches(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Every written batch as one table: ``batch_id`` (bigint) then the result columns.

    A stream that produced no batch gives an empty table with the same columns.
    """
    columns = ["batch_id", *schema.fieldNames()]
    if not exists(spark, root):
        empty = spark.createDataFrame([], schema)
        return empty.select(F.lit(None).cast("bigint").alias("batch_id"), *schema.fieldNames()).select(*columns)
    df = spark.read.format(fmt).load(root)
    return df.select(F.col("batch_id").cast("bigint").alias("batch_id"), *schema.fieldNames())


def read_latest_batch(spark: SparkSession, root: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """The result of the last written batch, without its ``batch_id``."""
    batches = read_batches(spark, root, schema, fmt)
    last = batches.agg(F.max("batch_id").alias("b")).first()["b"]
    return batches.where(F.col("batch_id") == F.lit(last)).select(*schema.fieldNames())
