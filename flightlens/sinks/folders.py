"""Output folders: whether they exist, and tables read back with a known schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder stands at ``path``, in whatever store it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def require_new(spark: SparkSession, *paths: str) -> None:
    """Raise before anything is written if one of a job's output folders exists."""
    taken = [path for path in paths if exists(spark, path)]
    if taken:
        raise FileExistsError(f"output folder exists: {', '.join(taken)}")


def read_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table with the columns of ``schema``, in its order; a table without a row, or without a folder, is empty."""
    written = spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
    return written.select(*schema.fieldNames())
