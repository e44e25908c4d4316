"""Reading and writing folders of Parquet files on any cluster store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (a quick metadata call, no Spark job)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).exists(p)


def file_stream(spark: SparkSession, schema: StructType, source: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files as a stream that reads every file once, however old it is.

    By default, files a week older than the newest one are taken for seen;
    here a late delivery with an old modification time is still read.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def write_partitions(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows``, replacing exactly the partitions that they have rows for."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` at ``path``; empty while nothing was written there."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
