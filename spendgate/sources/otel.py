"""The OpenTelemetry metrics table: one row per data point, one struct per point kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgate.schemas import OTEL_METRICS


def otel_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan the metrics table at ``path``, creating it empty when it does not exist yet.

    Creation uses the declared nested schema and never touches an existing
    table (``ignore`` mode), so exporters and readers can start in any order.
    """
    spark.createDataFrame([], OTEL_METRICS).write.mode("ignore").parquet(path)
    return spark.read.schema(OTEL_METRICS).parquet(path)
