"""Readers for the service's tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendgate.schemas import TABLES
from spendgate.sources.files import exists


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder (one Parquet dataset each)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of table ``name``."""
    return spark.createDataFrame([], TABLES[name])


def read_or_empty(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a dataset at ``path`` with the schema of ``name``; absent reads as empty."""
    if not exists(spark, path):
        return empty_table(spark, name)
    return spark.read.schema(TABLES[name]).parquet(path)
