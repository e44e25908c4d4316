"""Loading raw logs into the date-partitioned usage table.

The usage table lives at one location::

    <root>/<kind>/load=<id>/event_date=YYYY-MM-DD/   rows, one partition folder per load and date
    <root>/quarantine/load=<id>/                     rows without event_time
    <root>/_files/load=<id>/                         the source files a load read
    <root>/_loads/                                   a row when a load starts and one when it is done

Files are told apart by path, size and modification time, so loading a
folder again loads exactly the files that were added or replaced since.
Readers skip loads that started but never finished, and their files count as
not loaded, so a stop halfway neither loses nor repeats rows.  All loads are
read by one scan, and partitioning by ``event_date`` lets every windowed job
prune to the dates it needs.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType, TimestampType

from spendgate.functions.periods import utc_date
from spendgate.operators.spend import late_usage_adjustments
from spendgate.schemas import COST, FALLBACK, INGESTED_USAGE, USAGE
from spendgate.sources.files import exists, read_stored, write_partitions
from spendgate.sources.usage import fallback_as_usage

FALLBACK_USAGE = StructType(INGESTED_USAGE.fields[:-1]
                            + [StructField("tokens_estimated", BooleanType(), True)]
                            + INGESTED_USAGE.fields[-1:])
"""Fallback rows in the usage shape, flagged where token counts were estimated."""

LOADS = StructType([
    StructField("load", StringType(), False),
    StructField("kind", StringType(), False),
    StructField("source", StringType(), False),
    StructField("done", BooleanType(), False),
    StructField("at", TimestampType(), True),
])

LOADED_FILES = StructType([
    StructField("path", StringType(), False),
    StructField("length", LongType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("kind", StringType(), False),
    StructField("load", StringType(), False),
])
FILE_KEY = ["path", "length", "modificationTime"]


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time``."""
    return df.withColumn("event_date", utc_date("event_time"))


class UsageTable:
    """The date-partitioned usage table and its record of loads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        """One scan over ``folder``; empty while nothing was written there."""
        path = f"{self.root}/{folder}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def loads(self) -> DataFrame:
        """One row per load with ``done``."""
        return self._scan("_loads", LOADS).groupBy("load", "kind", "source").agg(
            F.max("done").alias("done"), F.max("at").alias("at"))

    def _finished(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of loads that never finished, which are few."""
        broken = [r["load"] for r in self.loads().where(~F.col("done")).select("load").collect()]
        return rows.where(~F.col("load").isin(broken)) if broken else rows

    def _record(self, load: str, kind: str, source: str, done: bool) -> None:
        row = (load, kind, source, done, datetime.now(timezone.utc))
        self.spark.createDataFrame([row], LOADS).coalesce(1).write.mode("append") \
            .parquet(f"{self.root}/_loads")

    def _new_files(self, source: str, kind: str) -> DataFrame:
        """Files at ``source`` that no finished load of this kind has read."""
        present = self.spark.read.format("binaryFile").load(source).select(*FILE_KEY)
        loaded = self._finished(self._scan("_files", LOADED_FILES)).where(F.col("kind") == kind)
        return present.join(loaded.select(*FILE_KEY), FILE_KEY, "left_anti")

    def _load(self, source: str, kind: str, read) -> bool:
        load = uuid.uuid4().hex[:12]
        files = self._new_files(source, kind).withColumn("kind", F.lit(kind)).collect()
        if not files:
            return False
        self._record(load, kind, source, False)
        rows = with_event_date(read([f["path"] for f in files]))
        # Rows of a date are brought together first, so a date is a few files, not one per task.
        rows.where(F.col("event_time").isNotNull()).hint("rebalance", "event_date") \
            .write.mode("errorifexists").partitionBy("event_date").parquet(f"{self.root}/{kind}/load={load}")
        rows.where(F.col("event_time").isNull()).drop("event_date").write.mode("errorifexists") \
            .parquet(f"{self.root}/quarantine/load={load}")
        self.spark.createDataFrame(files, StructType(LOADED_FILES.fields[:-1])).write \
            .mode("errorifexists").parquet(f"{self.root}/_files/load={load}")
        self._record(load, kind, source, True)
        return True

    def load_request_log(self, source: str) -> bool:
        """Load the new files of a request-log dataset; False if there are none."""
        return self._load(source, "loads", lambda paths: self.spark.read.schema(USAGE).parquet(*paths))

    def load_fallback_log(self, source: str) -> bool:
        """Load new fallback-log files in the request-log shape with estimated token counts."""
        return self._load(source, "fallback", lambda paths: fallback_as_usage(
            self.spark.read.schema(FALLBACK).parquet(*paths)))

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        stored = StructType(schema.fields + [StructField("load", StringType(), True)])
        return self._finished(self._scan(folder, stored)).select(*schema.fieldNames())

    def read(self) -> DataFrame:
        """The request-log rows of every finished load."""
        return self._read("loads", INGESTED_USAGE)

    def read_fallback(self) -> DataFrame:
        """The fallback-log rows of every finished load, with ``tokens_estimated``."""
        return self._read("fallback", FALLBACK_USAGE)

    def quarantined(self) -> DataFrame:
        """Rows of finished loads that could not be placed because ``event_time`` is NULL."""
        return self._read("quarantine", FALLBACK_USAGE)


ADJUSTMENTS = StructType([
    StructField("loaded_at", TimestampType()), StructField("requester", StringType()), StructField("usage_month", DateType()),
    StructField("late_requests", LongType()), StructField("adjustment", COST),
])


def post_adjustments(root: str, usage: DataFrame, deliveries: DataFrame, prices: DataFrame,
                     loaded_at: datetime | None = None) -> None:
    """Write what deliveries change in closed months' bills: those of one ``loaded_at``, or of all.

    Each delivery has its own partition, so posting it again replaces the same rows.
    """
    if loaded_at is not None:
        deliveries = deliveries.where(F.col("loaded_at") <= F.lit(loaded_at))
    rows = late_usage_adjustments(usage, deliveries, prices)
    if loaded_at is not None:
        rows = rows.where(F.col("loaded_at") == F.lit(loaded_at))
    write_partitions(rows.withColumn("delivery", F.unix_micros("loaded_at")), root, "delivery")


def posted_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """All corrections posted so far."""
    return read_stored(spark, root, ADJUSTMENTS)
