"""Streaming session mappings and telemetry points.

Registrations are aggregated per session in Spark's state store and emitted
in update mode.  Metric points are stored as they arrive, by a file sink, and
attributed when they are read: copies are recognised however far apart they
arrive, and a point that precedes its session's registration, or a session
whose owner changes, follows the current owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from spendgate.operators.telemetry import IDENTITY, identified_points, session_owners
from spendgate.schemas import OTEL_METRICS, SESSION_MAPPINGS, SESSION_REGISTRATIONS
from spendgate.sources.files import file_stream
from spendgate.streaming.sink import RunningTable


def registrations_stream(spark: SparkSession, source: str) -> DataFrame:
    return file_stream(spark, SESSION_REGISTRATIONS, source)


def session_mapping_stream(registrations: DataFrame) -> DataFrame:
    """Per session: the owner with the greatest (registered_at, registration_id), first time.

    The aggregate state holds one row per session, so the result does not
    depend on arrival order or batch boundaries.
    """
    return session_owners(registrations)


class SessionMappings(RunningTable):
    """The session-to-user mapping; every micro-batch replaces the sessions whose state changed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, SESSION_MAPPINGS)

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        self.update(batch_id, lambda stored: stored.join(changed, "session_id", "left_anti").unionByName(changed))


STORED_POINTS = StructType([*OTEL_METRICS, StructField(IDENTITY, LongType())])


def metrics_stream(spark: SparkSession, source: str) -> DataFrame:
    return file_stream(spark, OTEL_METRICS, source)


def start_points(metrics: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append metric points to the table at ``root``; no point is too late, none is stored twice.

    Their identity is computed here, once, so readers recognise copies without comparing whole points.
    """
    return (identified_points(metrics).writeStream.format("parquet").option("path", root)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
