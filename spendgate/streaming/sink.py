"""Tables that every micro-batch of a stream adds to or replaces, safe to repeat.

A batch that is replayed after a restart has the same number and the same rows,
so it overwrites its own partition with what was there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spendgate.sources.files import read_stored, write_partitions


class RunningTable:
    """A table that each micro-batch derives from what the batch before it left.

    Two partitions take turns, so a batch that stops halfway has not touched the
    rows it started from, and storage holds two copies however many batches came.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def read(self, before: int | None = None) -> DataFrame:
        """The table as the last batch left it, or the last one before number ``before``."""
        stored = read_stored(self.spark, self.path, StructType([*self.schema, StructField("batch", LongType()),
                                                                StructField("turn", LongType())]))
        if before is not None:
            stored = stored.where(F.col("batch") < before)
        return stored.where(F.col("batch") == stored.agg(F.max("batch")).scalar()).select(*self.schema.fieldNames())

    def update(self, batch_id: int, change: Callable[[DataFrame], DataFrame]) -> None:
        """Store ``change`` of the table as batch ``batch_id``."""
        rows = change(self.read(before=batch_id)).select(*self.schema.fieldNames())
        # Written first to the checkpoint folder, since a table cannot be read and replaced in one job.
        write_partitions(rows.checkpoint().withColumns({"batch": F.lit(batch_id).cast("long"), "turn": F.lit(batch_id % 2)}),
                         self.path, "turn")
