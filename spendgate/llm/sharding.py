"""Reproducible global shuffle of a corpus into equal shards."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgate.llm.permutation import permuted

LEAST_BUCKETS = 4096
ROWS_PER_BUCKET = 100_000


def number_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A gapless global row number from 0: columns ``doc`` (the row), ``number`` and ``total``.

    Rows are hashed on ``keys`` into buckets of at most about ``ROWS_PER_BUCKET`` rows,
    numbered inside their bucket and shifted by the sizes of the buckets before
    it, so what one task sorts does not grow with the corpus.  The numbers depend
    on the keys alone, not on files or partitions; rows that are equal in
    ``keys`` share a bucket and may swap their numbers.
    """
    buckets = max(LEAST_BUCKETS, math.ceil(df.count() / ROWS_PER_BUCKET))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).alias("bucket")
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per bucket: 10 billion documents have 100,000 of them.
    offsets = (df.select(bucket).groupBy("bucket").agg(F.count("*").alias("rows"))
               .select("bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"),
                       F.sum("rows").over(Window.partitionBy()).alias("total")))
    # The row travels as one value, so that its column names cannot clash with these.
    within = F.row_number().over(Window.partitionBy("bucket").orderBy(*[F.col("doc")[key] for key in keys]))
    return (df.select(F.struct(*df.columns).alias("doc"), bucket).withColumn("within", within)
            .join(F.broadcast(offsets), "bucket")
            .select("doc", (F.col("offset") + F.col("within") - 1).alias("number"), "total"))


def assign_shards(docs: DataFrame, n_shards: int, keys: Sequence[str] = ("doc_id",),
                  seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. ``n_shards`` - 1) and ``slot`` (from 0, without gaps).

    A Feistel permutation with cycle walking maps each global row number to its
    place in the shuffled corpus; place ``p`` is slot ``p div n_shards`` of
    shard ``p mod n_shards``.  Shard sizes differ by one row at most, and any
    row's shard and slot can be computed from its number alone.

    Null keys and null texts are ordinary rows, equal rows get places of their
    own, an empty table stays empty, and existing ``shard`` and ``slot``
    columns are replaced.
    """
    place = permuted(F.col("number"), F.col("total"), F.lit(seed)).alias("place")
    return number_rows(docs.drop("shard", "slot"), keys).select("doc", place).select(
        "doc", (F.col("place") % n_shards).cast("int").alias("shard"),
        F.floor(F.col("place") / n_shards).cast("long").alias("slot")).select("doc.*", "shard", "slot")
