"""Surrogate ids for newly inserted rows, assigned without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_id_base(existing: DataFrame, id_col: str = "id") -> Column:
    """Scalar column: the greatest id of ``existing``, or 0 when it is empty."""
    return F.coalesce(existing.agg(F.max(id_col)).scalar(), F.lit(0).cast("bigint"))


def with_new_ids(df: DataFrame, base: Column, key_cols: Sequence[str],
                 id_col: str = "id", buckets: int | None = None) -> DataFrame:
    """Give every row of ``df`` a unique id greater than ``base``.

    Rows are hashed on ``key_cols`` into ``buckets`` groups and numbered
    inside each group; row ``r`` of group ``b`` gets
    ``base + (r - 1) * buckets + b + 1``.  Groups interleave, so ids are
    unique without counting group sizes first, and nearly dense when keys
    hash evenly.  Only one shuffle runs (by group), no task sees more than
    its group, and the ids are the same on every recomputation when the
    keys are unique.
    """
    spark = df.sparkSession
    n = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keyed = df.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(n)))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols))
    return keyed.withColumn(
        id_col, (base + (rank - 1) * F.lit(n) + F.col("_bucket") + 1).cast("bigint")
    ).drop("_bucket")
