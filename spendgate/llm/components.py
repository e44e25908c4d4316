"""Connected components of a link table, without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """For links ``node -> other``: each node's smallest neighbour, itself included."""
    return links.groupBy("node").agg(F.min("other").alias("_least")).select(
        "node", F.least("node", "_least").alias("least"))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every linked node: columns ``node`` and ``component``.

    ``component`` is the smallest node reachable.  Nodes without a link to
    another node do not appear; repeated, reversed and self links are harmless;
    rows with a null end are ignored; no links give an empty table.

    Large-star and small-star steps alternate until every node hangs directly
    on the smallest of its component.  Each step is an aggregation and a join
    on the node, so a hub with very many links is combined before the shuffle
    and its join partition can be split.  Links never outnumber the first ones.
    """
    now = cut_lineage(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or state[0] == 0:
            return now.select("node", F.col("other").alias("component"))
        seen = state
        both = now.unionByName(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (both.join(_to_smallest(both), "node").where(F.col("other") > F.col("node"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        least = _to_smallest(large)
        small = (large.join(least, "node").where(F.col("other") != F.col("least"))
                 .select(F.col("other").alias("node"), F.col("least").alias("other")))
        now = cut_lineage(small.unionByName(least.select("node", F.col("least").alias("other")))
                          .distinct())
