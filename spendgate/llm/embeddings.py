"""Near-duplicate vectors: random hyperplanes propose, exact cosines decide."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage
from spendgate.llm.components import connected_components

SMALLEST_KEY_BITS, LARGEST_KEY_BITS = 6, 24
BLOCK_VECTORS = 1024


def tables_needed(similarity: float, bits: int, recall: float) -> int:
    """Hash tables after which a pair at ``similarity`` has met with probability ``recall``."""
    together = (1 - math.acos(similarity) / math.pi) ** bits
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - together)))


def _compare(group: pd.DataFrame, similarity: float, table: int) -> pd.DataFrame:
    """Links inside one block pair of one bucket: weighted count and smallest partner per vector.

    Pairs that met in an earlier table, or that stand in the same block of an
    off-diagonal block pair, are left to the task that owns them.
    """
    vectors = np.stack(group["vector"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    keys, ids = np.stack(group["keys"].to_numpy()), group["id"].to_numpy()
    block, copies = group["block"].to_numpy(), group["copies"].to_numpy()
    near = vectors @ vectors.T >= similarity
    np.fill_diagonal(near, False)
    label = np.arange(len(ids))
    while True:  # the smallest position reachable within this group
        reach = np.where(near, label[None, :], len(ids)).min(axis=1, initial=len(ids))
        new = np.minimum(label, reach)
        if (new == label).all():
            break
        label = new
    for earlier in range(table):
        near &= keys[:, None, earlier] != keys[None, :, earlier]
    if group["row_block"].iloc[0] != group["column_block"].iloc[0]:
        near &= block[:, None] != block[None, :]
    return pd.DataFrame({"id": ids, "links": near @ copies, "other": ids[label]})


def vector_groups(vectors: DataFrame, similarity: float = 0.98, recall: float = 0.9995,
                  seed: int = 5) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``vectors``.

    Vectors link when their labels are equal and not null and their cosine, in
    double precision, is at least ``similarity``.  ``component_id`` is the
    smallest ``vec_id`` reachable over links.

    Equal vectors of a label are one node with a number of copies.  Each node
    goes into one bucket of several tables by the signs of its products with
    random hyperplanes; key length grows with the number of nodes, and the
    number of tables follows from ``recall``.  Buckets beyond a fixed size are
    dealt out as pairs of blocks, so no task holds a large one whole, every
    pair in it is still compared, and only counts and one link per vector leave.

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, as do those of different lengths; repeated rows link
    with each other; an empty table gives an empty result.
    """
    sane = F.coalesce((F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
        & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    same = F.when(sane, F.struct("label", F.xxhash64("embedding").alias("a"),
                                 F.xxhash64(F.lit(seed), "embedding").alias("b")))
    rows = vectors.select("vec_id", "label", "embedding", same.alias("same"))
    nodes = cut_lineage(rows.where("same is not null").groupBy("same").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("vector"))
        .select("same", "id", "copies", "vector"))
    bits = min(max(round(math.log2(nodes.count() + 1)) - 3, SMALLEST_KEY_BITS), LARGEST_KEY_BITS)
    tables = tables_needed(similarity, bits, recall)
    weights = 1 << np.arange(bits, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def keys_of(found: pd.Series) -> pd.Series:
        keys = [None] * len(found)
        sizes = found.map(len).to_numpy()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * bits))
            signs = np.stack(found.iloc[at].to_numpy()).astype(np.float64) @ planes > 0
            for i, row in zip(at, signs.reshape(len(at), tables, bits) @ weights):
                keys[i] = row
        return pd.Series(keys)

    bucket = ["label", "length", "table", "key"]
    hashed = (nodes.withColumn("keys", keys_of("vector"))
              .select(F.col("same.label").alias("label"), F.size("vector").alias("length"),
                      "id", "copies", "vector", "keys", F.posexplode("keys").alias("table", "key")))
    sizes = (hashed.groupBy(*bucket).agg(F.count("*").alias("size")).where("size > 1")
             .withColumn("blocks", F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("row_block"), F.greatest("block", other).alias("column_block")))
    group = [*bucket, "row_block", "column_block"]
    dealt = (hashed.join(sizes, bucket).withColumn("block", mine)
             .withColumn("pair", F.explode(pairs)).select("*", "pair.*")
             .select(*group, "block", "id", "copies", "vector", "keys"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_group = None
        for batch in batches:
            batch = batch if open_group is None else pd.concat([open_group, batch], ignore_index=True)
            if batch.empty:
                continue
            names = batch[group].to_numpy()
            starts = [0, *(np.flatnonzero((names[1:] != names[:-1]).any(axis=1)) + 1)]
            done = [_compare(batch.iloc[a:b], similarity, int(batch["table"].iloc[a]))
                    for a, b in zip(starts, starts[1:])]
            open_group = batch.iloc[starts[-1]:]
            if done:
                yield pd.concat(done)
        if open_group is not None and len(open_group):
            yield _compare(open_group, similarity, int(open_group["table"].iloc[0]))

    links = cut_lineage(dealt.repartition(*group).sortWithinPartitions(*group)
                        .mapInPandas(compare, "id long, links long, other long")
                        .where("links > 0 or id != other"))
    groups = connected_components(links.select("id", "other"), "id", "other")
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    named = (nodes.join(counted, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "same").join(named, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))
