"""SimHash near-duplicates: 64-bit fingerprints linked through a covering code."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage
from spendgate.llm.components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    occurrence of a shingle counts.  A text with fewer words than a shingle is
    one shingle; a null text or one without words has fingerprint 0.
    """
    # bytes.lower() and bytes.split() act on ASCII letters and white space only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    last = max(len(words) - shingle_words, 0) + 1
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, last, SHINGLES_AT_ONCE):
        hashes = np.array([
            xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
            for i in range(at, min(at + SHINGLES_AT_ONCE, last))], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def fingerprint_column(text: Column | str, shingle_words: int = 3) -> Column:
    """:func:`fingerprint` as a column of signed 64-bit integers."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(found.view(np.int64))

    return simhash(text)


def _anchors(radius: int) -> str:
    """SQL for the code words nearest to any point within ``radius`` of ``fp``.

    The anchors are the words whose set-bit indexes xor to 0: a Hamming code
    over bits 1 to 63 with bit 0 free, of covering radius 1.  A point whose
    indexes xor to ``s`` is brought onto its anchor by flipping bit ``s``.
    """
    bit = "shiftleft(1L, {})".format
    flips, syndrome = f"fp ^ {bit('i')}", "s ^ i"
    if radius == 1:
        around = f"transform(sequence(0, 63), i -> {flips} ^ {bit(syndrome)})"
    else:
        around = (f"flatten(transform(sequence(0, 63), i -> transform(sequence(0, 63), "
                  f"j -> {flips} ^ {bit('j')} ^ {bit(f'{syndrome} ^ j')})))")
    return f"array_distinct(concat(array(fp ^ {bit('s')}), {around}))"


def _syndrome(fp: Column) -> Column:
    """Xor of the indexes of the set bits."""
    parts = []
    for j in range(6):
        mask = sum(1 << i for i in range(64) if i >> j & 1)
        signed = mask - (1 << 64) if mask >> 63 else mask
        parts.append(F.bit_count(fp.bitwiseAND(F.lit(signed))) % 2 * (1 << j))
    return sum(parts[1:], parts[0]).cast("int")


def link_fingerprints(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Pairs ``u < v`` of ids whose fingerprints differ in at most ``max_distance`` bits.

    ``prints`` has distinct fingerprints ``fp``, each with the id that stands for it.

    Two linked fingerprints have a point between them that is at most half the
    distance from either, and that point has an anchor within the covering
    radius.  So each fingerprint is copied to the anchors of all points within
    half the distance (33 anchors for 2 bits), linked ones always meet, and
    they are compared there bit by bit.  An anchor can hold no more than the
    few thousand fingerprints around it, however large the corpus is.
    """
    if not 1 <= max_distance <= 4:
        raise ValueError("max_distance must be 1 to 4")
    copies = (prints.withColumn("s", _syndrome(F.col("fp")))
              .select("fp", "id", F.explode(F.expr(_anchors((max_distance + 1) // 2))).alias("anchor")))
    shared = (copies.withColumn("_n", F.count("*").over(Window.partitionBy("anchor"))).where("_n > 1")
              .groupBy("anchor").agg(F.collect_list(F.struct("fp", "id")).alias("near")))
    pairs = F.expr(
        "flatten(transform(near, a -> transform(filter(near, b -> a.id < b.id "
        f"and bit_count(a.fp ^ b.fp) <= {int(max_distance)}), b -> struct(a.id as u, b.id as v))))")
    return shared.select(F.explode(pairs).alias("pair")).select("pair.u", "pair.v").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_distance`` bits.  Equal
    fingerprints are one node, so copies are never paired with each other.

    Null and empty texts share fingerprint 0 and link like any other; repeated
    rows each get a row; a null ``doc_id`` takes part in no group but its
    equals'; an empty table gives an empty result.  Other columns are not read.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint_column("text", shingle_words)
                                     .alias("fingerprint")))
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("id"))
    links = link_fingerprints(distinct.where("id is not null"), max_distance)
    groups = connected_components(links, "u", "v")
    named = (distinct.join(groups, distinct["id"] == groups["node"], "left")
             .select(F.col("fp").alias("fingerprint"), F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
