"""Alignment of the tokens that two tokenizers cut a text into."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage

CHUNK = 1 << 17
"""Characters of a byte range; longer documents are tokenized range by range, in several tasks."""

FAN_IN = 16
ROWS_AT_ONCE = 500
FREQUENT_PAIRS = 200_000
PAIR_BITS = 32

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabulary splits text before it merges bytes."""

BREAK, LAST_BREAK = re.compile(r"(?<=[^\s▁]) "), re.compile(r"(?s).*[^\s▁]( )")
"""Where no token of either tokenizer crosses: before a space that follows a character other than white space."""


class Tokenizers:
    """A byte-level BPE (first) and a SentencePiece BPE (second) that read the same bytes: a space and the text."""

    def __init__(self, first: bytes, second: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        # The byte-level alphabet: printable bytes stand for themselves, the others for characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        model = json.loads(first)
        special = {token["content"] for token in model.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): number for token, number in model["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=second)
        self.first_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, number in ranks.items():
            self.first_sizes[number] = len(token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        self.second_sizes = np.array([len(piece) for piece in self.second_bytes])
        # Ids as text, each with the sign that can follow it.
        ids = range(max(len(self.first_sizes), len(pieces)))
        self.signs, self.written = ",|;", [f"{i}{sign}" for sign in ",|;" for i in ids]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of a text that starts with a space; None where the second tokenizer changes its bytes."""
        second = self.second.encode(text[1:])
        if b"".join(map(self.second_bytes.__getitem__, second)) != text.encode():
            return None
        return np.array(self.first.encode_ordinary(text), dtype=np.int64), np.array(second, dtype=np.int64)


@lru_cache(maxsize=1)
def tokenizers(first: bytes, second: bytes) -> Tokenizers:
    return Tokenizers(first, second)


def write_groups(t: Tokenizers, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> str:
    """Groups of ids as ``a1,a2|b1;a3|b2``, given the ascending group number of every token."""
    kinds = len(t.written) // 3
    last_a = np.append(a_group[1:] != a_group[:-1], True)
    last_b = np.append(b_group[1:] != b_group[:-1], True)
    out = np.empty(len(a) + len(b), dtype=np.int64)
    out[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + kinds * last_a
    out[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = b + 2 * kinds * last_b
    return "".join(map(t.written.__getitem__, out.tolist()))[:-1]


@dataclass(frozen=True)
class Fragment:
    """The alignment of a byte range.

    ``groups`` are the closed ones between the first and the last place where tokens of both sides end; tokens
    before the first such place are ``opening``, those after the last are ``closing``.  Without such a place, all
    tokens are in ``opening`` and ``groups`` is None.  A side's tokens are comma-joined ids.
    """

    opening: tuple[str, str] = ("", "")
    groups: str | None = None
    closing: tuple[str, str] = ("", "")

    def __add__(self, other: Fragment) -> Fragment:
        """The alignment of this range followed by ``other``; associative, with ``Fragment()`` as neutral element."""
        if self.groups is None:
            return Fragment(_joined(self.opening, other.opening), other.groups, other.closing)
        between = _joined(self.closing, other.opening)
        if other.groups is None:
            return Fragment(self.opening, self.groups, between)
        return Fragment(self.opening, ";".join(filter(None, [self.groups, "|".join(between), other.groups])), other.closing)

    def text(self) -> str:
        """All groups of a whole text; there, tokens of both sides end at the last byte."""
        return ";".join(filter(None, ["|".join(self.opening), self.groups]))


def _joined(left: tuple[str, str], right: tuple[str, str]) -> tuple[str, str]:
    return tuple(",".join(filter(None, side)) for side in zip(left, right))


@dataclass(frozen=True)
class Range:
    """What a byte range adds to its document: counts of tokens, its links by pair of ids, and its fragment."""

    n_a: int = 0
    n_b: int = 0
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    times: np.ndarray = field(default_factory=lambda: np.empty(0, dtype=np.int64))
    fragment: Fragment = Fragment()


def align(t: Tokenizers, text: str, first: int, last: int) -> Range | None:
    """The tokens that end after byte ``first`` and at byte ``last`` at the latest, aligned.

    None where the second tokenizer changes the text.
    """
    ids = t.encode(text)
    if ids is None:
        return None
    a, b = ids
    a_ends, b_ends = np.cumsum(t.first_sizes[a]), np.cumsum(t.second_sizes[b])
    keep_a, keep_b = (a_ends > first) & (a_ends <= last), (b_ends > first) & (b_ends <= last)
    a, a_ends, b, b_ends = a[keep_a], a_ends[keep_a], b[keep_b], b_ends[keep_b]
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    # A link joins the two tokens that end at a shared place.
    links = a[np.searchsorted(a_ends, shared)] << PAIR_BITS | b[np.searchsorted(b_ends, shared)]
    pairs, times = np.unique(links, return_counts=True)
    a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
    listed = lambda group: tuple(",".join(map(str, ids[of == group].tolist())) for ids, of in ((a, a_group), (b, b_group)))
    if not len(shared):
        return Range(len(a), len(b), pairs, times, Fragment(listed(0)))
    inner_a, inner_b = (a_group > 0) & (a_group < len(shared)), (b_group > 0) & (b_group < len(shared))
    groups = write_groups(t, a[inner_a], b[inner_b], a_group[inner_a], b_group[inner_b])
    return Range(len(a), len(b), pairs, times, Fragment(listed(0), groups, listed(len(shared))))


def byte_ranges(text: str, size: int = CHUNK) -> Iterator[tuple[str, int, int]]:
    """Ranges of about ``size`` characters that tile a space and the text: (text around it, first byte, last byte).

    The text around a range reaches from one place that no token crosses to another, so the range gets the
    tokens it has in the whole text.  Where no such place is near a border, the two ranges stay one.
    """
    text = " " + text
    borders = [(0, 0, 0)]
    for at in range(size, len(text) - size // 2, size):
        before = LAST_BREAK.match(text, at - size // 2, at + 1)
        after = BREAK.search(text, at, at + size // 2)
        if before and after:
            borders.append((at, before.start(1), after.start()))
    borders.append((len(text), 0, len(text)))
    for (start, around, _), (end, _, reach) in zip(borders, borders[1:]):
        first = len(text[around:start].encode())
        yield text[around:reach], first, first + len(text[start:end].encode())


def _tables(rows: Iterator[tuple], schema: str) -> Iterator[pd.DataFrame]:
    """Rows as data frames of bounded size."""
    names = [part.split()[0] for part in schema.split(", ")]
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pd.DataFrame(some, columns=names)


LINKS = "row long, n_a long, n_b long, pairs array<long>, times array<long>"
FRAGMENT = "opening array<string>, groups string, closing array<string>"


def _composed(fragments: DataFrame) -> DataFrame:
    """``row`` and ``digest`` of long documents: their ranges composed level by level, ``FAN_IN`` neighbours at a time."""
    def compose(neighbours: pd.DataFrame) -> pd.DataFrame:
        neighbours = neighbours.sort_values("number")
        parts = [Fragment(tuple(opening), groups, tuple(closing)) for opening, groups, closing in
                 zip(neighbours["opening"], neighbours["groups"], neighbours["closing"])]
        whole = reduce(Fragment.__add__, parts)
        return pd.DataFrame([(neighbours["row"].iloc[0], neighbours["number"].iloc[0] // FAN_IN, list(whole.opening),
                              whole.groups, list(whole.closing))], columns=["row", "number", "opening", "groups", "closing"])

    last = fragments.agg(F.max("number")).first()[0] or 0
    while last:
        fragments = cut_lineage(fragments.groupBy("row", F.floor(F.col("number") / FAN_IN))
                                .applyInPandas(compose, f"row long, number long, {FRAGMENT}"))
        last //= FAN_IN
    groups = F.concat_ws(";", F.array_join("opening", "|"), F.when(F.col("groups") != "", F.col("groups")))
    return fragments.select("row", F.sha2(groups, 256).alias("digest"))


def aligned_ranges(docs: DataFrame, first: bytes, second: bytes) -> tuple[DataFrame, DataFrame]:
    """Links and digests of all documents.

    The first table has one row per short document, and for a long one a row with its ``doc_id`` and one per range.
    The second has the digests of the long documents.
    """
    models = docs.sparkSession.sparkContext.broadcast((first, second))
    named = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > CHUNK

    def align_short(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = tokenizers(*models.value)

        def rows():
            for batch in batches:
                for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                    found = align(t, " " + text, 0, len(text.encode()) + 1) if text else None
                    digest = sha256(found.fragment.text().encode()).hexdigest() if found else ""
                    found = found or Range()
                    yield row, found.n_a, found.n_b, found.pairs, found.times, doc_id, digest
        yield from _tables(rows(), f"{LINKS}, doc_id, digest")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _tables(((row, doc_id, number, *part) for batch in batches
                            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"])
                            for number, part in enumerate(byte_ranges(text))), "row, doc_id, number, text, first, last")

    def align_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        t = tokenizers(*models.value)

        def rows():
            for batch in batches:
                for row, number, text, first, last in zip(*[batch[c] for c in ("row", "number", "text", "first", "last")]):
                    found = align(t, text, first, last)
                    part = found or Range()
                    yield (row, part.n_a, part.n_b, part.pairs, part.times, number, found is not None,
                           list(part.fragment.opening), part.fragment.groups, list(part.fragment.closing))
        yield from _tables(rows(), f"{LINKS}, number, unchanged, opening, groups, closing")

    # Even numbers for short documents, odd ones for long ones.
    number = F.monotonically_increasing_id() * 2
    short = texts.where(~is_long).select(number.alias("row"), "doc_id", "text").mapInPandas(
        align_short, f"{LINKS}, {named}, digest string")
    parts = cut_lineage(texts.where(is_long).select((number + 1).alias("row"), "doc_id", "text").mapInPandas(
        split, f"row long, {named}, number long, text string, first long, last long"))
    ranges = cut_lineage(parts.repartition("row", "number").mapInPandas(
        align_parts, f"{LINKS}, number long, unchanged boolean, {FRAGMENT}"))
    ranges = ranges.join(ranges.where("not unchanged").select("row").distinct(), "row", "left_anti")
    links = cut_lineage(short.unionByName(ranges.select("row", "n_a", "n_b", "pairs", "times"), allowMissingColumns=True)
                        .unionByName(parts.where("number = 0").select("row", "doc_id"), allowMissingColumns=True))
    return links, _composed(ranges)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all documents, and whether no pair with its second id is linked oftener."""
    def added_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs, which = np.unique(np.concatenate(batch["pairs"].tolist()), return_inverse=True)
            times = np.bincount(which, np.concatenate(batch["times"].tolist()), len(pairs))
            yield pd.DataFrame({"pair": pairs, "times": times.astype(np.int64)})

    counts = cut_lineage(links.where("pairs is not null").select("pairs", "times").mapInPandas(added_up, "pair long, times long")
                         .groupBy("pair").agg(F.sum("times").alias("count")))
    second = F.col("pair").bitwiseAND(F.lit((1 << PAIR_BITS) - 1)).alias("second")
    most = counts.groupBy(second).agg(F.max("count").alias("most"))
    return counts.select("*", second).join(most, "second").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common its links are in the corpus.

    ``first`` is the JSON file of a byte-level BPE with ``WORD_PATTERN``, ``second`` a SentencePiece BPE model with
    byte fallback.  Both read a space and the text; strings that name special tokens are plain text.  Where tokens of
    both end at the same byte, a group closes, and the two tokens are linked.

    Returns per document ``doc_id``; ``n_a`` and ``n_b``, its tokens; ``n_groups`` and ``n_links``; ``n_best``, the links
    whose pair of ids is the commonest in the corpus for its second id; ``count_sum``, the corpus counts of its links added
    up; and ``groups_sha256``, a digest of the groups, written like ``a1,a2|b1;a3|b2``.

    Long documents are cut into byte ranges, which several tasks align.  A range gives a fragment with open ends, and
    neighbouring fragments compose to longer ones.  Pairs that make up a fixed share of all links are looked up in a
    table that this share bounds; the rare others are joined, and none of them is frequent enough to be a hot key.

    Null and empty texts, and texts that a tokenizer does not keep byte for byte, have zeros and an empty digest.
    Repeated rows count each; an empty table gives an empty result; other columns are not read.
    """
    links, digests = aligned_ranges(docs, first, second)
    counts = cut_lineage(pair_counts(links))
    total = counts.agg(F.sum("count")).first()[0] or 0
    often = F.col("count") * FREQUENT_PAIRS >= total
    frequent = counts.where(often).toArrow().sort_by("pair")
    lookup = docs.sparkSession.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "count", "best")])

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, count, best = lookup.value
        for batch in batches:
            rows = []
            for row, pairs, times in zip(batch["row"], batch["pairs"], batch["times"]):
                at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
                found = known[at] == pairs
                at, hits = at[found], times[found]
                rows.append((row, hits.sum(), hits[best[at]].sum(), (hits * count[at]).sum(), pairs[~found], times[~found]))
            yield pd.DataFrame(rows, columns=["row", "n_links", "n_best", "count_sum", "pairs", "times"])

    sums = "row long, n_links long, n_best long, count_sum long"
    looked_up = cut_lineage(links.where("size(pairs) > 0").select("row", "pairs", "times")
                            .mapInPandas(look_up, f"{sums}, pairs array<long>, times array<long>"))
    rare = (looked_up.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
            .withColumnRenamed("pairs", "pair").join(counts.where(~often), "pair")
            .select("row", F.col("times").alias("n_links"), F.when(F.col("best"), F.col("times")).alias("n_best"),
                    (F.col("times") * F.col("count")).alias("count_sum")))
    everything = links.drop("pairs", "times")
    for part in (looked_up.drop("pairs", "times"), rare, digests):
        everything = everything.unionByName(part, allowMissingColumns=True)
    added = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (everything.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), *[added(c) for c in ("n_a", "n_b", "n_links", "n_best", "count_sum")],
        F.coalesce(F.max("digest"), F.lit("")).alias("groups_sha256"))
        .select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256"))
