"""The trie of shared beginnings of conversations."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage, word_count

TURN = 16
"""Bytes of a turn id; a path is the turn ids from the root down, end to end."""

MOST_HEADS = 50_000
LEAST_CONTAINER = 100
IDS_PER_BLOCK = 16
"""Ids are listed in blocks of 2 ** 16 neighbouring values."""

NO_ID = 2 ** 63 - 1
"""Stands for a missing id inside, so that any other id is smaller."""

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _id_digests(members: DataFrame) -> DataFrame:
    """Per path, the SHA-256 of its conversations' ids: ascending, decimal, comma-joined.

    Neighbouring ids are joined to blocks first.  A digest has to read its input in order, so the
    blocks of one path stream through one task, which holds one block at a time.
    """
    blocks = (members.where("conv_id is not null")
              .groupBy("path", F.shiftright("conv_id", IDS_PER_BLOCK).alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, digest = None, None
        for batch in batches:
            done = []
            for here, ids in zip(batch["path"], batch["ids"]):
                if here != path:
                    if digest is not None:
                        done.append((path, digest.hexdigest()))
                    path, digest = here, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["path", "ends"])
        if digest is not None:
            yield pd.DataFrame([(path, digest.hexdigest())], columns=["path", "ends"])

    return (blocks.repartition("path").sortWithinPartitions("path", "block")
            .mapInPandas(digest, "path binary, ends string"))


def distinct_conversations(chats: DataFrame) -> DataFrame:
    """One row per different conversation: ``path``, ``words`` of each turn, ``n``, ``first`` id and ``ends``."""
    turn = lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    turns = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), turn)
    name = lambda t: F.md5(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]))
    members = cut_lineage(chats.select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns")).select(
        "conv_id", F.unhex(F.array_join(F.transform("turns", name), "")).alias("path"),
        F.transform("turns", lambda t: word_count(t["text"])).alias("words")))
    groups = members.groupBy("path").agg(
        F.any_value("words").alias("words"), F.count("*").alias("n"),
        F.coalesce(F.min("conv_id"), F.lit(NO_ID)).alias("first"))
    return groups.join(_id_digests(members), "path", "left")


@dataclass
class _Head:
    """A node above the containers."""

    words: int
    n: int
    first: int
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS


def _container(path: bytes, heads: dict[bytes, _Head]) -> bytes:
    """The beginning of ``path`` that leaves the trie heads; the whole path if it ends at a head."""
    size = 0
    while size < len(path) and path[:size] in heads:
        size += TURN
    return path[:size]


def burst(conversations: DataFrame, limit: int) -> dict[bytes, _Head]:
    """The trie heads: the root and every node below which more than ``limit`` different conversations lie.

    All conversations start in one container under the root.  In each round, the containers that are too
    large burst by the id of the next turn: their node becomes a head, and its suffixes are counted per next turn.
    """
    total = conversations.agg(F.count("*"), F.sum("n"), F.min("first")).first()
    if not total[0]:
        return {}
    heads, depth = {b"": _Head(0, total[1], total[2])}, 0
    newest = set(heads)
    while newest:
        depth += 1
        shared = conversations.sparkSession.sparkContext.broadcast(newest)

        def next_turns(batches: Iterator[pd.DataFrame], shared=shared, size=depth * TURN) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found: dict[bytes, list] = {}
                for path, words, n, first in zip(batch["path"], batch["words"], batch["n"], batch["first"]):
                    if len(path) >= size and path[:size - TURN] in shared.value:
                        count = found.setdefault(path[:size], [words[size // TURN - 1], 0, 0, NO_ID])
                        count[1] += 1
                        count[2] += n
                        count[3] = min(count[3], first)
                yield pd.DataFrame([(path, *count) for path, count in found.items()],
                                   columns=["path", "words", "different", "n", "first"])

        large = (conversations.mapInPandas(next_turns, "path binary, words long, different long, n long, first long")
                 .groupBy("path").agg(F.any_value("words").alias("words"), F.sum("different").alias("different"),
                                      F.sum("n").alias("n"), F.min("first").alias("first"))
                 .where(F.col("different") > limit).collect())
        newest = {bytes(row["path"]) for row in large}
        heads |= {bytes(row["path"]): _Head(row["words"], row["n"], row["first"]) for row in large}
    return heads


@dataclass
class _Open:
    """A node whose conversations are still being read."""

    path: bytes
    words: int
    n: int = 0
    first: int = NO_ID
    leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    children: list[tuple] = field(default_factory=list)


def sweep(conversations: Iterator[tuple], firsts: dict[bytes, int]) -> Iterator[tuple]:
    """The nodes of sorted containers: rows of ``NODES`` and the head above, null except for a container's top.

    ``conversations`` are (container, path, words, n, first, ends) in the order of their paths, so that a node is
    complete as soon as a path leaves it.  Only the nodes on the way to the current path are open.
    """
    way: list[_Open] = []

    def close(top: _Open) -> Iterator[tuple]:
        own = max(top.n - 1, 0) * top.words
        top.saved, top.leaves = top.saved + own, top.leaves or 1
        for child in top.children:  # their parent's smallest id is known only now
            yield (*child[:2], top.first, *child[2:], None)
        row = (top.first, len(top.path) // TURN, top.n, len(top.children), top.leaves, top.saved, top.ends)
        if way:
            above = way[-1]
            above.children.append(row)
            above.n, above.first = above.n + top.n, min(above.first, top.first)
            above.leaves, above.saved = above.leaves + top.leaves, above.saved + top.saved
        else:
            head = top.path[:-TURN]
            yield (*row[:2], firsts[head], *row[2:], head)

    for container, path, words, n, first, ends in conversations:
        while way and not path.startswith(way[-1].path):
            yield from close(way.pop())
        size = len(way[-1].path) if way else len(container) - TURN
        for end in range(size + TURN, len(path) + 1, TURN):
            way.append(_Open(path[:end], int(words[end // TURN - 1])))
        way[-1].n, way[-1].first, way[-1].ends = way[-1].n + n, min(way[-1].first, first), ends or NO_ENDS
    while way:
        yield from close(way.pop())


def _finish_heads(heads: dict[bytes, _Head], below: dict[bytes, tuple[int, int, int]], ends: dict[bytes, str]) -> list[tuple]:
    """Rows of the trie heads, from what the containers below each head add up to."""
    for path in sorted(heads, key=len, reverse=True):
        head, (children, leaves, saved) = heads[path], below.get(path, (0, 0, 0))
        head.children, head.leaves = head.children + children, head.leaves + leaves or 1
        head.saved += saved + (head.n - 1) * head.words
        head.ends = ends.get(path) or NO_ENDS
        if path:
            above = heads[path[:-TURN]]
            above.children, above.leaves, above.saved = above.children + 1, above.leaves + head.leaves, above.saved + head.saved
    return [(head.first, len(path) // TURN, heads[path[:-TURN]].first if path else None, head.n, head.children,
             head.leaves, head.saved, head.ends) for path, head in heads.items()]


def conversation_trie(chats: DataFrame) -> DataFrame:
    """Every beginning that conversations share, as nodes of a trie, with what storing it once would save.

    ``chats`` has one row per conversation: ``conv_id`` and ``turns``, an array of structs with ``role`` and
    ``text``.  A node stands for the same first ``depth`` turns.  It is named by ``conv_id``, the smallest id of the
    ``n_convs`` conversations that begin with it; ``parent_conv_id`` names the node one turn above.
    ``saved_tokens`` adds up, over the node and all below, the words of its last turn times the repeats of it.
    ``ends_sha256`` identifies the conversations that end at the node.

    The trie is a burst trie.  Copies are counted first, so a group of copies is one row.  Large containers of
    conversations burst by their next turn, until none holds more than a fixed share of all turns; the heads
    above them are at most ``MOST_HEADS`` and live on the driver.  Each container is then sorted and swept once,
    in one task of bounded size.  A round of bursting is one job, and there are as many rounds as turns that very
    many different conversations share.

    A null role or text counts as empty, a null array as a conversation without turns, which belongs to
    the root alone.  Repeated ids count each time.  Conversations without an id are counted, but name no node as
    long as others do.  An empty table gives no nodes.  Other columns are not read.
    """
    spark = chats.sparkSession
    conversations = cut_lineage(distinct_conversations(chats))
    turns = conversations.agg(F.sum(F.size("words"))).first()[0] or 0
    heads = burst(conversations, max(LEAST_CONTAINER, turns // MOST_HEADS))
    if not heads:
        return spark.createDataFrame([], NODES)
    shared = spark.sparkContext.broadcast(heads)

    def to_containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[path not in shared.value for path in batch["path"]]]
            yield batch.assign(container=[_container(path, shared.value) for path in batch["path"]])

    fields = "path binary, words array<long>, n long, first long, ends string"
    placed = conversations.mapInPandas(to_containers, f"{fields}, container binary")
    ending = {bytes(row["path"]): row["ends"] for row in conversations.join(
        F.broadcast(spark.createDataFrame([(bytearray(path),) for path in heads], "path binary")), "path", "left_semi")
        .select("path", "ends").collect()}

    def swept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["container", "path", "words", "n", "first", "ends"]
        rows = (row for batch in batches for row in zip(*[batch[c] for c in columns]))
        nodes = sweep(rows, {path: head.first for path, head in shared.value.items()})
        names = [part.split()[0] for part in NODES.split(", ")] + ["head"]
        while some := list(islice(nodes, 10_000)):
            yield pd.DataFrame(some, columns=names)

    nodes = cut_lineage(placed.repartition("container").sortWithinPartitions("path")
                        .mapInPandas(swept, f"{NODES}, head binary"))
    below = {bytes(row["head"]): tuple(row)[1:] for row in nodes.where("head is not null").groupBy("head").agg(
        F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).collect()}
    nodes = nodes.drop("head").unionByName(spark.createDataFrame(_finish_heads(heads, below, ending), NODES))
    known = lambda name: F.nullif(name, F.lit(NO_ID)).alias(name)
    return nodes.select(*[known(c) if c.endswith("conv_id") else c for c in nodes.columns])
