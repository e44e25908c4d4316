"""The trie of conversations equals one built from every beginning; made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from spendgate.llm import conversations
from spendgate.llm.conversations import conversation_trie

CHATS = "conv_id long, turns array<struct<role:string,text:string>>, text string, path string"


def plain_trie(chats):
    members, children = defaultdict(list), defaultdict(set)
    chats = [(c, tuple((role or "", text or "") for role, text in turns or [])) for c, turns in chats]
    for c, turns in chats:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((c, turns))
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])
    smallest = lambda path: min((c for c, _ in members[path] if c is not None), default=None)
    leaves, saved, rows = {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        words = len(path[-1][1].split()) if path else 0
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = (len(members[path]) - 1) * words + sum(saved[c] for c in children[path])
        ends = ",".join(map(str, sorted(c for c, turns in members[path] if turns == path and c is not None)))
        rows.append((smallest(path), len(path), smallest(path[:-1]) if path else None, len(members[path]),
                     len(children[path]), leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container", [1, 5, 1000])
def test_equals_every_beginning_counted(spark, monkeypatch, container):
    monkeypatch.setattr(conversations, "LEAST_CONTAINER", container)
    rng = random.Random(container)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None, "d e f"]))
    opening = [("system", "You are made up for a test.")] * 3
    chats = [(i, opening * (i % 2) + [turn() for _ in range(rng.randint(0, 6))]) for i in range(300)]
    chats += [(70_000 + i, opening) for i in range(200)]  # many copies, in two blocks of ids
    chats += [(-5, None), (400, []), (7, opening), (None, [("user", "no id")]), (None, opening), (2 ** 60 + 1, opening)]
    got = conversation_trie(spark.createDataFrame([(*chat, "x", "y") for chat in chats], CHATS).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(chats)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], CHATS)).collect() == []
