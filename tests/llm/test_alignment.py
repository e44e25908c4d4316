"""Token alignment: equal to aligning whole texts token by token, however a text is cut into ranges."""

import hashlib
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendgate.llm import alignment
from spendgate.llm.alignment import Fragment, align, byte_ranges, token_alignment, tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    return [open(os.path.join(FOLDER, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def plain():
    """Both tokenizers by their own libraries: text -> [(id, end)] of each, or None."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def encode(text):
        whole = (" " + text).encode()
        found = second.encode(text)
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(found, map(second.id_to_piece, found))]
        if b"".join(pieces) != whole:
            return None
        ids = first.encode(" " + text, add_special_tokens=False).ids
        # One character of a byte-level token is one byte.
        sides = [(ids, [len(first.id_to_token(i)) for i in ids]), (found, list(map(len, pieces)))]
        return [[(i, sum(sizes[:n + 1])) for n, i in enumerate(side)] for side, sizes in sides]
    return encode


def plain_groups(tokens):
    a, b = tokens
    shared = sorted({end for _, end in a} & {end for _, end in b})
    groups, start = [], 0
    for end in shared:
        groups.append(tuple([i for i, at in side if start < at <= end] for side in (a, b)))
        start = end
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


TEXTS = ["one", "Two words", "  spaces  at   both ends  ", "tabs\tand\nlines \n\n x", "ﬁ ligature Ünïcödé 日本語 text",
         "emoji 👩‍👩‍👧 x🙂y", "<|endoftext|> and <s> </s>", "don't we'll 1234567 !!!???", "a\x00b", "\x1c x y  z", "é" * 50]


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("ab eé\n\t'1!日  🙂x"), min_size=1, max_size=120))
def test_ranges_compose_to_the_whole_text(files, plain, text):
    t, want = tokenizers(*files), written(plain_groups(plain(text)))
    for size in (1000, 8, 20):
        parts = [align(t, *part).fragment for part in byte_ranges(text, size)]
        left = Fragment()
        for part in parts:
            left = left + part
        right = Fragment()
        for part in reversed(parts):
            right = part + right
        assert left == right and left.text() == want


def test_documents_equal_plain_alignment(spark, documents, files, plain, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", 20)  # most pairs then take the way of rare ones
    rng = random.Random(3)
    words = ["the", "then", "Größe", "x1", "and,", "\n", "日本", "unhappily", "--", "  "]
    texts = TEXTS + [None, "", "▁ is read as a space", "one", "one"]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    texts += [" ".join(rng.choices(words, k=90_000)), "long ▁ " * 40_000]
    tokens = [plain(text) if text and len(text) < 10_000 else None for text in texts[:-2]]
    t = tokenizers(*files)
    whole = align(t, " " + texts[-2], 0, len(texts[-2].encode()) + 1).fragment.text()
    groups = [plain_groups(found) if found else [] for found in tokens]
    groups += [[tuple([int(i) for i in side.split(",")] for side in group.split("|")) for group in whole.split(";")], []]
    links = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = {}
    for (_, b), count in links.items():
        most[b] = max(count, most.get(b, 0))
    want = []
    for doc_id, found in enumerate(groups):
        counts = [(links[a[-1], b[-1]], most[b[-1]]) for a, b in found]
        want.append((doc_id, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                     sum(c == m for c, m in counts), sum(c for c, _ in counts),
                     hashlib.sha256(written(found).encode()).hexdigest() if found else ""))
    got = token_alignment(documents(list(enumerate(texts))), *files)
    assert sorted(map(tuple, got.collect())) == want


def test_odd_tables(spark, odd_documents, files):
    assert token_alignment(odd_documents, *files).count() == odd_documents.count()
    assert token_alignment(odd_documents.limit(0), *files).count() == 0
