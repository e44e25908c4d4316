"""What the corpus jobs return, digests included, equals plain Python over the same tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from spendgate.llm import jobs
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.exists(path):
        pytest.skip("folder not given")
    return path


@pytest.fixture
def docs(spark, folder):
    return [row.asDict() for row in spark.read.parquet(f"{folder}/documents.parquet").collect()]


def crc(doc_id):
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode())


def same(found, columns, want):
    assert sorted((tuple(row[c] for c in columns) for row in found), key=str) == sorted(want, key=str)


def test_languages(spark, folder, docs):
    found = jobs.document_languages(spark, folder).collect()
    letters = lambda text: any(map(str.isalpha, text or ""))
    same([{**row.asDict(), "und": row.lang_pred == "und"} for row in found], ("doc_id", "held_out", "und"),
         [(d["doc_id"], crc(d["doc_id"]) % 4 == 2, not letters(d["text"])) for d in docs])
    truth = defaultdict(set)
    for d in docs:
        truth[d["doc_id"]].add(d["lang"])
    unseen = [row for row in found if row.held_out and row.lang_pred != "und" and truth[row.doc_id] - {None}]
    assert np.mean([row.lang_pred in truth[row.doc_id] for row in unseen]) > 0.9
    assert all(0 <= row.score <= 1 for row in found)


def test_mixed_documents(spark, folder, docs):
    found, sizes, taken, target = jobs.mixed_documents(spark, folder).collect(), Counter(), Counter(), {}
    for d in docs:
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    same(found, ("doc_id", "size", "source_size"),
         [(d["doc_id"], len(WORD.findall(d["text"] or "")), sizes[d["source"]]) for d in docs])
    for row in found:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert row.taken <= 3 * row.size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target) and sum(target.values()) == pytest.approx(sum(sizes.values()))


def test_fingerprints(spark, folder, docs):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=np.uint64)
        return sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))

    prints = {text: fingerprint(text) for text in {d["text"] for d in docs}}
    different, above = sorted(set(prints.values())), {}
    root = lambda x: x if above.get(x, x) == x else root(above[x])
    for i, a in enumerate(different):
        for b in different[:i]:
            if (a ^ b).bit_count() <= 2:
                above[root(a)] = root(b)
    smallest = {}
    for d in docs:
        group = root(prints[d["text"]])
        smallest[group] = min(smallest.get(group, d["doc_id"]), d["doc_id"])
    same(jobs.simhash_duplicates(spark, folder).collect(), ("doc_id", "fingerprint", "component_id"),
         [(d["doc_id"], f"{prints[d['text']]:016x}", smallest[root(prints[d["text"]])]) for d in docs])


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


SECRETS = {
    "assign": (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
               r"""|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
digits = lambda m: re.sub("[^0-9]", "", m[0])
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)}


@pytest.mark.parametrize("job,kinds", [(jobs.document_secrets, SECRETS), (jobs.document_personal_data, PERSONAL)])
def test_spans(spark, folder, docs, job, kinds):
    want = []
    for d in docs:
        spans = [(m.start(), order, m.end(), kind) for order, (kind, (pattern, holds)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, d["text"] or "") if holds(m)]
        text = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        counts = Counter(span[3] for span in spans)
        want.append((d["doc_id"], *[counts[kind] for kind in kinds], hashlib.sha256(text.encode()).hexdigest()))
    found = job(spark, folder).collect()
    same(found, ("doc_id", *[f"n_{kind}" for kind in kinds], "base_sha256"), want)
    for row in found:
        base = [span for span in (row.spans or "").split(",") if span.split(":")[0] in kinds]
        assert hashlib.sha256(",".join(base).encode()).hexdigest() == row.base_sha256


def test_shards(spark, folder, docs):
    found, places = jobs.document_shards(spark, folder).collect(), defaultdict(list)
    same(found, ("doc_id", "size", "text_crc32", "law", "grown_shard"), [
        (d["doc_id"], len((d["text"] or "").encode()) + 1, zlib.crc32((d["text"] or "").encode()), "rows", None) for d in docs])
    for row in found:
        places[row.shard].append(row.slot)
    assert set(places) == set(range(16)) and all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(map(len, places.values())) - min(map(len, places.values())) <= 1


def test_vector_groups(spark, folder):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    vector = next(f for f in rows[0].asDict() if isinstance(rows[0][f], list))
    usable = lambda row: row.label is not None and row[vector] and None not in row[vector] and np.isfinite(row[vector]).all() and any(row[vector])
    unit = {i: np.array(row[vector], dtype=float) / np.linalg.norm(row[vector]) for i, row in enumerate(rows) if usable(row)}
    links, above = Counter(), list(range(len(rows)))
    root = lambda x: x if above[x] == x else root(above[x])
    for i in unit:
        for j in unit:
            if i < j and rows[i].label == rows[j].label and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.98:
                links[i] += 1
                links[j] += 1
                above[root(i)] = root(j)
    if len({row.vec_id for row in rows}) < len(rows):
        pytest.skip("repeated ids")
    smallest = {}
    for i, row in enumerate(rows):
        smallest[root(i)] = min(smallest.get(root(i), row.vec_id), row.vec_id)
    same(jobs.vector_duplicates(spark, folder).collect(), ("vec_id", "n_links", "component_id", "kept"), [
        (row.vec_id, links[i], smallest[root(i)], row.vec_id == smallest[root(i)]) for i, row in enumerate(rows)])


def test_repeated_passages(spark, folder, docs):
    words = [WORD.findall(d["text"] or "") for d in docs]
    windows = [[tuple(w[i:i + 50]) for i in range(len(w) - 49)] for w in words]
    first = {}
    for d, found in zip(docs, windows):
        for window in found:
            first[window] = min(first.get(window, d["doc_id"]), d["doc_id"])
    want = []
    for d, w, found in zip(docs, words, windows):
        gone = {i + k for i, window in enumerate(found) if first[window] < d["doc_id"] for k in range(50)}
        kept = " ".join(word for i, word in enumerate(w) if i not in gone)
        want.append((d["doc_id"], len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    same(jobs.repeated_passages(spark, folder).collect(), ("doc_id", "n_words", "n_removed", "kept_sha256"), want)


def test_quality(spark, folder, docs):
    found = jobs.document_quality(spark, folder).collect()
    same(found, ("doc_id", "held_out"), [(d["doc_id"], crc(d["doc_id"]) % 3 == 1) for d in docs])
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in found)
