"""Language, SimHash, benchmark and passage operators against brute force on small built rows."""

import random
import re
import time
import tracemalloc

import numpy as np
import pytest
import xxhash

from spendgate.llm.decontamination import BenchmarkIndex, edit_distance, find_benchmark_passages
from spendgate.llm.language import UNDETERMINED, fit_languages, identify_language
from spendgate.llm.simhash import simhash_groups
from spendgate.llm.substrings import remove_repeated_windows
from spendgate.llm.tokens import word_hashes

WORDS = [f"w{i}" for i in range(400)]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


# --- language -----------------------------------------------------------------

# Made-up sentences from everyday words of two languages.
ENGLISH = "the house and the garden with some water when they were there this morning of another day".split()
GERMAN = "das haus und der garten mit etwas wasser wenn sie heute morgen nicht da sind von einem anderen tag".split()


def test_language_of_unseen_texts(documents):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(words, k=30)), lang, None)
            for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    model = fit_languages(documents(rows[:20]))
    found = identify_language(documents(rows[20:]), model).collect()
    assert all(row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in found)


def test_signs_that_are_no_letters_have_no_language(documents):
    model = fit_languages(documents([(1, "the garden", "en", None)]))
    rows = enumerate(["½ ² Ⅷ ①", "x²", "Ⅷ b"])
    found = {row.doc_id: row.lang_pred for row in identify_language(documents(rows), model).collect()}
    assert found == {0: UNDETERMINED, 1: "en", 2: "en"}


def test_language_of_odd_documents(odd_documents, documents):
    model = fit_languages(documents([(1, "the garden", "en", None), (2, "der garten", "de", None)]))
    found = identify_language(odd_documents, model)
    assert set(odd_documents.columns) - {"score"} < set(found.columns)
    rows = found.collect()
    assert len(rows) == 10
    assert all((row.lang_pred == UNDETERMINED) == (not re.search("[a-zä]", row.text or "")) for row in rows)
    assert identify_language(odd_documents.limit(0), model).count() == 0
    unlearned = fit_languages(odd_documents.limit(0))
    assert {row.lang_pred for row in identify_language(odd_documents, unlearned).collect()} == {UNDETERMINED}


# --- SimHash ------------------------------------------------------------------

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, linked):
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_simhash_groups_equal_comparing_all_pairs(documents):
    rng = random.Random(2)
    rows = []
    for _ in range(6):
        words = prose(rng, 150).split()
        for _ in range(5):
            rows.append((len(rows) * 3, " ".join(words)))
            words = list(words)
            words[rng.randrange(len(words))] = "Edited"
    rows += [(900, None), (901, " "), (902, "two words"), (903, "TWO words")]
    prints = {i: plain_fingerprint(text) for i, text in rows}
    groups = plain_groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert len(set(groups.values())) < len(groups) - 6
    found = {row.doc_id: (row.fingerprint % (1 << 64), row.component_id)
             for row in simhash_groups(documents(rows)).collect()}
    assert found == {i: (prints[i], groups[i]) for i in prints}


def test_simhash_of_odd_documents(odd_documents):
    found = simhash_groups(odd_documents).collect()
    assert len(found) == 10
    assert {row.component_id for row in found if row.fingerprint == 0} == {1}
    assert simhash_groups(odd_documents.limit(0)).count() == 0


# --- benchmark passages ---------------------------------------------------------

def test_edit_distance_equals_the_usual_table():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (rng.integers(1, 5, rng.integers(0, 80)).astype("u8") for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert edit_distance(a, b) == row[-1]


@pytest.mark.parametrize("edits, caught", [(0, True), (3, True), (6, True), (20, False)])
def test_edited_benchmark_items_are_found(spark, documents, edits, caught):
    rng = random.Random(edits)
    items = [(i, prose(rng, 30)) for i in range(20)]
    rows = []
    for i, text in items:
        words = text.split()
        for at in rng.sample(range(30), edits):
            words[at] = f"new{at}"
        rows.append((i, f"{prose(rng, 40)} {' '.join(words).upper()} {prose(rng, 40)}"))
    rows.append((99, prose(rng, 500)))
    found = find_benchmark_passages(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    pairs = {(row.doc_id, row.item_id): (row.start, row.end, row.edits) for row in found.collect()}
    assert pairs == ({(i, i): (40, 70, edits) for i, _ in items} if caught else {})


@pytest.mark.parametrize("change", ["dropped", "added"])
def test_benchmark_items_with_dropped_or_added_words_are_found(spark, documents, change):
    rng = random.Random(3)
    items = [(i, " ".join(f"w{rng.randrange(5000)}" for _ in range(50))) for i in range(20)]
    rows = []
    for i, text in items:
        words = text.split()
        for at in sorted(rng.sample(range(5, 45), 7), reverse=True):
            words[at:at + (change == "dropped")] = [] if change == "dropped" else ["new"]
        rows.append((i, " ".join(["before"] * 40 + words + ["after"] * 40)))
    found = find_benchmark_passages(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    size = 43 if change == "dropped" else 57
    assert {tuple(row) for row in found.collect()} == {(i, i, 40, 40 + size, 7) for i, _ in items}


def test_benchmark_passages_equal_a_search_of_all_windows():
    """Texts near items made from one template; every window of every length is held against every item."""
    rng = random.Random(12)
    template = "which of these towns lies on the river that runs past the old".split()
    items = [(i, " ".join(template + [f"x{rng.randrange(9)}" for _ in range(3)])) for i in range(40)] + [(99, "a b a b a b a b a b")]
    index, caught, missed = BenchmarkIndex(items, 0.8), 0, 0
    for _ in range(60):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(words))
            words[at:at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
        text = ["so"] * rng.randrange(4) + words + ["end"] * rng.randrange(4)
        hashes = word_hashes(" ".join(text).encode())
        close = {item for item, wanted in items if any(
            edit_distance(word_hashes(wanted.encode()), hashes[i:j]) <= len(wanted.split()) // 5
            for i in range(len(text)) for j in range(i, len(text) + 1))}
        found = {passage[0] for passage in index.find(" ".join(text))}
        assert found <= close
        caught, missed = caught + len(found), missed + len(close - found)
    assert caught > 100 and missed <= 0.01 * caught


def test_templates_and_long_repetitive_texts_stay_cheap():
    rng = random.Random(13)
    items = [(i, f"which of these is the capital of {rng.random()} {rng.random()} {rng.random()} now") for i in range(3000)]
    index, start = BenchmarkIndex(items, 0.8), time.monotonic()
    for _ in range(20):
        assert index.find("which of these is the capital of france my friend") == []
    assert time.monotonic() - start < 1
    index, start = BenchmarkIndex([(1, "a b " * 25)], 0.8), time.monotonic()
    tracemalloc.start()
    assert len(index.find("a b a b c d " * 100_000)) == 0
    assert len(index.find("a b " * 100_000)) == 4000
    assert tracemalloc.get_traced_memory()[1] < 300e6 and time.monotonic() - start < 30
    tracemalloc.stop()


def test_benchmark_passages_of_odd_tables(spark, odd_documents):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "one"), (3, "one"), (None, "no id here")],
                                "item_id long, text string")
    found = [(row.doc_id, row.item_id) for row in find_benchmark_passages(odd_documents, odd).collect()]
    assert sorted(found, key=str) == sorted([(4, 3)] * 4 + [(None, None)], key=str)
    assert find_benchmark_passages(odd_documents, odd.limit(0)).count() == 0
    assert find_benchmark_passages(odd_documents.limit(0), odd).count() == 0


# --- repeated passages ------------------------------------------------------------

def plain_removal(rows, width):
    seen, kept = set(), {}
    for i, text in sorted(rows):
        words = (text or "").split()
        windows = [tuple(words[at:at + width]) for at in range(len(words) - width + 1)]
        covered = {at + k for at, window in enumerate(windows) if window in seen for k in range(width)}
        seen.update(windows)
        kept[i] = (len(words), len(covered), " ".join(w for at, w in enumerate(words) if at not in covered))
    return kept


@pytest.mark.parametrize("width", [2, 10, 50])
def test_removed_windows_equal_brute_force(documents, width):
    rng = random.Random(width)
    shared = [prose(rng, n) for n in (width - 1, width, width + 1, 3 * width)]
    rows = [(i, " ".join(rng.choice([prose(rng, rng.randrange(40)), *shared]) for _ in range(6))) for i in range(40)]
    rows += [(100, rows[0][1]), (101, "a " * 120), (102, "a " * 120)]
    found = {row.doc_id: (row.n_words, sum(x.end - x.start for x in row.removed), row.text)
             for row in remove_repeated_windows(documents(rows), width).collect()}
    assert found == plain_removal(rows, width)


def test_removed_windows_of_odd_documents(odd_documents):
    found = remove_repeated_windows(odd_documents).collect()
    assert len(found) == 10 and all(row.removed == [] for row in found)
    assert remove_repeated_windows(odd_documents.limit(0)).count() == 0
