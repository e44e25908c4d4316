"""Benchmark passages in documents, found by edit distance."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.tokens import window_hashes, word_hashes

WALKS, SAMPLES, SAMPLED_STEPS = 4, 12, 3
WORDS_PER_BLOCK = 2_000_000
WINDOWS_AT_ONCE = 4096
PADDING = np.uint64(0)


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes((text or "").encode("utf-8", "surrogatepass").lower())


def prefix_distances(a: np.ndarray, b: np.ndarray) -> list[int]:
    """Insertions, deletions and replacements of words that turn ``a`` into the first 0, 1, ... words of ``b``.

    Each bit of the integers below stands for one row of the usual table.
    """
    where: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    rows, last, distance = (1 << len(a)) - 1, 1 << len(a) >> 1, len(a)
    up, down, distances = rows, 0, [distance]
    for word in b.tolist():
        same = where.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | (rows & ~(diagonal | up)), up & diagonal
        distance += bool(right & last) - bool(left & last)
        distances.append(distance)
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(diagonal | right)) & rows, right & diagonal & rows
    return distances if len(a) else list(range(len(b) + 1))


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Insertions, deletions and replacements of words that turn ``a`` into ``b``."""
    return prefix_distances(a, b)[-1]


@lru_cache(maxsize=256)
def _moves(steps: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2, (WALKS, steps, 256), dtype=np.int8)


def random_walks(words: np.ndarray, starts: np.ndarray, length: int, seed: int = 7) -> np.ndarray:
    """CGK embeddings of the windows of ``length`` words at ``starts``: (walk, step, window).

    A walk writes down the word it stands on and moves on or stays by a random
    bit that depends on the step and the word.  After an edit, the walks over
    two windows soon stand on the same words again, so few edits change few of
    the 3 * length steps.  Past the window's end they write padding.
    """
    steps = 3 * length
    moves = _moves(steps, seed)
    padded = np.concatenate([words, [PADDING]])
    ends = np.minimum(starts + length, len(words))
    written = np.empty((WALKS, steps, len(starts)), dtype=np.uint64)
    for walk in range(WALKS):
        at = starts.copy()
        for step in range(steps):
            on = np.where(at < ends, padded[np.minimum(at, len(words))], PADDING)
            written[walk, step] = on
            at = at + moves[walk, step, (on & np.uint64(255)).astype(np.int64)]
    return written


def sampled(embedded: np.ndarray, seed: int = 11) -> np.ndarray:
    """The bucket keys of embeddings: a few random steps of each walk, repeated: (repeat, window)."""
    walks, steps, windows = embedded.shape
    picked = np.random.default_rng(seed).integers(0, steps, (walks, SAMPLES, SAMPLED_STEPS))
    keys = np.zeros((walks, SAMPLES, windows), dtype=np.uint64)
    for walk in range(walks):
        for i in range(SAMPLED_STEPS):
            keys[walk] = keys[walk] * np.uint64(0x9E3779B97F4A7C15) + embedded[walk, picked[walk, :, i]]
    return keys.reshape(walks * SAMPLES, windows)


class _ItemsOfLength:
    """All items of one length: windows of a text meet them together, however many they are."""

    def __init__(self, items: list[tuple[int, np.ndarray]], edits: int):
        self.ids, self.words, self.edits = [i for i, _ in items], np.stack([words for _, words in items]), edits
        self.length = length = self.words.shape[1]
        # Within that many edits, a run of this many words stays whole (pigeonhole).
        self.whole = -(-(length - edits) // (edits + 1))
        runs = np.concatenate([window_hashes(words, self.whole) for words in self.words])
        offsets = np.tile(np.arange(length - self.whole + 1), len(items))
        # Items made from one template share their runs; each run and place counts once.
        _, first = np.unique(np.stack([runs, offsets.astype(np.uint64)]), axis=1, return_index=True)
        order = first[np.argsort(runs[first], kind="stable")]
        self.runs, self.offsets = runs[order], offsets[order]
        keys = np.concatenate([sampled(random_walks(self.words.ravel(), starts, length)) for starts in np.split(
            np.arange(len(items)) * length, range(WINDOWS_AT_ONCE, len(items), WINDOWS_AT_ONCE))], axis=1)
        self.keys = [(row[order], order) for row in keys for order in [np.argsort(row, kind="stable")]]

    def windows(self, count: int, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The starts of windows that share a whole run of words, at about its place, with an item.

        ``hashes`` are those of the runs at ``places`` of a text of ``count`` words.
        """
        first, last = np.searchsorted(self.runs, hashes), np.searchsorted(self.runs, hashes, "right")
        hits = np.flatnonzero(last > first)
        if not len(hits):
            return hits
        wanted = np.zeros(count + 1, dtype=np.int64)
        for some in np.array_split(hits, 1 + len(hits) // WINDOWS_AT_ONCE):
            counts = (last - first)[some]
            entry = np.arange(counts.sum()) + np.repeat(first[some] - np.cumsum(counts) + counts, counts)
            middle = np.repeat(places[some], counts) - self.offsets[entry]
            np.add.at(wanted, np.clip(middle - self.edits, 0, count - 1), 1)
            np.add.at(wanted, np.clip(middle + self.edits, 0, count - 1) + 1, -1)
        return np.flatnonzero(np.cumsum(wanted)[:-1] > 0)

    def similar(self, words: np.ndarray) -> np.ndarray:
        """Which items have enough of their words in ``words`` to lie within the allowed edits."""
        return np.isin(self.words, words).sum(axis=1) >= self.length - self.edits

    def passages(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(item number, edits, start, end) of the windows at ``starts`` that lie within the allowed edits of an item."""
        possible = self.similar(np.unique(words))
        if not possible.any():
            return
        # Equal windows of a repetitive text are judged once; those near the end of the text each for itself.
        reach = self.length + self.edits
        same = window_hashes(words, reach)
        contents = np.concatenate([same, np.arange(len(words) - len(same), dtype=np.uint64)])[starts]
        _, first, group = np.unique(contents, return_index=True, return_inverse=True)
        places = np.split(starts[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group))[:-1])
        for begin in range(0, len(first), WINDOWS_AT_ONCE):
            some = starts[first[begin:begin + WINDOWS_AT_ONCE]]
            for window, items in self._met(sampled(random_walks(words, some, self.length)), possible):
                content = words[some[window]:some[window] + reach]
                enough = np.isin(self.words[items], content).sum(axis=1) >= self.length - self.edits
                for item in items[enough].tolist():
                    # Added and dropped words move the end; of equally good ends the one nearest to the item's length counts.
                    distances = prefix_distances(self.words[item], content)
                    edits, _, size = min((d, abs(size - self.length), size) for size, d in enumerate(distances))
                    if edits <= self.edits:
                        yield from ((item, edits, at, at + size) for at in places[begin + window].tolist())

    def _met(self, keys: np.ndarray, possible: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Windows with the possible items that share a bucket with them."""
        met: dict[int, list[np.ndarray]] = {}
        for row, (known, items) in zip(keys, self.keys):
            first, last = np.searchsorted(known, row), np.searchsorted(known, row, "right")
            for window in np.flatnonzero(last > first).tolist():
                found = items[first[window]:last[window]]
                met.setdefault(window, []).append(found[possible[found]])
        for window, found in met.items():
            yield window, np.unique(np.concatenate(found))


class BenchmarkIndex:
    """A bounded block of benchmark items, ready to be looked up in texts."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, text in items:
            words = _hashes(text)
            if len(words):
                by_length.setdefault(len(words), []).append((item_id, words))
        groups: dict[int, list[_ItemsOfLength]] = {}
        for length, some in by_length.items():
            group = _ItemsOfLength(some, int(length * (1 - similarity) + 1e-9))
            groups.setdefault(group.whole, []).append(group)
        self.groups = {whole: (np.unique(np.concatenate([group.runs for group in some])), some) for whole, some in groups.items()}

    def _candidates(self, words: np.ndarray) -> Iterator[tuple[_ItemsOfLength, np.ndarray]]:
        for whole, (runs, groups) in self.groups.items():
            hashes = window_hashes(words, whole)
            places = np.flatnonzero(runs[np.minimum(np.searchsorted(runs, hashes), len(runs) - 1)] == hashes)
            if len(places):
                for group in groups:
                    starts = group.windows(len(words), hashes[places], places)
                    if len(starts):
                        yield group, starts

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(item_id, first word, word after the last, edits) of each passage; of overlapping ones of an item the best."""
        words, passages = _hashes(text), []
        for group, starts in self._candidates(words):
            taken: dict[int, list[tuple[int, int]]] = {}
            for item, edits, at, end in sorted(group.passages(words, starts)):
                others = taken.setdefault(item, [])
                place = bisect(others, (at, end))
                if (place == 0 or others[place - 1][1] <= at) and (place == len(others) or end <= others[place][0]):
                    others.insert(place, (at, end))
                    passages.append((group.ids[item], at, end, edits))
        return passages


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Where documents repeat benchmark items, up to a share of edited words.

    Returns one row per passage: ``doc_id``, ``item_id``, ``start`` and ``end``
    (word numbers) and ``edits``.  The word edit distance of a passage is at most
    ``1 - similarity`` of the item's length, and added or dropped words make it
    longer or shorter than the item; letter case is ignored.

    CGK random walks turn windows and items into strings in which few edits
    change few places; equal keys from repeated random samples of those places
    make an item-sized window a candidate, and the exact edit distance decides.  Windows
    that share no whole run of words with an item, or texts that lack too many of its
    words, cannot be close enough and are not embedded.  All items of one length are
    looked up together, and equal windows of a text once, so neither many items made
    from one template nor a long repetitive text costs much.  The benchmark is indexed in blocks of bounded size, and
    each block is held against all documents, which are not shuffled.

    Items and texts that are null or empty match nothing; repeated rows on
    either side are found each for itself; empty tables give an empty result; other columns
    are not read.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (6 * WORDS_PER_BLOCK)
    docs, found = docs.select("doc_id", "text"), None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex([(row["item_id"], row["text"]) for row in part], similarity))

        def passages(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(doc_id, *passage) for doc_id, text in zip(batch["doc_id"], batch["text"])
                        for passage in index.value.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start", "end", "edits"])

        kept = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
        of = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}"
        rows = docs.mapInPandas(passages, f"{kept}, {of}, start long, end long, edits long")
        found = rows if found is None else found.unionByName(rows)
    return found
