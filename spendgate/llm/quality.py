"""Quality scores of texts, learned from labels: a Gaussian kernel over text statistics, approximated."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage
from spendgate.llm.tokens import window_hashes, word_hashes

FEATURES = 512
FOLDS = 4
RIDGE = 1e-3
BINS = 2000
ROWS_AT_ONCE = 2048

_KIND = np.zeros(256, dtype=np.int64)
"""Kind of each byte: 0 control, 1 blank, 2 line end, 3 lower-case, 4 upper-case, 5 digit, 6 part of a longer character,
7 mark that ends or parts sentences, 8 other mark."""
_KIND[[9, 32]], _KIND[[10, 13]], _KIND[33:127], _KIND[128:] = 1, 2, 8, 6
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[[ord(c) for c in "'(),-.:;?"]] = 3, 4, 5, 7

STATISTICS = ("bytes", "words", "word length", "word length spread", "lower case", "upper case", "digits", "long characters",
              "sentence marks", "other marks", "line ends", "control characters", "words after themselves",
              "different words", "different word pairs", "commonest word", "words that end in a mark",
              "words without letters", "line length spread")


def text_statistics(text: str | None) -> np.ndarray:
    """The ``STATISTICS`` of a whole text: sizes as logarithms, the rest as shares or means; all 0 for an empty text."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(raw):
        return np.zeros(len(STATISTICS))
    kind = _KIND[raw]
    shares = np.bincount(kind, minlength=9) / len(raw)
    word = np.concatenate([[False], (kind != 1) & (kind != 2), [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    count = max(len(starts), 1)
    sizes = ends - starts if len(starts) else np.zeros(1)
    hashes = word_hashes(raw.tobytes())
    _, times = np.unique(hashes, return_counts=True)
    pairs = window_hashes(hashes, 2)
    letters = np.concatenate([[0], np.cumsum((kind == 3) | (kind == 4) | (kind == 6))])
    lines = np.diff(np.concatenate([[-1], np.flatnonzero(raw == 10), [len(raw)]]))
    return np.array([
        np.log1p(len(raw)), np.log1p(len(starts)), np.log1p(sizes.mean()), np.log1p(sizes.std()),
        shares[3], shares[4], shares[5], shares[6], shares[7], shares[8], shares[2], shares[0],
        (hashes[1:] == hashes[:-1]).sum() / count, len(times) / count, len(np.unique(pairs)) / count,
        times.max(initial=0) / count, (kind[ends - 1] == 8).sum() / count,
        (letters[ends] == letters[starts]).sum() / count, lines.std() / lines.mean()])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()) if len(column) else np.empty((0, len(STATISTICS)))


@dataclass(frozen=True)
class FourierFeatures:
    """Random cosines whose products are, on average, a Gaussian kernel of the scaled statistics."""

    mean: np.ndarray
    spread: np.ndarray
    width: float
    seed: int = 5

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        waves = rng.normal(0, 1 / self.width, (len(self.mean), FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, FEATURES)
        # Far outliers look alike beyond eight spreads, which keeps them near the data that was learned from.
        scaled = np.clip((statistics - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.ones(len(scaled)), np.sqrt(2 / FEATURES) * np.cos(scaled @ waves + shifts)])


def normal_equations(rows: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Per fold, the sums that ridge regression needs: features times (features, target).

    ``rows`` has ``statistics``, ``target`` and ``fold``.  Every partition adds up its own rows, and the sums are added
    line by line, so what reaches the driver has a fixed size.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at:at + ROWS_AT_ONCE]
                x, fold = features(_matrix(some["statistics"])), some["fold"].to_numpy()
                both = np.column_stack([x, some["target"].to_numpy()])
                for k in range(FOLDS):
                    sums[k] += x[fold == k].T @ both[fold == k]
        if sums.any():
            lines = sums.reshape(-1, FEATURES + 2)
            yield pd.DataFrame({"line": np.arange(len(lines)), "sums": list(lines)})

    def added(lines: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"line": lines["line"].iloc[:1], "sums": [np.sum(lines["sums"].to_list(), axis=0)]})

    lines = rows.mapInPandas(partial, "line long, sums array<double>").groupBy("line").applyInPandas(
        added, "line long, sums array<double>")
    total = np.zeros((FOLDS * (FEATURES + 1), FEATURES + 2))
    for row in lines.collect():
        total[row["line"]] = row["sums"]
    return total.reshape(FOLDS, FEATURES + 1, FEATURES + 2)


def ridge(sums: np.ndarray) -> np.ndarray:
    """Weights of the features; the constant one is not held back."""
    rows = sums[0, 0]
    penalty = np.full(len(sums), RIDGE * max(rows, 1))
    penalty[0] = 1e-9
    return np.linalg.solve(sums[:, :-1] + np.diag(penalty), sums[:, -1])


def isotonic(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing values nearest to ``means``: neighbours in the wrong order are pooled."""
    pools: list[list[float]] = []
    for mean, weight in zip(means, weights):
        pools.append([mean, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, weight, size = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1], last[2] = last[1] + weight, last[2] + size
    return np.repeat([pool[0] for pool in pools], [pool[2] for pool in pools])


@dataclass(frozen=True)
class QualityModel:
    """Scores of text statistics: the chance that a text is labelled good."""

    features: FourierFeatures | None
    weights: np.ndarray
    raw: np.ndarray
    chances: np.ndarray

    def score(self, statistics: np.ndarray) -> np.ndarray:
        if self.features is None:
            return np.full(len(statistics), self.chances[0])
        return np.interp(self.features(statistics) @ self.weights, self.raw, self.chances)


def fit_quality(rows: DataFrame, width: float = 4.0) -> QualityModel:
    """Learn from all rows with ``statistics`` and a ``target`` from 0 (bad) to 1 (good).

    Each fold's rows are scored by weights learned from the other folds, and isotonic regression turns raw
    scores into chances, over all rows in bins of equal width.  Without rows, or with rows of one kind only, every
    text gets the same score: 0.5, or that kind's.
    """
    places = range(len(STATISTICS))
    moments = rows.agg(F.count("*"), F.avg("target"), F.min("target"), F.max("target"), *[
        f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in places]).first()
    if not moments[0] or moments[2] == moments[3]:
        return QualityModel(None, np.empty(0), np.empty(0), np.array([moments[1] if moments[0] else 0.5]))
    mean, spread = np.array(moments[4:], dtype=float).reshape(2, -1)
    features = FourierFeatures(mean, np.where(spread > 1e-9, spread, 1.0), width)
    sums = normal_equations(rows, features)
    others = [ridge(sums.sum(axis=0) - sums[fold]) for fold in range(FOLDS)]

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at:at + ROWS_AT_ONCE]
                raw = np.einsum("ij,ij->i", features(_matrix(some["statistics"])), np.stack([others[k] for k in some["fold"]]))
                # Raw scores lie around 0 and 1; the outer bins take the few beyond -1 and 2.
                place = np.clip((raw + 1) / 3 * BINS, 0, BINS - 1).astype(np.int64)
                yield pd.DataFrame({"bin": place, "target": some["target"].to_numpy()})

    bins = sorted(rows.mapInPandas(binned, "bin long, target double").groupBy("bin").agg(
        F.avg("target"), F.count("*")).collect())
    place, means, weights = np.array(bins, dtype=float).T
    return QualityModel(features, ridge(sums.sum(axis=0)), (place + 0.5) / BINS * 3 - 1, isotonic(means, weights))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id``, ``learned_from`` and ``score`` (0 to 1, higher is better) of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); only those of documents where ``learn`` holds are used.  A score
    depends on nothing but the text.

    Null and empty texts are scored like any other, by statistics that are all 0.  Documents with equal ids share
    their label, and several labels of one id are averaged.  Null labels and null ids are not learned from.  Very long
    texts are read whole.  An empty table gives an empty result; other columns are not read.
    """
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "learned_from"]].assign(statistics=[text_statistics(text) for text in batch["text"]])

    named = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, learned_from boolean"
    measured = cut_lineage(docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learned_from"), "text")
                           .mapInPandas(measure, f"{named}, statistics array<double>"))
    targets = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("target"))
    rows = cut_lineage(measured.where("learned_from").join(targets, "doc_id").select(
        "statistics", "target", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold")))
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(rows))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                some = batch.iloc[at:at + ROWS_AT_ONCE]
                yield some[["doc_id", "learned_from"]].assign(score=model.value.score(_matrix(some["statistics"])))

    return measured.mapInPandas(score, f"{named}, score double")
