"""Quality scores: accuracy on texts that were not learned from, and the parts against plain numpy; made-up texts."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from spendgate.llm import quality
from spendgate.llm.quality import FourierFeatures, isotonic, normal_equations, ridge, score_quality

WORDS = "the river ran past an old mill where people met to talk about grain and weather in slow summers".split()


def texts(count, seed=1):
    """Rows of (id, text, quality): plain sentences, and bad ones that shout, stammer or are full of marks."""
    rng = random.Random(seed)
    spoil = [lambda w: w.upper() + "!!", lambda w: f"{w} {w}", lambda w: w + rng.choice(["***", "$$$"]), lambda w: w + " |"]
    for i in range(count):
        words = rng.choices(WORDS, k=rng.randint(5, 80))
        good = rng.random() < 0.7
        yield i, " ".join(words if good else map(rng.choice(spoil), words)) + ".", int(good)


def test_accuracy_on_unseen_texts(spark, documents):
    rows = list(texts(900))
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    scored = score_quality(documents([row[:2] for row in rows]), labels, F.col("doc_id") % 3 != 0).collect()
    truth = {i: q for i, _, q in rows}
    unseen = [row for row in scored if not row["learned_from"]]
    assert len(scored) == 900 and len(unseen) == 300 and all(0 <= row["score"] <= 1 for row in scored)
    assert np.mean([(row["score"] >= 0.5) == truth[row["doc_id"]] for row in unseen]) > 0.95


def test_summed_equations_equal_a_direct_fit(spark):
    rng = np.random.default_rng(2)
    statistics, target = rng.normal(size=(500, len(quality.STATISTICS))), rng.integers(0, 2, 500)
    features = FourierFeatures(np.zeros(len(quality.STATISTICS)), np.ones(len(quality.STATISTICS)), 4.0)
    rows = spark.createDataFrame([(x.tolist(), float(y), i % quality.FOLDS) for i, (x, y) in enumerate(zip(statistics, target))],
                                 "statistics array<double>, target double, fold long").repartition(7)
    x = features(statistics)
    held = np.sqrt(np.diag([1e-9, *[quality.RIDGE * 500] * quality.FEATURES]))
    direct = np.linalg.lstsq(np.vstack([x, held]), np.concatenate([target, np.zeros(len(held))]), rcond=None)[0]
    np.testing.assert_allclose(ridge(normal_equations(rows, features).sum(axis=0)), direct, atol=1e-6)


def test_cosines_approximate_the_gaussian_kernel():
    size = len(quality.STATISTICS)
    points = np.random.default_rng(3).normal(size=(40, size))
    x = FourierFeatures(np.zeros(size), np.ones(size), 4.0)(points)[:, 1:]
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.abs(x @ x.T - np.exp(-distances / 32)).max() < 0.2


def test_isotonic_is_the_nearest_order():
    values = np.arange(4) / 3
    for means in itertools.product([0.0, 1 / 3, 2 / 3, 1.0], repeat=4):
        weights = np.array([1.0, 2.0, 1.0, 3.0])
        fitted = isotonic(np.array(means), weights)
        assert (np.diff(fitted) >= -1e-12).all()
        loss = lambda f: (weights * (np.array(means) - f) ** 2).sum()
        assert loss(fitted) <= min(loss(np.array(f)) for f in itertools.combinations_with_replacement(values, 4)) + 1e-9


def test_odd_tables(spark, odd_documents):
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int, text string")
    everything = F.lit(True)
    for rows in ([], [(4, 1, "x")], [(1, 0, None), (4, 1, "x"), (4, 0, "x"), (6, 1, "x"), (None, 1, "x"), (7, None, "x")]):
        scores = [row["score"] for row in score_quality(odd_documents, labels(rows), everything).collect()]
        assert len(scores) == odd_documents.count() and all(0 <= score <= 1 for score in scores)
    assert score_quality(odd_documents.limit(0), labels([]), everything).collect() == []
