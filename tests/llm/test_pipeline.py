"""The corpus pipeline keeps clean documents and acts on every kind of fault."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "the house and garden with some water when they were there this morning of another day".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


@pytest.fixture
def folder(spark, tmp_path, documents):
    rng = random.Random(5)
    items = [(i, prose(rng, 30)) for i in range(3)]
    clean = [(i, prose(rng, 120), "en", f"s{i % 2}") for i in range(40)]
    copies = [(100 + i, clean[0][1], "en", "s0") for i in range(5)]
    leaks = [(200 + i, f"{prose(rng, 50)} {text} {prose(rng, 50)}", "en", "s1") for i, text in items]
    wordless = [(300, "12345 ???", "en", "s1"), (301, None, None, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(clean + copies + leaks + wordless).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages, columns, left = dict(corpus_pipeline.STAGES), docs.columns, {}
    for name in ("language", "near_duplicates", "decontamination"):
        docs = stages[name](spark, docs, folder)
        assert docs.columns == columns
        left[name] = sorted(row.doc_id for row in docs.select("doc_id").collect())
    clean, leaks = list(range(40)), [200, 201, 202]
    assert left == {"language": clean + list(range(100, 105)) + leaks, "near_duplicates": clean + leaks,
                    "decontamination": clean}


def test_run_gives_every_document_a_place(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = found.select("doc_id", "shard", "slot").collect()
    assert len({(row.shard, row.slot) for row in rows}) == len(rows) >= 20
    assert {row.doc_id for row in rows} <= set(range(40))


def test_stages_take_odd_documents(spark, folder, odd_documents):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_documents, odd_documents.limit(0)):
            found = stage(spark, docs, folder)
            assert set(odd_documents.columns) <= set(found.columns), name
            assert found.count() <= 10
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, odd_documents, folder)
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == [1, 4, 5, 6, 7]


def test_documents_with_shared_or_missing_ids_are_judged_by_their_text(spark, folder, documents):
    rng, stages = random.Random(8), dict(corpus_pipeline.STAGES)
    one, two, three = (prose(rng, 120) for _ in range(3))
    leak = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    docs = documents([(1, one), (1, two), (None, three), (None, three), (None, one), (None, leak), (1, leak + " x")])
    texts = lambda found: sorted((row.text, row.doc_id) for row in found.collect())
    found = stages["near_duplicates"](spark, docs.where(~F.col("text").startswith(leak)), folder)
    assert texts(found) == sorted([(one, 1), (two, 1), (three, None)])
    found = stages["decontamination"](spark, docs, folder)
    assert sorted(row.text for row in found.collect()) == sorted([one, one, two, three, three])


def test_documents_without_any_language_label_stay(spark, folder, documents):
    docs = documents([(1, "the house and garden"), (2, "été"), (3, "12345 ???"), (4, None)])
    found = dict(corpus_pipeline.STAGES)["language"](spark, docs, folder)
    assert sorted(row.doc_id for row in found.collect()) == [1, 2]


def test_documents_without_ids_are_mixed_to_their_targets(spark, folder, documents):
    rng = random.Random(9)
    docs = documents([(None, prose(rng, 20), "en", "ab"[i % 2]) for i in range(1200)])
    mix = lambda rows: dict(corpus_pipeline.STAGES)["mixing"](spark, rows, folder)
    found = mix(docs.repartition(3))
    counts = {row.source: row["count"] for row in found.groupBy("source").count().collect()}
    # Weights 1 and 2 over 1200 equal documents.
    assert abs(counts["a"] - 400) < 60 and abs(counts["b"] - 800) < 60
    assert sorted(row.text for row in found.collect()) == sorted(row.text for row in mix(docs.repartition(8)).collect())
