"""Corpus jobs over a data folder: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgate.llm import (alignment, boilerplate, decontamination, embeddings, language, mixing, personal,
                           quality, secrets, sharding, simhash, substrings)
from spendgate.llm.common import word_count
from spendgate.llm.spans import span_summary


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    return (language.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed, _, _ = mixing.mix_sources(_table(spark, data_dir, "documents"), word_count(F.col("text")),
                                     block_words=128)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible shuffle of all documents into 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item, edits allowed."""
    return decontamination.find_benchmark_passages(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines its host repeats across pages."""
    host, lines = boilerplate.url_host(F.col("url")), boilerplate.html_lines(F.col("html"))
    pages = boilerplate.drop_site_boilerplate(_table(spark, data_dir, "pages"), host, lines)
    return pages.select("page_id", host.alias("host"), F.size("kept_lines").alias("n_kept"),
                        F.size("dropped_lines").alias("n_dropped"), F.array_join("kept_lines", "\n").alias("text"))


def _digest(spans: DataFrame, base: tuple[str, ...], added: tuple[str, ...]) -> DataFrame:
    summary = span_summary(spans, base, added)
    return summary.select("doc_id", *[f"n_{kind}" for kind in base],
                          F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and multi-part credentials in every document, as spans."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    return _digest(found, tuple(secrets.STRONG), tuple(secrets.WEAK))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as spans."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents"))
    return _digest(found, tuple(personal.STRICT), ("likely",))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings with equal labels; the first of each stays."""
    groups = embeddings.vector_groups(_table(spark, data_dir, "embeddings"))
    return groups.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word windows that an earlier document has."""
    cut = substrings.remove_repeated_windows(_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary line up in every document.

    Their files are in ``tokenizer_dir``, by default the folder TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), "rb") as first, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as second:
        return alignment.token_alignment(_table(spark, data_dir, "documents"), first.read(), second.read())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), ~held_out)
    return scored.select("doc_id", (~F.col("learned_from")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
