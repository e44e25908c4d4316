"""The corpus pipeline: from raw documents to shuffled, mixed training shards.

Each stage reads what its predecessor wrote, so a failed run costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage, word_count
from spendgate.llm.decontamination import find_benchmark_passages
from spendgate.llm.language import UNDETERMINED, fit_languages, identify_language
from spendgate.llm.mixing import document_mark, mix_sources
from spendgate.llm.sharding import assign_shards
from spendgate.llm.simhash import simhash_groups
from spendgate.session import new_work_dir

LEAST_CERTAINTY = 0.5
BROADCAST_ROWS = 1_000_000
SHARDS = 64


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` packed as ``doc``, each with a ``row`` of its own; written once, so that numbers stay."""
    folder = new_work_dir(spark, "rows")
    (docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
     .write.parquet(f"{folder}/numbered"))
    return spark.read.parquet(f"{folder}/numbered")


def drop_rows(numbered: DataFrame, rows: DataFrame) -> DataFrame:
    """The documents without the rows listed; texts are only shuffled when the list is long."""
    rows = cut_lineage(rows.select("row").distinct())
    return (numbered.join(F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows, "row", "left_anti")
            .select("doc.*"))


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told: no letters, or no language more likely than not.

    Where no document has a language label there is none to learn, and all documents with letters stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = identify_language(packed, model, "lang", "score")
    return found.where((F.col("lang") != UNDETERMINED) & (F.col("score") >= LEAST_CERTAINTY)).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of SimHash near-duplicates.

    Ids may be missing or shared: a document without one stays only if its whole group has none.
    """
    numbered = number_rows(spark, docs)
    groups = simhash_groups(numbered.select(F.col("row").alias("doc_id"), "doc.text"))
    ids = numbered.select("row", F.col("doc.doc_id").alias("id"))
    members = cut_lineage(groups.select(F.col("doc_id").alias("row"), "component_id").join(ids, "row"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))["row"]
    kept = members.groupBy("component_id").agg(first.alias("row"))
    return drop_rows(numbered, members.join(kept.select("row"), "row", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edits allowed."""
    numbered = number_rows(spark, docs)
    passages = find_benchmark_passages(numbered.select(F.col("row").alias("doc_id"), "doc.text"),
                                       spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drop_rows(numbered, passages.select(F.col("doc_id").alias("row")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A document stays as often as the mix takes its words on average; a number
    that follows from its id and text decides about fractions, so documents
    without an id are told apart.  Documents without words go.
    """
    mixed, _, _ = mix_sources(docs, word_count(F.col("text")))
    share = F.coalesce(F.try_divide(F.sum("taken"), F.sum("size")), F.lit(0.0))
    chance = F.pmod("mark", F.lit(1 << 20)) / (1 << 20)
    copies = (mixed.groupBy("mark", "source").agg(share.alias("share"))
              .select("mark", "source", F.floor(F.col("share") + chance).cast("int").alias("copies")))
    packed = docs.select(F.struct(*docs.columns).alias("doc"), document_mark().alias("mark"))
    same = (packed["mark"] == copies["mark"]) & F.col("doc.source").eqNullSafe(copies["source"])
    return (packed.join(copies.where("copies > 0"), same)
            .select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*"))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in a global shuffle: ``shard`` and ``slot``.

    Ids and texts together name a document, so that many without an id are still spread over all tasks.
    """
    return assign_shards(docs, SHARDS, ("doc_id", "text"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each result is written and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
