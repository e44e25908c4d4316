"""Mixing of sources to target weights by fixed-length blocks of words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage
from spendgate.llm.permutation import permuted

LAYOUT_BUCKETS = 512
SLOTS_PER_TASK = 4096
COPIES_PER_TASK = 4096


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """One row per source with its size and the words the mix should take.

    Sources weigh 1, 2, 3, 1, 2, 3, ... in code-point order, null last, and
    share the size of the whole corpus.  No source gives more than
    ``max_repeats`` times its size; what is cut off is shared by the others by
    weight.  That fixed point is one common rate: each source gets the smaller
    of its cap and rate times weight, and the rate is the greatest that arises
    when sources are capped in the order in which they run dry.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"))
    # One row per source from here on: the windows see the list of sources, not the corpus.
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = (totals.withColumn("weight", (rank - 1) % 3 + 1)
                .withColumn("cap", F.col("source_size") * max_repeats))
    dry_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = dry_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0)))
            / (F.sum("weight").over(everything)
               - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    return (weighted.withColumn("rate", rate)
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", "weight",
                    F.least(F.col("cap").cast("double"), F.col("rate") * F.col("weight"))
                    .alias("target")))


def _whole(a: Column, b: Column | int) -> Column:
    return F.floor(a / b).cast("long")


def _tasks(rows: DataFrame) -> int:
    """A fixed number of partitions: by their size before rows are listed, they would all be merged into one."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack_blocks(sizes: DataFrame, block_words: int) -> DataFrame:
    """Lay each source's documents end to end and cut the stream into blocks.

    ``sizes`` has one row per different document, with its number of ``copies``.
    Returns one row per copy and block it touches: the document's columns, the
    number of the ``copy``, ``block``, and the words ``first`` (inclusive) to
    ``last`` (exclusive) of the block that it fills; documents without words get
    one row per copy without a block.  Positions are running sums inside (source,
    bucket) shifted by the buckets before, so a source with a third of the corpus
    is not one task; neither is a document that is repeated very often.
    """
    keyed = sizes.withColumn("_bucket", F.pmod("mark", F.lit(LAYOUT_BUCKETS)))
    source = F.struct("source")  # compares null sources as equal
    before = Window.partitionBy("source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    words = F.col("size") * F.col("copies")
    offsets = (keyed.groupBy("source", "_bucket").agg(F.sum(words).alias("_words"))
               .select(source.alias("_source"), "_bucket",
                       F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_offset")))
    running = (Window.partitionBy("_source", "_bucket").orderBy("doc_id", "mark", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("_source", source)
              .withColumn("_start", F.coalesce(F.sum(words).over(running), F.lit(0)))
              .join(offsets, ["_source", "_bucket"])
              .withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), _whole(F.col("copies") - 1, COPIES_PER_TASK))))
              .repartition(_tasks(sizes), "mark", "_run")
              .withColumn("copy", F.explode(F.sequence(
                  F.col("_run") * COPIES_PER_TASK, F.least((F.col("_run") + 1) * COPIES_PER_TASK, F.col("copies")) - 1)))
              .withColumn("_start", F.col("_start") + F.col("_offset") + F.col("copy") * F.col("size"))
              .withColumn("_end", F.col("_start") + F.col("size")))
    touched = F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("_start") / block_words), F.floor((F.col("_end") - 1) / block_words)))
    block_start = F.col("block") * block_words
    return (placed.withColumn("block", F.explode_outer(touched))
            .withColumn("first", F.greatest(F.col("_start") - block_start, F.lit(0)))
            .withColumn("last", F.least(F.col("_end") - block_start, F.lit(block_words)))
            .drop("_source", "_bucket", "_offset", "_run", "_start", "_end"))


def draw_slots(targets: DataFrame, block_words: int, shard_slots: int, seed: int = 0) -> DataFrame:
    """Every slot of the mix: ``shard``, ``slot``, ``source``, ``block`` and ``words``.

    A source's ``k``-th slot goes to a pseudorandom place of the whole mix,
    which makes the source counts of each shard a multinomial draw, made
    without replacement so that all shards together meet the targets.  The slot
    takes block ``permutation(k)`` of its source; each pass over a source uses a
    new permutation and every block once.  A source's short last block closes a
    pass, and its last slot is cut where the target is reached.
    """
    wanted = F.round("target").cast("long")
    full = _whole(F.col("source_size"), block_words)
    per_pass = F.ceil(F.col("source_size") / block_words).cast("long")
    passes = _whole(F.col("_wanted"), F.col("source_size"))
    rest = F.col("_wanted") - F.col("_passes") * F.col("source_size")
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = (targets.where("source_size > 0").withColumn("_wanted", wanted)
            .withColumn("_full", full).withColumn("_per_pass", per_pass)
            .withColumn("_passes", passes).withColumn("_rest", rest)
            .withColumn("_slots", F.col("_passes") * F.col("_per_pass")
                        + F.ceil(F.col("_rest") / block_words).cast("long"))
            .withColumn("_before", F.coalesce(F.sum("_slots").over(before), F.lit(0)))
            .withColumn("_all", F.sum("_slots").over(Window.partitionBy()))
            .where("_slots > 0"))
    # Slots are listed in runs, dealt out evenly, so a large source is many small tasks.
    runs = plan.withColumn("_run", F.explode(F.sequence(
        F.lit(0).cast("long"), _whole(F.col("_slots") - 1, SLOTS_PER_TASK))))
    slots = (runs.repartition(_tasks(targets), "source", "_run")
             .withColumn("_k", F.explode(F.sequence(
                 F.col("_run") * SLOTS_PER_TASK,
                 F.least((F.col("_run") + 1) * SLOTS_PER_TASK, F.col("_slots")) - 1))))
    place = permuted(F.col("_before") + F.col("_k"), F.col("_all"), F.lit(seed))
    this_pass = _whole(F.col("_k"), F.col("_per_pass"))
    at = F.col("_k") - F.col("_pass") * F.col("_per_pass")
    block = F.when(F.col("_at") < F.col("_full"), permuted(
        F.col("_at"), F.greatest(F.col("_full"), F.lit(1)),
        F.xxhash64(F.lit(seed), "source", "_pass"))).otherwise(F.col("_full"))
    left = F.when(F.col("_pass") < F.col("_passes"), F.col("source_size")).otherwise(F.col("_rest"))
    return (slots.withColumn("_place", place).withColumn("_pass", this_pass).withColumn("_at", at)
            .select(_whole(F.col("_place"), shard_slots).alias("shard"),
                    (F.col("_place") % shard_slots).alias("slot"), "source", block.alias("block"),
                    F.least(left - F.col("_at") * block_words, F.lit(block_words)).alias("words")))


def document_mark() -> Column:
    """A number for what a document is: its id and its text."""
    return F.xxhash64(F.lit("mix"), F.col("doc_id").isNull(), "doc_id", "text")


def mix_sources(docs: DataFrame, size: Column, block_words: int = 2048, shard_slots: int = 4096,
                seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix a corpus to the target of each source.

    Returns the documents with ``size``, ``source_size``, ``target``, ``taken``
    (words the mix takes, repeats counted) and ``mark`` (see
    :func:`document_mark`), the slots of the mix, and the block layout that says
    which words each slot holds.  All of it follows from the rows alone, however
    they are split into files and tasks.

    Documents without words (null or empty text) are kept with ``taken`` 0; the
    null source is a source of its own; repeated rows count as documents of
    their own; an empty table gives empty results.  Only ``doc_id``, ``text`` and
    ``source`` are read besides what ``size`` needs, so other columns cannot
    clash.  No document is taken more often than the caps allow.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", size.alias("size"), document_mark().alias("mark"))
                        .groupBy("doc_id", "source", "size", "mark").agg(F.count("*").alias("copies")))
    targets = cut_lineage(source_targets(sizes))
    layout = pack_blocks(sizes, block_words)
    slots = draw_slots(targets, block_words, shard_slots, seed)
    source = F.struct("source").alias("_source")
    # A block is taken whole a few times and cut short at most once.  There are as many blocks as
    # the corpus fills, so this side is never broadcast.
    uses = (slots.groupBy(source, "block")
            .agg(F.sum(F.when(F.col("words") == block_words, 1).otherwise(0)).alias("_whole"),
                 F.collect_list(F.when(F.col("words") < block_words, F.col("words"))).alias("_cuts")))
    covered = lambda words: F.greatest(F.least(F.col("last"), words) - F.col("first"), F.lit(0))
    taken = (F.col("_whole") * (F.col("last") - F.col("first"))
             + F.aggregate("_cuts", F.lit(0).cast("long"), lambda total, w: total + covered(w)))
    counted = (layout.withColumn("_source", F.struct("source")).join(uses.hint("merge"), ["_source", "block"], "left")
               .groupBy("mark", "copy", "doc_id", "source", "size")
               .agg(F.coalesce(F.sum(taken), F.lit(0)).alias("taken")))
    mixed = (counted.withColumn("_source", F.struct("source"))
             .join(targets.select(source, "source_size", "target"), "_source")
             .select("doc_id", "source", "size", "source_size", "target", "taken", "mark"))
    return mixed, slots, layout
