"""Character spans of pattern matches, computed with built-in functions only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_spans(docs: DataFrame, patterns: Mapping[str, str], context: int = 0) -> DataFrame:
    """All leftmost non-overlapping matches of each pattern in ``text``.

    One row per match: ``row`` (the document's place in the input), ``doc_id``,
    ``kind`` (the pattern's name), ``start``, ``end`` (code points, end
    exclusive), ``value`` and ``before`` (up to ``context`` characters ahead of
    the match).  A document without any match has one row with a null kind.
    Patterns must not match the empty string.  Rows of a document are together
    in one partition.
    """
    text = F.coalesce("text", F.lit(""))

    def steps(kind: str, pattern: str) -> Column:
        # What lies between the matches gives their places.
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        found = F.transform(pieces, lambda piece, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("number"), F.length(piece["gap"]).alias("gap"),
            piece["value"].alias("value"), F.right(piece["gap"], F.lit(context)).alias("before")))
        return F.when(text.rlike(pattern), F.filter(found, lambda step: step["value"].isNotNull()))

    none = F.array().cast("array<struct<kind:string,number:int,gap:int,value:string,before:string>>")
    earlier = Window.partitionBy("row", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(earlier)
    # Rows are numbered first: beside the explosion, each match would get a number of its own.
    return (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .select("row", "doc_id", F.explode_outer(F.concat(*[F.coalesce(steps(*x), none) for x in patterns.items()])).alias("step"))
            .select("row", "doc_id", "step.*").repartition("row")
            .withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))
            .select("row", "doc_id", "kind", "start", "end", "value", "before"))


def span_summary(spans: DataFrame, base: Sequence[str], added: Sequence[str]) -> DataFrame:
    """One row per document: ``n_<kind>`` of the base kinds, and the spans as text.

    ``base_spans`` and ``spans`` list kind:start:end, by start and then in the
    order of the kinds; ``spans`` has the added kinds too.
    """
    rank = F.array_position(F.array(*[F.lit(k) for k in (*base, *added)]), F.col("kind"))
    entry = F.when(F.col("kind").isNotNull(), F.struct(
        F.col("start"), rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span")))
    written = lambda found: F.array_join(F.transform(F.array_sort(found), lambda x: x["span"]), ",")
    return (spans.groupBy("row", "doc_id")
            .agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in base],
                 F.collect_list(entry).alias("_all"))
            .select("doc_id", *[f"n_{kind}" for kind in base],
                    written(F.filter("_all", lambda x: x["rank"] <= len(base))).alias("base_spans"),
                    written(F.col("_all")).alias("spans")))


def digits(value: Column) -> Column:
    """The ASCII digits of ``value``."""
    return F.regexp_replace(value, "[^0-9]", "")
