"""Removal of lines that a web site repeats on too many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import SPACE_CHARS, cut_lineage

BROADCAST_LINES = 500_000

# Every pattern reads on from where it began and never back: what is not closed is unseen to the end of the page,
# as in a browser, and a tag ends at the next bracket of either kind.
_UNSEEN = r"(?is)<(script|style|noscript)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<!doctype[^<>]*>"
_BREAKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header"
           r"|hr|html|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>")


def html_lines(html: Column) -> Column:
    """The visible lines of a page: text between tags that start a new line, trimmed, blanks left out."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), _UNSEEN, "")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), r"<[^<>]*>", "")
    return F.filter(F.transform(F.split(text, r"[\r\n]+"), lambda line: F.btrim(line, F.lit(SPACE_CHARS))), lambda line: line != "")


def url_host(url: Column) -> Column:
    """The lower-cased host of a URL; null where there is none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def drop_site_boilerplate(pages: DataFrame, host: Column, lines: Column, max_ratio: float = 0.1,
                          min_pages: int = 3) -> DataFrame:
    """Add ``kept_lines`` and ``dropped_lines`` to every page.

    A line is boilerplate of a host when it stands on more than ``max_ratio``
    of the host's pages and on ``min_pages`` of them at least; all its
    occurrences there go.  How often one page repeats a line does not matter.

    A host has at most (lines per page / ``max_ratio``) such lines, so they
    travel to its pages as one short list, and pages are not regrouped.  Up to
    ``BROADCAST_LINES`` of them in all are broadcast; beyond, the join is a
    shuffle whose large partitions Spark splits.

    Pages without a host are kept whole, as are lines on small sites; null or
    empty lines columns give empty lists; repeated rows count as pages of their
    own; existing columns of the two names are replaced.
    """
    pages = pages.drop("kept_lines", "dropped_lines")
    packed = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"),
                          F.coalesce(lines, F.array().cast("array<string>")).alias("lines"))
    # The null entry of each page counts the page itself.
    marks = F.array_append(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))),
                           F.lit(None).cast("long"))
    counts = cut_lineage(packed.where("host is not null").select("host", F.explode(marks).alias("line"))
                         .groupBy("host", "line").agg(F.count("*").alias("pages"))
                         .where(F.col("pages") >= min_pages))
    site = counts.where("line is null").select("host", F.col("pages").alias("all_pages"))
    frequent = cut_lineage(counts.where("line is not null").join(site, "host")
                           .where(F.col("pages") > F.col("all_pages") * max_ratio).select("host", "line"))
    common = frequent.groupBy("host").agg(F.collect_list("line").alias("common"))
    if frequent.count() <= BROADCAST_LINES:  # then the pages of a large host stay spread over tasks
        common = F.broadcast(common)
    repeated = lambda line: F.coalesce(F.array_contains("common", F.xxhash64(line)), F.lit(False))
    return packed.join(common, "host", "left").select(
        "page", F.filter("lines", lambda line: ~repeated(line)).alias("kept_lines"),
        F.filter("lines", repeated).alias("dropped_lines")).select("page.*", "kept_lines", "dropped_lines")
