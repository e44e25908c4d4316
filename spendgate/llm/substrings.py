"""Removal of long word sequences that already stand in an earlier document."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.llm.common import cut_lineage
from spendgate.llm.tokens import window_hashes, window_minima, word_hashes


def _encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _windows(text: bytes, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window, and its anchor: the least hash of a short run inside it.

    Equal windows have equal anchors, and neighbouring windows mostly share
    theirs, so a text has about a twentieth as many anchors as windows.
    """
    words, run = word_hashes(text), max(window_words // 3, 1)
    if len(words) < window_words:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    anchors = window_minima(window_hashes(words, run), window_words - run + 1)
    return window_hashes(words, window_words).view(np.int64), anchors.view(np.int64)


def remove_repeated_windows(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Cut every window of ``window_words`` words that starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``removed`` (the maximal word intervals
    cut, start inclusive and end exclusive) and ``text`` (the kept words joined
    by single spaces).  Windows are judged on the input texts.

    All windows are hashed; those whose anchor occurs in one document only are
    unique and need no counting.  For the others, each hash is counted down to
    the smallest document that has it, its owner, and sent back to the owner
    alone: a document loses the shared windows that it does not own.  A passage
    that stands in very many documents is therefore combined before the shuffle
    and never gathered in one place.

    Null and empty texts give 0 words and an empty text; texts shorter than a
    window stay whole apart from white space; documents with equal ids never
    cut each other, and one with a null id neither cuts nor is cut.
    """
    docs = docs.select("doc_id", "text")

    @F.pandas_udf("array<long>")
    def anchors_of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_windows(_encode(t), window_words)[1]) for t in texts])

    @F.pandas_udf("array<long>")
    def shared_windows(texts: pd.Series, shared: pd.Series) -> pd.Series:
        found = []
        for text, anchors in zip(texts, shared):
            if anchors is None or not len(anchors):
                found.append(np.empty(0, dtype=np.int64))
                continue
            windows, own = _windows(_encode(text), window_words)
            found.append(np.unique(windows[np.isin(own, anchors)]))
        return pd.Series(found)

    @F.pandas_udf("n_words long, removed array<struct<start: long, end: long>>, text string")
    def cut(texts: pd.Series, shared: pd.Series, owned: pd.Series) -> pd.DataFrame:
        rows = []
        for text, anchors, kept in zip(texts, shared, owned):
            data = _encode(text)
            words, removed = data.split(), []
            if anchors is not None and len(anchors):
                windows, own = _windows(data, window_words)
                lost = np.isin(own, anchors)
                if kept is not None:
                    lost &= ~np.isin(windows, kept)
                change = np.zeros(len(words) + 1, dtype=np.int64)
                change[:len(lost)] += lost
                change[window_words:window_words + len(lost)] -= lost
                covered = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False))
                removed = [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]
                left = compress(words, ~covered[:-1])
            else:
                left = words
            rows.append((len(words), removed, b" ".join(left).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(rows, columns=["n_words", "removed", "text"])

    anchored = cut_lineage(docs.where("doc_id is not null").select("doc_id", anchors_of("text").alias("anchors")))
    anchors = anchored.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
              .where("a < b").select("anchor"))
    by_doc = (anchors.join(shared, "anchor").groupBy("doc_id")
              .agg(F.collect_set("anchor").alias("_shared")))
    # Both uses of this join read one shuffle of the texts.
    marked = docs.join(by_doc, "doc_id", "left")
    owners = (marked.select("doc_id", F.explode(shared_windows("text", "_shared")).alias("window"))
              .groupBy("window").agg(F.min("doc_id").alias("doc_id"))
              .groupBy("doc_id").agg(F.collect_list("window").alias("_owned")))
    return (marked.join(owners, "doc_id", "left")
            .select("doc_id", cut("text", "_shared", "_owned").alias("_cut"))
            .select("doc_id", "_cut.n_words", "_cut.removed", "_cut.text"))
