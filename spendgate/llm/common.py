"""Pieces that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.session import work_root

# Words are separated by the six ASCII white-space characters and by nothing else.
SPACE_CHARS = " \t\n\x0b\x0c\r"
WORD_GAP = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null and for white space alone."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORD_GAP))).cast("long")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df``, written once to the cluster's shared checkpoint folder.

    Later steps reread the written rows, so a lost executor costs no
    recomputation of what came before.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        work_root(spark)
    return df.checkpoint()
