"""Budget limit checks as column expressions.

A limit is broken when it is set (not NULL) and either is 0 or is below the
spend.  NULL means unlimited, 0 blocks even zero spend, and spend equal to
the limit passes.  Comparisons are exact decimal comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendgate.functions.periods import REASONS


def is_broken(limit: Column, spend: Column) -> Column:
    return limit.isNotNull() & ((limit == 0) | (limit < spend))


def violations(limits: tuple[Column, Column, Column],
               spends: tuple[Column, Column, Column]) -> Column:
    """``array<struct<reason, usage, limit>>`` of broken limits, daily first."""
    candidates = F.array(*[
        F.struct(F.lit(reason).alias("reason"), spend.alias("usage"), limit.alias("limit"))
        for reason, limit, spend in zip(REASONS, limits, spends)
    ])
    return F.filter(candidates, lambda v: is_broken(v["limit"], v["usage"]))
