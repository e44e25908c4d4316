"""Pseudorandom permutations of 0 .. size-1 that are computed index by index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An index outside the range is walked on.  At most 1/sqrt(size) of the Feistel
# domain lies outside, so a walk of this length practically never happens, and
# for sizes up to 256 it cannot.
LONGEST_WALK = 20


def _feistel(x: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """Four Feistel half-rounds on the digits of ``x`` to the base ``left_size``."""
    left = x % left_size
    right = ((x - left) / left_size).cast("long")
    for i in (0, 2):
        left = (left + F.pmod(F.xxhash64(key, F.lit(i), right), left_size)) % left_size
        right = (right + F.pmod(F.xxhash64(key, F.lit(i + 1), left), right_size)) % right_size
    return right * left_size + left


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Where the permutation named by ``key`` puts ``index`` among 0 .. ``size`` - 1.

    A Feistel network permutes the smallest near-square grid that holds
    ``size`` cells; indexes that leave the range walk on along their cycle
    until they are back.  Every index has its own distinct place, the same on
    every run and machine, and no table of the permutation is kept.
    """
    size = size.cast("long")
    left = F.ceil(F.sqrt(size.cast("double"))).cast("long")
    right = F.ceil(size / left).cast("long")
    step = lambda x: _feistel(x, left, right, key)
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(LONGEST_WALK)), step(index.cast("long")),
        lambda x, _: F.when(x < size, x).otherwise(step(x)))
    return F.when(walked < size, walked).otherwise(
        F.raise_error(F.lit("permutation walk did not return to its range")).cast("long"))
