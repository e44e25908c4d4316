"""Small mergeable summaries of the log that answer questions about any span of time.

A summary is computed once, stored, and merged with others later, so a new
question does not read the log again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.functions.periods import utc_date

DISTINCT_BITS = 14
"""Size of a distinct-count sketch as a power of two; a standard error of 0.8 %."""

QUANTILE_SIZE = 800
"""Size of a quantile sketch; a rank error of about 0.4 %."""


def daily_active_summaries(usage: DataFrame) -> DataFrame:
    """Per UTC date with requests, a sketch of its distinct requesters; NULL and empty ones are left out."""
    named = F.when(F.col("requester") != "", F.col("requester"))
    return usage.where("event_time IS NOT NULL").groupBy(utc_date("event_time").alias("usage_date")).agg(
        F.hll_sketch_agg(named, DISTINCT_BITS).alias("users"))


def active_users_any_window(summaries: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Estimated distinct users of the last ``span_days`` days, for every date between the first and the last one.

    Each day's sketch is sent to the dates that look back to it, and merged there.
    """
    span = F.explode(F.array(*[F.lit(n).cast("int") for n in spans])).alias("span_days")
    last = summaries.agg(F.max("usage_date")).scalar()
    reached = F.sequence("usage_date", F.least(F.date_add("usage_date", F.col("span_days") - 1), last))
    merged = (summaries.select("*", span).select("span_days", "users", F.explode(reached).alias("usage_date"))
              .groupBy("usage_date", "span_days")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("active_users")))
    dates = summaries.agg(F.min("usage_date").alias("first"), F.max("usage_date").alias("last")).where("first IS NOT NULL")
    calendar = dates.select(F.explode(F.sequence("first", "last")).alias("usage_date")).select("usage_date", span)
    return calendar.join(merged, ["usage_date", "span_days"], "left").select(
        "usage_date", "span_days", F.coalesce("active_users", F.lit(0.0)).alias("active_users"))


def request_size_summaries(usage: DataFrame) -> DataFrame:
    """Per endpoint and UTC month, a sketch of the total tokens of its requests; NULL counts are left out."""
    month = F.trunc(utc_date("event_time"), "month").alias("usage_month")
    return usage.where("total_tokens IS NOT NULL").groupBy("endpoint_name", month).agg(
        F.kll_sketch_agg_bigint("total_tokens", QUANTILE_SIZE).alias("sizes"))


def request_size_quantiles(summaries: DataFrame, *keys: str) -> DataFrame:
    """Requests, median and 95th percentile of their tokens per ``keys``: any of the summaries' columns."""
    merged = summaries.groupBy(*keys).agg(F.kll_merge_agg_bigint("sizes").alias("sizes"))
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).cast("double")
    return merged.select(*keys, F.kll_sketch_get_n_bigint("sizes").alias("requests"),
                         quantile(0.5).alias("p50_tokens"), quantile(0.95).alias("p95_tokens"))
