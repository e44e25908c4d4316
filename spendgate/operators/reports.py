"""Usage reports: user lists, rankings, breakdowns, histories and overviews.

Each report is one scan with a pushed time filter followed by a partially
aggregated group-by; ordering happens only on the small aggregated result.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendgate.functions.periods import PERIODS, period_end_col, period_start_col, utc_date, windows
from spendgate.schemas import COST
from spendgate.sources.usage import usage_scan


def _named(col: str = "requester"):
    """Rows with a real name: neither NULL nor the empty string."""
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def period_bounds(usage: DataFrame, periods: Iterable[str] = PERIODS) -> DataFrame:
    """Half-open day, Monday-based week and calendar month of each logged date.

    An unknown period name raises ``ValueError`` before any job runs.
    """
    d = F.col("usage_date")
    spans = F.array(*[
        F.struct(F.lit(p).alias("period"), period_start_col(p, d).alias("period_start"),
                 period_end_col(p, d).alias("period_end"))
        for p in periods
    ])
    dates = usage.select(utc_date("event_time").alias("usage_date")).where(d.isNotNull()).distinct()
    return dates.select(d, F.inline(spans))


def discovered_requesters(usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """Distinct requesters of the 30-day window without NULL or empty names, unordered."""
    w = windows(as_of)
    return usage_scan(usage, w.trailing_30d, w.as_of).where(_named()).select("requester").distinct()


def discover_users(usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """Distinct requesters of the 30-day window, without NULL or empty names, sorted.

    Names compare exactly (binary order); a name of only spaces is a name.
    """
    return discovered_requesters(usage, as_of).orderBy("requester")


def list_users(costs: DataFrame) -> DataFrame:
    """The user list taken from a per-requester cost result, without rescanning the log."""
    return costs.where(_named()).select("requester").distinct().orderBy("requester")


def top_users(usage: DataFrame, as_of: datetime | str, n: int = 10) -> DataFrame:
    """The ``n`` heaviest requesters by total tokens in the calendar month to date.

    Ties are broken by request count, then requester, so the ranking is
    deterministic.  The limit is planned as a top-k, keeping only ``n`` rows
    per task.
    """
    w = windows(as_of)
    per_user = usage_scan(usage, w.month, w.as_of).groupBy("requester").agg(
        F.sum("total_tokens").alias("total_tokens"),
        F.count(F.lit(1)).alias("request_count"),
    )
    order = [F.col("total_tokens").desc_nulls_last(), F.col("request_count").desc(),
             F.col("requester").asc_nulls_last()]
    top = per_user.orderBy(*order).limit(n)
    # `top` has at most n rows, so ranking it in one partition is bounded.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      "requester", "total_tokens", "request_count").orderBy("rank")


def endpoint_breakdown(usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """Tokens and requests per endpoint for the calendar month to date, largest first."""
    w = windows(as_of)
    return (usage_scan(usage, w.month, w.as_of).groupBy("endpoint_name").agg(
        F.sum("total_tokens").alias("total_tokens"),
        F.count(F.lit(1)).alias("request_count"),
    ).orderBy(F.col("total_tokens").desc_nulls_last(), F.col("endpoint_name").asc_nulls_last()))


def daily_rows(usage: DataFrame, as_of: datetime | str, days: int = 30,
               users: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """Per requester and UTC date, tokens and requests over the last ``days`` days, unordered.

    ``users`` restricts the report to exact names, given as a list or as a
    DataFrame with a ``requester`` column (joined as a semi-join).  Idle days
    have no row.
    """
    w = windows(as_of)
    since = w.day - timedelta(days=days)
    rows = usage_scan(usage, since, w.as_of).where(F.col("requester").isNotNull())
    if users is not None and not isinstance(users, DataFrame):
        rows = rows.where(F.col("requester").isin(list(users)))
    daily = rows.groupBy("requester", utc_date("event_time").alias("usage_date")).agg(
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.count(F.lit(1)).alias("request_count"),
    )
    if isinstance(users, DataFrame):
        # After the aggregate: a requester with very many rows is a few days here.
        daily = daily.join(users.select("requester").distinct(), "requester", "left_semi")
    return daily


def daily_history(usage: DataFrame, as_of: datetime | str, days: int = 30,
                  users: DataFrame | Iterable[str] | None = None) -> DataFrame:
    """:func:`daily_rows` sorted by requester, newest date first, for the history pages."""
    return daily_rows(usage, as_of, days, users).orderBy(
        F.col("requester").asc(), F.col("usage_date").desc())


def history_summary(history: DataFrame) -> DataFrame:
    """Per requester: active days (newest first), their token total and the daily average.

    ``daily_average`` is the floor of the total over active days; NULL day
    totals count as 0.  A requester's list holds at most one entry per day
    of the history window, so the collected array is bounded.
    """
    day = F.struct("usage_date", "input_tokens", "output_tokens", "total_tokens", "request_count")
    summary = history.groupBy("requester").agg(
        F.sort_array(F.collect_list(day), asc=False).alias("days"),
        F.count(F.lit(1)).alias("active_days"),
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("total_tokens_30d"),
    )
    return summary.withColumn("daily_average", F.expr("total_tokens_30d div active_days"))


def overview_metrics(costs: DataFrame) -> DataFrame:
    """One row for today: dollars spent, requests made and users active (0s when empty)."""
    return costs.agg(
        F.coalesce(F.sum("dollar_cost_1d"), F.lit(0)).cast(COST).alias("cost_today"),
        F.coalesce(F.sum("request_count_1d"), F.lit(0)).cast("bigint").alias("requests_today"),
        F.count_if(F.col("request_count_1d") > 0).cast("bigint").alias("active_users"),
    )


def approx_active_users(usage: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct named requesters per UTC date, from HyperLogLog++ sketches.

    Every date with any row appears; sketches merge map-side, so the job
    shuffles one small sketch per date and task whatever the log size.
    """
    named = F.when(_named(), F.col("requester"))
    return usage.groupBy(utc_date("event_time").alias("usage_date")).agg(
        F.approx_count_distinct(named, relative_sd).cast("double").alias("active_users"))


def audit_activity(audit: DataFrame) -> DataFrame:
    """Per (user, action): number of audit entries and first and last time."""
    return audit.where(F.col("user_id").isNotNull()).groupBy("user_id", "action").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
