"""Spend over the whole log: subtotals, spikes, work sessions, forecasts and late corrections.

Everywhere, the cost of a group is rounded to cents per endpoint before it is
added up (see :func:`spendgate.functions.money.group_cost`).
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.functions.money import group_cost
from spendgate.functions.periods import utc_date, windows
from spendgate.schemas import COST
from spendgate.sources.prices import price_table
from spendgate.sources.usage import usage_scan

TOKENS = ("input_tokens", "output_tokens", "total_tokens")


def _priced(totals: DataFrame, prices: DataFrame) -> DataFrame:
    """``totals`` of one endpoint per row, with their ``cost``."""
    cost = group_cost(*[F.col(c) for c in ("input_tokens", "output_tokens", "input_rate", "output_rate", "unit_price")])
    return totals.join(price_table(prices), "endpoint_name", "left").select(*[totals[c] for c in totals.columns], cost.alias("cost"))


def _totals(usage: DataFrame, *keys: str | Column) -> DataFrame:
    return usage.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in TOKENS], F.count(F.lit(1)).alias("request_count"))


def spend_rollup(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Spend by month, endpoint and requester type, with every subtotal.

    In a subtotal, the columns it adds over are NULL and their ``all_`` flags
    true, so a requester without a type differs from a total.  Costs and requests
    of a total are the sums of its parts; a user of several parts counts once.
    """
    month = F.trunc(utc_date("event_time"), "month").alias("usage_month")
    keys = ["usage_month", "endpoint_name", "requester_type"]
    costs = _priced(_totals(usage, month, *keys[1:], "requester"), prices)
    return costs.cube(*keys).agg(
        *[F.grouping(key).cast("boolean").alias(flag) for key, flag in zip(keys, ("all_months", "all_endpoints", "all_types"))],
        F.sum("cost").cast(COST).alias("dollar_cost"), F.sum("total_tokens").alias("total_tokens"),
        F.sum("request_count").alias("request_count"), F.countDistinct("requester").alias("users"))


def spend_spikes(usage: DataFrame, prices: DataFrame, factor: int | Decimal = 3,
                 min_cost: Decimal = Decimal("5.00"), days: int = 14) -> DataFrame:
    """Days on which a requester spent much more than on average over the ``days`` days before.

    A day without requests costs 0, so a new user's first day can be a spike.  The
    log's first ``days`` dates have no full past and are never listed.
    """
    date = utc_date("event_time").alias("usage_date")
    daily = (_priced(_totals(usage.where("requester != ''"), "requester", "endpoint_name", date), prices)
             .groupBy("requester", "usage_date").agg(F.sum("cost").alias("cost"))
             .withColumn("day", F.unix_date("usage_date")))
    past = Window.partitionBy("requester").orderBy("day").rangeBetween(-days, -1)
    first = usage.agg(F.min(utc_date("event_time"))).scalar()
    spent = F.coalesce(F.sum("cost").over(past), F.lit(0))
    return (daily.withColumn("past", spent)
            .where((F.col("cost") >= F.lit(min_cost)) & (F.col("cost") * days > F.col("past") * F.lit(factor))
                   & (F.col("usage_date") >= F.date_add(first, days)))
            .select("requester", "usage_date", F.col("cost").cast(COST).alias("dollar_cost"),
                    F.round(F.col("past") / days, 2).cast(COST).alias("baseline_cost")))


def usage_sessions(usage: DataFrame, prices: DataFrame, pause: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Each requester's runs of requests without a gap longer than ``pause``, with tokens and cost.

    Requests of one stretch of time as long as ``pause`` never lie in two sessions,
    so they are added up first.  What is then put in order per requester is at most
    one row per stretch and endpoint, however many requests there are.
    """
    length = int(pause / timedelta(microseconds=1))
    micros = F.unix_micros("event_time")
    stretch = ((micros - F.pmod(micros, F.lit(length))) / F.lit(length)).cast("long").alias("stretch")
    rows = usage.where("requester != '' AND event_time IS NOT NULL").groupBy("requester", stretch, "endpoint_name").agg(
        *[F.sum(c).alias(c) for c in TOKENS], F.count(F.lit(1)).alias("request_count"),
        # A sum is NULL only if all its terms are; adding up sums keeps that.
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"))
    ordered = Window.partitionBy("requester").orderBy("stretch")
    begin = F.min("session_start").over(ordered.rangeBetween(0, 0))
    before = F.max("session_end").over(ordered.rangeBetween(Window.unboundedPreceding, -1))
    opens = F.col("before").isNull() | (F.unix_micros("begin") - F.unix_micros("before") > length)
    numbered = (rows.withColumn("begin", begin).withColumn("before", before)
                .withColumn("session", F.max(F.when(opens, F.col("stretch"))).over(ordered)))
    endpoints = _priced(numbered.groupBy("requester", "session", "endpoint_name").agg(
        *[F.sum(c).alias(c) for c in (*TOKENS, "request_count")],
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")), prices)
    return endpoints.groupBy("requester", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("request_count").alias("request_count"), F.sum("total_tokens").alias("total_tokens"),
        F.sum("cost").cast(COST).alias("dollar_cost")).drop("session")


def monthly_endpoint_forecast(usage: DataFrame, prices: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each endpoint's spend in the month of ``as_of`` so far, and at month end if it goes on like that.

    At the very start of a month there is nothing to go by, and the projection is NULL.
    """
    w = windows(as_of)
    elapsed = int((w.as_of - w.month) / timedelta(microseconds=1))
    whole = monthrange(w.month.year, w.month.month)[1] * 86_400_000_000
    costs = _priced(_totals(usage_scan(usage, w.month, w.as_of), "requester", "endpoint_name"), prices)
    cost = F.sum("cost").cast(COST)
    # Cents times microseconds are whole numbers, so the quotient is rounded once.
    projected = F.round(F.try_divide(cost.cast("decimal(20,2)") * F.lit(Decimal(whole)), F.lit(Decimal(elapsed))), 2)
    return costs.groupBy("endpoint_name").agg(cost.alias("month_to_date_cost"), projected.cast(COST).alias("projected_cost"))


def late_usage_adjustments(usage: DataFrame, deliveries: DataFrame, prices: DataFrame) -> DataFrame:
    """Corrections of billed months, per delivery: what its late requests add to each requester's bill.

    ``usage`` was delivered first; ``deliveries`` are told apart by ``loaded_at``.  A
    bill adds up costs rounded per endpoint, so a correction is the bill with the
    delivery minus the bill before it, not the price of the late rows.
    """
    month = F.trunc(utc_date("event_time"), "month").alias("usage_month")
    keys = ["requester", "usage_month", "endpoint_name"]
    dated = lambda rows, at: _totals(rows.where("event_time IS NOT NULL"), at.alias("loaded_at"), "requester", month, "endpoint_name")
    parts = dated(usage, F.lit(None).cast("timestamp")).unionByName(dated(deliveries, F.col("loaded_at")))
    # One row per delivery and endpoint from here on; the first load has no time and comes first.
    so_far = Window.partitionBy(*keys).orderBy("loaded_at")
    sums = parts.select(*keys, "loaded_at", "request_count", *[F.sum(c).over(so_far).alias(c) for c in TOKENS])
    billed = _priced(sums, prices)
    change = F.col("cost") - F.coalesce(F.lag("cost").over(so_far), F.lit(0))
    return (billed.withColumn("change", change)
            .where(F.col("loaded_at").isNotNull() & (F.col("usage_month") < F.trunc(utc_date("loaded_at"), "month")))
            .groupBy("loaded_at", "requester", "usage_month")
            .agg(F.sum("request_count").alias("late_requests"), F.sum("change").cast(COST).alias("adjustment")))
