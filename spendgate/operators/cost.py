"""Pricing the request log per requester.

Plan shape for :func:`user_costs` (see ``explain``): one Parquet scan with the
30-day time filter pushed down, a partial hash aggregate per
(requester, endpoint) before the first shuffle, a broadcast join to the price
list, and a second small aggregate per requester.  All three windows come
from one pass using conditional sums, and rounding to cents happens per
requester-endpoint group before summing, which fixes the order of the
aggregate and the join.  A requester holding a large share of all rows is
absorbed by the map-side partial aggregate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.functions.money import group_cost
from spendgate.functions.periods import utc_date, utc_midnight, windows
from spendgate.schemas import COST
from spendgate.sources.prices import price_table
from spendgate.sources.usage import adapt_fallback_usage, usage_scan

WINDOW_LABELS = ("1d", "7d", "30d")
TOKEN_COLUMNS = ("input_tokens", "output_tokens", "total_tokens")


def _window_sums(time_col: Column, as_of: datetime | str, weight: Column) -> list[Column]:
    """Aggregates for the three windows in one pass.

    The short windows use ``sum(when(in_window, x).otherwise(0))``: rows of
    the 30-day scan outside the window add 0, and a window sum is NULL only
    when every term is NULL.
    """
    w = windows(as_of)
    aggs: list[Column] = []
    for label, start in (("1d", w.day), ("7d", w.week)):
        inside = time_col >= F.lit(start)
        for c in TOKEN_COLUMNS:
            aggs.append(F.sum(F.when(inside, F.col(c)).otherwise(F.lit(0))).alias(f"{c}_{label}"))
        aggs.append(F.sum(F.when(inside, weight).otherwise(F.lit(0))).cast("bigint")
                    .alias(f"request_count_{label}"))
    for c in TOKEN_COLUMNS:
        aggs.append(F.sum(c).alias(f"{c}_30d"))
    aggs.append(F.sum(weight).cast("bigint").alias("request_count_30d"))
    return aggs


def windowed_usage(usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per (requester, endpoint_name): tokens and requests in the 1d, 7d and 30d windows.

    Keys are taken as stored: a NULL requester is its own group and case and
    spaces matter.  Repeated rows count as separate requests.  Rows summed by
    :func:`hourly_steps` count as often as their ``request_count`` says.
    """
    w = windows(as_of)
    scanned = usage_scan(usage, w.trailing_30d, w.as_of)
    weight = F.col("request_count") if "request_count" in usage.columns else F.lit(1).cast("bigint")
    return scanned.groupBy("requester", "endpoint_name").agg(
        *_window_sums(F.col("event_time"), as_of, weight))


def windowed_stored_usage(daily: DataFrame, today: DataFrame, as_of: datetime | str) -> DataFrame:
    """:func:`windowed_usage` from per-day totals and the single requests of the clock's day.

    All windows start at a midnight, so the totals of the days before the
    clock's day give the same sums as their rows; of the day itself only the
    requests up to ``as_of`` count.
    """
    w = windows(as_of)
    columns = ["requester", "endpoint_name", *TOKEN_COLUMNS]
    closed = daily.withColumn("event_time", utc_midnight("usage_date")).where(
        (F.col("event_time") >= F.lit(w.trailing_30d)) & (F.col("event_time") < F.lit(w.day)))
    rows = usage_scan(today, w.day, w.as_of).select(
        *columns, "event_time", F.lit(1).cast("bigint").alias("request_count"))
    return (closed.select(*columns, "event_time", "request_count").unionByName(rows)
            .groupBy("requester", "endpoint_name")
            .agg(*_window_sums(F.col("event_time"), as_of, F.col("request_count"))))


def price_usage(windowed: DataFrame, prices: DataFrame) -> DataFrame:
    """Dollar cost per requester-endpoint group and window, rounded to cents.

    Unpriced endpoints (no exactly equal name in the price list) cost 0 but
    keep their tokens and requests.  The price list is validated first.
    """
    priced = windowed.join(price_table(prices), "endpoint_name", "left")
    return priced.select(
        "requester",
        "endpoint_name",
        *[group_cost(F.col(f"input_tokens_{w}"), F.col(f"output_tokens_{w}"),
                     F.col("input_rate"), F.col("output_rate"), F.col("unit_price"))
          .alias(f"dollar_cost_{w}") for w in WINDOW_LABELS],
        *[F.col(f"total_tokens_{w}") for w in WINDOW_LABELS],
        *[F.col(f"request_count_{w}") for w in WINDOW_LABELS],
    )


def costs_per_requester(priced: DataFrame) -> DataFrame:
    """Sum priced groups to one row per requester (rounding already done)."""
    return priced.groupBy("requester").agg(
        *[F.sum(f"dollar_cost_{w}").cast(COST).alias(f"dollar_cost_{w}") for w in WINDOW_LABELS],
        *[F.sum(f"total_tokens_{w}").alias(f"total_tokens_{w}") for w in WINDOW_LABELS],
        *[F.sum(f"request_count_{w}").cast("bigint").alias(f"request_count_{w}") for w in WINDOW_LABELS],
    )


def user_costs(usage: DataFrame, prices: DataFrame, as_of: datetime | str) -> DataFrame:
    """Each requester's spend, tokens and requests for today, week to date and 30 days.

    One row per requester with a row in the 30-day window, NULL and empty
    requesters included so that totals reconcile with the log.
    """
    return costs_per_requester(price_usage(windowed_usage(usage, as_of), prices))


def combined_user_costs(usage: DataFrame, fallback: DataFrame, prices: DataFrame,
                        as_of: datetime | str) -> DataFrame:
    """:func:`user_costs` over the request log plus the fallback log.

    Fallback rows have no endpoint, so they add tokens and requests at no cost.
    """
    both = usage.unionByName(adapt_fallback_usage(fallback))
    return user_costs(both, prices, as_of)


def unpriced_endpoints(usage: DataFrame, prices: DataFrame, as_of: datetime | str) -> DataFrame:
    """Endpoints used in the 30-day window that have no exactly matching price.

    The anti-join runs before the aggregate: the price list is small, so it
    is broadcast and filters priced rows inside the scan stage.
    """
    w = windows(as_of)
    scanned = usage_scan(usage, w.trailing_30d, w.as_of).select(
        "endpoint_name", "requester", "total_tokens")
    unpriced = scanned.join(prices.select("endpoint_name"), "endpoint_name", "left_anti")
    return unpriced.groupBy("endpoint_name").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.sum("total_tokens").alias("total_tokens"),
        F.countDistinct("requester").alias("requesters"),
    )


def daily_user_endpoint_totals(usage: DataFrame) -> DataFrame:
    """Per (requester, endpoint_name, UTC date): token sums and request count.

    The compact state from which every window can be recomputed: its
    request counts add up to the number of log rows.
    """
    return usage.groupBy("requester", "endpoint_name",
                         utc_date("event_time").alias("usage_date")).agg(
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.count(F.lit(1)).alias("request_count"),
    )


def hourly_user_endpoint_totals(usage: DataFrame) -> DataFrame:
    """Per (requester, endpoint_name, UTC hour): token sums and request count.

    Spend windows include requests made exactly at their clock, so the four
    measures are also given for the requests on the hour itself: the windows of
    any on-the-hour clock follow from the hours before it and these.
    """
    micros = F.unix_micros("event_time")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    on_hour = F.col("event_time") == F.col("usage_hour")
    return usage.withColumn("usage_hour", hour).groupBy("requester", "endpoint_name", "usage_hour").agg(
        *[F.sum(c).alias(c) for c in TOKEN_COLUMNS], F.count(F.lit(1)).alias("request_count"),
        *[F.sum(F.when(on_hour, F.col(c))).alias(f"on_hour_{c}") for c in TOKEN_COLUMNS],
        F.count(F.when(on_hour, 1)).alias("on_hour_request_count"))


def hourly_steps(usage: DataFrame) -> DataFrame:
    """The log summed to what a clock on the hour can tell apart, in the shape of the log.

    Requests exactly on an hour keep their ``event_time``; those within the
    hour are dated one microsecond after its start.  A window from a midnight to
    a clock on the hour, both inclusive, then holds the same requests as it
    does in the log, so any number of such clocks can share one scan of it.
    """
    past_hour = F.pmod(F.unix_micros("event_time"), F.lit(3_600_000_000))
    step = F.timestamp_micros(F.unix_micros("event_time") - past_hour + F.when(past_hour > 0, 1).otherwise(0))
    return usage.groupBy("requester", "endpoint_name", step.alias("event_time")).agg(
        *[F.sum(c).alias(c) for c in TOKEN_COLUMNS], F.count(F.lit(1)).alias("request_count"))


def monthly_group_spend(usage: DataFrame, prices: DataFrame, directory: DataFrame) -> DataFrame:
    """Spend, tokens, requests and users per UTC calendar month and directory group.

    Costs are rounded per month, requester and endpoint before they are added.
    A user counts fully in each of their groups, so groups do not add up to the
    bill; requesters without any group stand under a NULL group.
    """
    month = F.trunc(utc_date("event_time"), "month")
    totals = usage.groupBy(month.alias("usage_month"), "requester", "endpoint_name").agg(
        *[F.sum(c).alias(c) for c in TOKEN_COLUMNS], F.count(F.lit(1)).alias("requests"))
    costs = totals.join(price_table(prices), "endpoint_name", "left").withColumn("cost", group_cost(
        F.col("input_tokens"), F.col("output_tokens"), F.col("input_rate"), F.col("output_rate"),
        F.col("unit_price")))
    members = directory.select(
        F.col("email").alias("requester"),
        F.explode(F.array_compact(F.array_distinct("groups"))).alias("group_name"))
    # One row per requester and month joins the groups, whatever the number of requests.
    per_user = costs.groupBy("usage_month", "requester").agg(
        F.sum("cost").alias("cost"), F.sum("total_tokens").alias("total_tokens"), F.sum("requests").alias("requests"))
    return per_user.join(members, "requester", "left").groupBy("usage_month", "group_name").agg(
        F.sum("cost").cast(COST).alias("dollar_cost"), F.sum("total_tokens").alias("total_tokens"),
        F.sum("requests").alias("request_count"), F.countDistinct("requester").alias("users"))
