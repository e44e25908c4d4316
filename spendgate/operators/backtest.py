"""Replays of a budget over past requests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.functions.money import request_cost
from spendgate.functions.periods import REASONS, utc_date
from spendgate.schemas import COST
from spendgate.sources.prices import price_table

EXACT = "decimal(38,11)"


def _running_days(usage: DataFrame, prices: DataFrame, exempt: DataFrame) -> DataFrame:
    """Per requester, date and event time: what that day's earlier requests cost and how many they were.

    Running sums start anew every hour and are shifted by the hours before, so that
    the day of a requester with very many requests is not one task.
    """
    costs = (usage.where("requester != ''").join(price_table(prices), "endpoint_name", "left")
             .groupBy("requester", "event_time")
             .agg(F.sum(request_cost()).cast(EXACT).alias("cost"), F.count(F.lit(1)).alias("requests"))
             .join(exempt, "requester", "left_anti")
             .withColumn("usage_date", utc_date("event_time"))
             .withColumn("hour", F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000))))
    hour = ["requester", "usage_date", "hour"]
    earlier_hours = Window.partitionBy("requester", "usage_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*hour).orderBy("event_time").rowsBetween(Window.unboundedPreceding, -1)
    shifts = costs.groupBy(*hour).agg(F.sum("cost").alias("cost"), F.sum("requests").alias("requests")).select(
        *hour, *[F.coalesce(F.sum(c).over(earlier_hours), F.lit(0)).alias(f"{c}_shift") for c in ("cost", "requests")])
    before = lambda c: (F.coalesce(F.sum(c).over(earlier), F.lit(0)) + F.col(f"{c}_shift"))
    return costs.join(shifts, hour).select(
        "requester", "usage_date", "event_time", "cost", "requests",
        before("cost").cast(EXACT).alias("cost_before"), before("requests").alias("requests_before"))


def backtest_budgets(usage: DataFrame, prices: DataFrame, configs: DataFrame, daily: Decimal | None,
                     weekly: Decimal | None, monthly: Decimal | None) -> DataFrame:
    """On which days a default budget would have refused a requester's requests, since when, and at what cost.

    A request is refused when a limit is 0 or below what the requester's accepted
    requests with an earlier time cost since 00:00 of its UTC date, that date's
    Monday, or 30 days before.  Refused requests cost nothing.  Requesters with a
    custom budget of their own keep it and are left out, as are NULL and empty ones.

    Budget periods change only at midnight, and costs are never negative, so each
    day is a run of accepted requests followed by refused ones.  Running costs of
    all days are summed in parallel.  Of a day, only the places are kept where its
    running cost grows, up to the smallest limit: a list that the budget bounds, not
    the number of requests.  Only these are folded day after day.
    """
    exempt = configs.where("entity_type = 'user' AND is_custom").select(F.col("entity_id").alias("requester")).distinct()
    limits = dict(zip(REASONS, (F.lit(x).cast(EXACT) for x in (daily, weekly, monthly))))
    # No day's slack is above the smallest limit; a limit of 0 refuses everything.
    smallest = min((x for x in (daily, weekly, monthly) if x is not None), default=None)
    within = F.lit(True) if smallest is None else F.col("cost_before") <= F.lit(smallest).cast(EXACT)
    at = F.struct(F.col("cost_before").alias("cost"), F.col("requests_before").alias("requests"), "event_time")
    steps = (_running_days(usage, prices, exempt)
             .groupBy("requester", "usage_date", F.when(within, F.col("cost_before")).alias("step"))
             .agg(F.min(at).alias("at"), F.sum("cost").alias("cost"), F.sum("requests").alias("requests")))
    days = steps.groupBy("requester", "usage_date").agg(
        F.sum("cost").cast(EXACT).alias("cost"), F.sum("requests").alias("requests"), F.collect_list("at").alias("steps"))
    if smallest is None:
        days = days.where(F.lit(False))
    history = days.groupBy("requester").agg(F.array_sort(F.collect_list(
        F.struct("usage_date", "cost", "requests", "steps"))).alias("days"))

    def accepted_since(done: Column, first: Column) -> Column:
        return F.aggregate(F.filter(done, lambda d: d["usage_date"] >= first), F.lit(0).cast(EXACT),
                           lambda total, d: (total + d["accepted"]).cast(EXACT))

    def judged(done: Column, day: Column) -> Column:
        before = {"daily_limit": F.lit(0).cast(EXACT),
                  "weekly_limit": accepted_since(done, F.trunc(day["usage_date"], "week")),
                  "monthly_limit": accepted_since(done, F.date_sub(day["usage_date"], 30))}
        slack = F.least(*[F.when(limits[r] == 0, F.lit(-1)).otherwise(limits[r] - before[r]).cast(EXACT) for r in REASONS])
        refused = F.array_min(F.filter(day["steps"], lambda step: step["cost"] > slack))
        spent = F.coalesce(refused["cost"], day["cost"])
        broken = [F.when((limits[r] == 0) | (limits[r] < (before[r] + spent).cast(EXACT)), F.lit(r)) for r in REASONS]
        return F.struct(day["usage_date"].alias("usage_date"), spent.cast(EXACT).alias("accepted"),
                        refused["event_time"].alias("first_refused_at"),
                        F.when(refused.isNotNull(), F.coalesce(*broken)).alias("reason"),
                        (day["requests"] - refused["requests"]).alias("refused_requests"),
                        (day["cost"] - spent).cast(EXACT).alias("refused_cost"))

    none = F.array().cast(f"array<struct<usage_date:date,accepted:{EXACT},first_refused_at:timestamp,reason:string,"
                          f"refused_requests:bigint,refused_cost:{EXACT}>>")
    replayed = F.aggregate("days", none, lambda done, day: F.concat(done, F.array(judged(done, day))))
    return (history.select("requester", F.explode(replayed).alias("day")).where("day.first_refused_at IS NOT NULL")
            .select("requester", "day.usage_date", "day.first_refused_at", "day.reason", "day.refused_requests",
                    F.round("day.refused_cost", 2).cast(COST).alias("refused_cost")))
