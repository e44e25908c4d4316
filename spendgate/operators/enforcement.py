"""Spend snapshots and budget enforcement.

Verdicts come from stored snapshots, never from the log, so a decision lags
spend by at most one evaluation cycle while a changed limit applies at once.
All comparisons are exact decimal comparisons.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.functions.ids import next_id_base, with_new_ids
from spendgate.functions.limits import violations
from spendgate.functions.periods import utc, windows
from spendgate.operators.cost import WINDOW_LABELS
from spendgate.operators.policy import LIMITS, effective_budgets
from spendgate.operators.reports import daily_rows
from spendgate.schemas import MONEY, SNAPSHOTS
from spendgate.sources.usage import usage_scan

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]
MEASURES = ([f"dollar_cost_{w}" for w in WINDOW_LABELS] + [f"total_tokens_{w}" for w in WINDOW_LABELS]
            + [f"request_count_{w}" for w in WINDOW_LABELS])
PERIOD_NAMES = ("daily", "weekly", "monthly")


def costs_for_evaluation(costs: DataFrame) -> DataFrame:
    """Cost rows that may be stored and evaluated: the NULL requester is dropped.

    The empty requester stays; it is costed and evaluated like any name.
    """
    return costs.where(F.col("requester").isNotNull())


def merge_snapshots(snapshots: DataFrame, costs: DataFrame, as_of: datetime | str) -> DataFrame:
    """Replace the snapshot of every costed user; keep everyone else's last one.

    A replaced row keeps its id; a new user gets a new id.  Snapshots are
    never deleted.  Merging the same costs again yields the same table.
    """
    ts = F.lit(utc(as_of))
    new = costs_for_evaluation(costs).select(
        F.col("requester").alias("user_id"), *[F.col(m).alias(f"_n_{m}") for m in MEASURES],
        F.lit(True).alias("_new"))
    old = snapshots.withColumn("_old", F.lit(True))
    j = old.join(new, "user_id", "full_outer")
    has_new, has_old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    types = {f.name: f.dataType for f in SNAPSHOTS.fields}
    cols = ["user_id",
            *[F.when(has_new, F.col(f"_n_{m}")).otherwise(F.col(m)).cast(types[m]).alias(m)
              for m in MEASURES],
            F.when(has_new, ts).otherwise(F.col("updated_at")).alias("updated_at")]
    kept = j.where(has_old).select("id", *cols)
    added = with_new_ids(j.where(~has_old).select(*cols), next_id_base(snapshots), ["user_id"])
    return kept.unionByName(added).select(*SNAPSHOT_COLUMNS)


def snapshot_lookup(snapshots: DataFrame, users: DataFrame, user_col: str = "email") -> DataFrame:
    """Stored snapshots of the given users, as stored; users without one get no row."""
    return snapshots.join(users.select(F.col(user_col).alias("user_id")).distinct(),
                          "user_id", "left_semi").select(*snapshots.columns)


def latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per user_id: the most recently updated (then greatest id)."""
    best = F.max_by(F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "user_id"]),
                    F.struct("updated_at", "id"))
    return snapshots.groupBy("user_id").agg(best.alias("_s")).select(
        "user_id", *[F.col(f"_s.{c}").alias(c) for c in SNAPSHOT_COLUMNS if c != "user_id"])


def _spends() -> tuple[Column, Column, Column]:
    return tuple(F.coalesce(F.col(f"dollar_cost_{w}"), F.lit(0)).cast(MONEY) for w in WINDOW_LABELS)


def _limits() -> tuple[Column, Column, Column]:
    return tuple(F.col(c) for c in LIMITS)


def budget_violations(snapshots: DataFrame, configs: DataFrame, defaults: DataFrame) -> DataFrame:
    """Every limit each snapshot user's stored spend breaks, daily first, and ``exceeded``.

    Users without a budget get no row; NULL spend reads as 0.
    """
    snap = latest_snapshots(snapshots)
    budgets = effective_budgets(snap.select(F.col("user_id").alias("email")), configs, defaults)
    j = snap.join(budgets, F.col("user_id") == F.col("email"))
    v = violations(_limits(), _spends())
    return j.select("user_id", v.alias("violations")).withColumn(
        "exceeded", F.size("violations") > 0)


def _verdicts(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
              snapshots: DataFrame) -> DataFrame:
    """The budget-check verdict per directory email, with the facts behind it."""
    emails = directory.select("email")
    budgets = effective_budgets(emails, configs, defaults).withColumn("_budget", F.lit(True))
    snap = latest_snapshots(snapshots).select(
        F.col("user_id").alias("email"), *[f"dollar_cost_{w}" for w in WINDOW_LABELS],
        F.col("updated_at").alias("snapshot_updated_at"), F.lit(True).alias("_snap"))
    j = emails.join(budgets, "email", "left").join(snap, "email", "left")
    has_budget, has_snap = F.col("_budget").isNotNull(), F.col("_snap").isNotNull()
    spends, limits = _spends(), _limits()
    first = F.get(violations(limits, spends), 0)
    denied = has_budget & has_snap & first.isNotNull()
    # Within budget: report the first set limit looking from monthly to daily.
    ok_limit = F.coalesce(limits[2], limits[1], limits[0], F.lit(0).cast(MONEY))
    ok_usage = (F.when(limits[2].isNotNull(), spends[2]).when(limits[1].isNotNull(), spends[1])
                .when(limits[0].isNotNull(), spends[0]).otherwise(spends[2]))
    ok_period = (F.when(limits[2].isNotNull(), F.lit("monthly"))
                 .when(limits[1].isNotNull(), F.lit("weekly"))
                 .when(limits[0].isNotNull(), F.lit("daily")).otherwise(F.lit("monthly")))
    decided = has_budget & has_snap
    return j.select(
        F.col("email").alias("user_email"),
        (~F.coalesce(denied, F.lit(False))).alias("allowed"),
        F.when(denied, first["reason"]).when(decided, F.lit(None)).alias("reason"),
        F.when(denied, first["usage"]).when(decided, ok_usage).cast(MONEY).alias("usage"),
        F.when(denied, first["limit"]).when(decided, ok_limit).cast(MONEY).alias("limit"),
        F.when(denied, F.regexp_replace(first["reason"], "_limit$", ""))
        .when(decided, ok_period).alias("period"),
        has_budget.alias("has_budget"), has_snap.alias("has_snapshot"), "snapshot_updated_at",
    )


def check_budgets(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
                  snapshots: DataFrame) -> DataFrame:
    """Allow or deny another request for every directory user.

    No budget or no snapshot: allowed, other fields NULL (even under a zero
    limit).  A broken limit denies, reporting the first of daily, weekly,
    monthly.  Otherwise allowed with the first set limit among monthly,
    weekly, daily; with none, 30-day spend against limit 0, ``monthly``.
    Warnings are not consulted.
    """
    return _verdicts(directory, configs, defaults, snapshots).select(
        "user_email", "allowed", "reason", "usage", "limit", "period")


def verdict_summary(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
                    snapshots: DataFrame) -> DataFrame:
    """Users per verdict outcome: six rows whose counts sum to the directory size."""
    v = _verdicts(directory, configs, defaults, snapshots)
    outcomes = [
        ("denied_daily", ~F.col("allowed") & (F.col("reason") == "daily_limit")),
        ("denied_weekly", ~F.col("allowed") & (F.col("reason") == "weekly_limit")),
        ("denied_monthly", ~F.col("allowed") & (F.col("reason") == "monthly_limit")),
        ("allowed_no_budget", ~F.col("has_budget")),
        ("allowed_no_snapshot", F.col("has_budget") & ~F.col("has_snapshot")),
        ("allowed_within_budget", F.col("has_budget") & F.col("has_snapshot") & F.col("allowed")),
    ]
    counts = v.agg(*[F.count_if(cond).cast("bigint").alias(name) for name, cond in outcomes])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("outcome"), F.col(name).alias("users")) for name, _ in outcomes])))


def stale_blocked_users(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
                        snapshots: DataFrame, usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """Denied users with no request in the 30-day window: no cycle will refresh them."""
    w = windows(as_of)
    recent = usage_scan(usage, w.trailing_30d, w.as_of).where(F.col("requester").isNotNull()) \
        .select(F.col("requester").alias("user_email")).distinct()
    denied = _verdicts(directory, configs, defaults, snapshots).where(~F.col("allowed"))
    return denied.join(recent, "user_email", "left_anti").select(
        F.col("user_email").alias("email"), "reason", "usage", "limit", "snapshot_updated_at")


def budget_status(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
                  snapshots: DataFrame) -> DataFrame:
    """Three resolved limits beside three stored spends, per user with a budget."""
    budgets = effective_budgets(directory.select("email"), configs, defaults)
    snap = latest_snapshots(snapshots).select(
        F.col("user_id").alias("email"),
        *[F.col(f"dollar_cost_{w}").alias(f"cost_{w}") for w in WINDOW_LABELS])
    return budgets.join(snap, "email", "left").select(
        "email",
        *[F.col(c).alias(f"{p}_limit") for c, p in zip(LIMITS, PERIOD_NAMES)],
        *[F.col(f"cost_{w}").cast(MONEY).alias(f"cost_{w}") for w in WINDOW_LABELS])


def budget_utilization(status: DataFrame) -> DataFrame:
    """Per user and period: percent used, percent capped at 100, and a status band.

    Bands compare exact decimal ratios: Over Budget at 100% or more (or a
    zero limit), Warning at 75% or more, else On Track; a NULL limit is No
    Limit and NULL usage is On Track.
    """
    rows = status.select("email", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(f"cost_{w}").alias("usage"),
                 F.col(f"{p}_limit").alias("limit"))
        for p, w in zip(PERIOD_NAMES, WINDOW_LABELS)])))
    usage, limit = F.col("usage"), F.col("limit")
    ratio = F.try_divide(usage, limit)
    pct = F.try_divide(usage * F.lit(100), limit).cast("double")
    status_col = (F.when(limit.isNull(), F.lit("No Limit"))
                  .when(usage.isNull(), F.lit("On Track"))
                  .when((limit == 0) | (ratio >= 1), F.lit("Over Budget"))
                  .when(ratio >= F.lit(0.75).cast("decimal(3,2)"), F.lit("Warning"))
                  .otherwise(F.lit("On Track")))
    # `least` skips NULLs, so the cap applies only to a known percent.
    capped = (F.when(usage.isNotNull() & (limit == 0), F.lit(100.0))
              .when(pct.isNotNull(), F.least(pct, F.lit(100.0))))
    return rows.select("email", "period", usage.cast(MONEY).alias("usage"),
                       limit.cast(MONEY).alias("limit"), pct.alias("percent_used"),
                       capped.cast("double").alias("percent_capped"), status_col.alias("status"))


def user_detail_report(directory: DataFrame, configs: DataFrame, defaults: DataFrame,
                       snapshots: DataFrame, usage: DataFrame, as_of: datetime | str) -> DataFrame:
    """The admin detail page for every directory user in one table.

    Effective budget and its source, the stored snapshot, and the 30-day
    token total and average per active day (0 without activity).
    """
    emails = directory.select("email")
    budgets = effective_budgets(emails, configs, defaults)
    snap = latest_snapshots(snapshots).select(
        F.col("user_id").alias("email"),
        *[F.col(f"dollar_cost_{w}").alias(f"snapshot_cost_{w}") for w in WINDOW_LABELS],
        F.col("updated_at").alias("snapshot_updated_at"))
    hist = daily_rows(usage, as_of, 30, users=emails.select(F.col("email").alias("requester")))
    totals = hist.groupBy(F.col("requester").alias("email")).agg(
        F.coalesce(F.sum("total_tokens"), F.lit(0)).cast("bigint").alias("_total"),
        F.count(F.lit(1)).alias("_days"))
    j = emails.join(budgets, "email", "left").join(snap, "email", "left").join(totals, "email", "left")
    return j.select(
        "email", F.col("source").alias("budget_source"), *LIMITS,
        *[F.col(f"snapshot_cost_{w}") for w in WINDOW_LABELS], "snapshot_updated_at",
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_tokens_30d"),
        F.coalesce(F.expr("_total div _days"), F.lit(0)).cast("bigint").alias("daily_average"),
    )
