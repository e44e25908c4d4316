"""Budget policy: default versions, per-user budgets, admin changes and enrollment.

The current default budget is a one-row scalar subquery (greatest ``id``),
which Spark evaluates once and inlines as a value, so no operator here
joins against it.  Per-user lookups are equi-joins on the exact user key.
Writes are ``(old table, changes) -> new table`` so that they can be
checked without storage; the jobs in :mod:`spendgate.plans` persist them.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendgate.functions.ids import next_id_base, with_new_ids
from spendgate.functions.periods import utc
from spendgate.operators.reports import discovered_requesters
from spendgate.schemas import BUDGET_CONFIGS, DEFAULT_BUDGETS, MONEY

LIMITS = ("daily_dollar_limit", "weekly_dollar_limit", "monthly_dollar_limit")
CONFIG_COLUMNS = [f.name for f in BUDGET_CONFIGS.fields]
DEFAULT_COLUMNS = [f.name for f in DEFAULT_BUDGETS.fields]
KEY = ["entity_type", "entity_id"]
AUTO_ASSIGN_SOURCE = "ai_gateway_sync"
"""``details.source`` of audit rows written when a user is enrolled automatically."""


def current_default(defaults: DataFrame) -> DataFrame:
    """The default budget version with the greatest id; no row when none exists."""
    return defaults.orderBy(F.col("id").desc()).limit(1)


def default_value(defaults: DataFrame) -> Column:
    """Scalar struct ``(id, three limits)`` of the current default, NULL when none."""
    return defaults.select(
        F.max_by(F.struct("id", *LIMITS), "id").alias("d")).scalar()


def user_budget_rows(configs: DataFrame) -> DataFrame:
    """One ``user`` row per entity_id (the greatest id if a key were stored twice)."""
    users = configs.where(F.col("entity_type") == "user")
    best = F.max_by(F.struct(*LIMITS, "is_custom"), "id")
    return users.groupBy("entity_id").agg(best.alias("_own")).select(
        "entity_id", *[F.col(f"_own.{c}").alias(c) for c in LIMITS], F.col("_own.is_custom"))


def effective_budgets(emails: DataFrame, configs: DataFrame, defaults: DataFrame,
                      email_col: str = "email") -> DataFrame:
    """Each user's budget: their own ``user`` row as a whole, else the current default.

    Group rows never apply and a NULL limit in a user's own row means
    unlimited; it is not filled from the default.  Users with neither get
    no row.  Output: ``email, source, three limits, is_custom``.
    """
    own = user_budget_rows(configs).withColumn("_own", F.lit(True))
    d = default_value(defaults)
    j = emails.select(F.col(email_col).alias("email")).join(
        own, F.col("email") == F.col("entity_id"), "left")
    has_own = F.col("_own").isNotNull()
    out = j.select(
        "email",
        F.when(has_own, F.lit("user")).when(d.isNotNull(), F.lit("default")).alias("source"),
        *[F.when(has_own, F.col(c)).otherwise(d[c]).cast(MONEY).alias(c) for c in LIMITS],
        F.when(has_own, F.col("is_custom")).otherwise(F.lit(False)).alias("is_custom"),
    )
    return out.where(F.col("source").isNotNull())


def list_budgets(configs: DataFrame) -> DataFrame:
    """All configs with a label: Unlimited (no limit set), Custom, or Default (a copy)."""
    unlimited = F.col(LIMITS[0]).isNull() & F.col(LIMITS[1]).isNull() & F.col(LIMITS[2]).isNull()
    label = (F.when(unlimited, F.lit("Unlimited"))
             .when(F.col("is_custom"), F.lit("Custom")).otherwise(F.lit("Default")))
    return configs.select(*KEY, *LIMITS, "is_custom", label.alias("label"))


def _has_negative_limit() -> Column:
    return F.greatest(*[F.coalesce(F.col(c) < 0, F.lit(False)) for c in LIMITS])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Changes with repeated deliveries of a ``change_id`` counted once."""
    return changes.dropDuplicates(["change_id"])


def split_saves(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid saves and rejected saves (a negative limit rejects the whole save)."""
    saves = distinct_changes(changes).where(F.col("action") == "save")
    return saves.where(~_has_negative_limit()), saves.where(_has_negative_limit())


def _replace(old: DataFrame, new: DataFrame, as_of: datetime, id_base: Column | None = None) -> DataFrame:
    """Merge one change row per key into ``old``: update matches, insert the rest.

    ``new`` has ``entity_type, entity_id``, the three limits, ``is_custom``
    and ``_fresh`` (true when the key must be inserted anew even if stored).
    New ids start above ``id_base`` (default: the greatest id of ``old``).
    """
    ts = F.lit(utc(as_of))
    o = old.withColumn("_old", F.lit(True))
    n = new.withColumn("_new", F.lit(True))
    j = o.join(n.select(*KEY, *[F.col(c).alias(f"_n_{c}") for c in LIMITS],
                        F.col("is_custom").alias("_n_is_custom"), "_fresh", "_new"), KEY, "full_outer")
    has_new, has_old = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    updated = j.where(has_old & (~has_new | ~F.col("_fresh"))).select(
        "id", *KEY,
        *[F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(c)).cast(MONEY).alias(c) for c in LIMITS],
        F.when(has_new, F.coalesce(F.col("_n_is_custom"), F.lit(True))).otherwise(F.col("is_custom")).alias("is_custom"),
        "created_at",
        F.when(has_new, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        "created_by",
    )
    inserted = j.where(has_new & (~has_old | F.col("_fresh"))).select(
        *KEY,
        *[F.col(f"_n_{c}").cast(MONEY).alias(c) for c in LIMITS],
        F.coalesce(F.col("_n_is_custom"), F.lit(True)).alias("is_custom"),
        ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(None).cast("string").alias("created_by"),
    )
    inserted = with_new_ids(inserted, id_base if id_base is not None else next_id_base(old), KEY)
    return updated.unionByName(inserted).select(*CONFIG_COLUMNS)


def upsert_budgets(configs: DataFrame, changes: DataFrame, as_of: datetime | str) -> DataFrame:
    """Apply a batch of admin saves: the last valid save per key wins.

    An existing key takes the save's three limits (NULLs included) and
    ``is_custom``, keeping id and creation fields; a new key is inserted.
    Keys are exact ``(entity_type, entity_id)`` strings.
    """
    valid, _ = split_saves(changes)
    return _replace(configs, last_save_per_key(valid).withColumn("_fresh", F.lit(False)), utc(as_of))


def last_save_per_key(saves: DataFrame) -> DataFrame:
    """The save with the greatest ``(changed_at, change_id)`` per key."""
    best = F.max_by(F.struct(*LIMITS, "is_custom", "change_id"), F.struct("changed_at", "change_id"))
    return saves.groupBy(*KEY).agg(best.alias("_s")).select(
        *KEY, *[F.col(f"_s.{c}").alias(c) for c in LIMITS], F.col("_s.is_custom"),
        F.col("_s.change_id"))


def delete_requests(changes: DataFrame) -> DataFrame:
    """Distinct keys named by deletes."""
    return distinct_changes(changes).where(F.col("action") == "delete").select(*KEY).distinct()


def delete_budgets(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Configs whose exact key no delete names; everything else is removed."""
    return configs.join(delete_requests(changes), KEY, "left_anti").select(*configs.columns)


def removed_budgets(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored rows that a batch of deletes removes (one audit row each)."""
    return configs.join(delete_requests(changes), KEY, "left_semi").select(*configs.columns)


def unknown_deletes(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Deletes that name no stored row; reported, never audited."""
    return delete_requests(changes).join(configs.select(*KEY), KEY, "left_anti")


def sequenced_changes(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Valid changes with what sequential application does to each one.

    Adds ``existed_before`` (the key had a row just before this change) and
    ``is_last`` (the key's final change).  Each key's window holds only that
    key's changes in the batch.
    """
    changes = distinct_changes(changes)
    valid = changes.where((F.col("action") != "save") | ~_has_negative_limit())
    stored = configs.select(*KEY).distinct().withColumn("_stored", F.lit(True))
    seq = Window.partitionBy(*KEY).orderBy("changed_at", "change_id")
    last = Window.partitionBy(*KEY).orderBy(F.col("changed_at").desc(), F.col("change_id").desc())
    prev = F.lag("action").over(seq)
    return valid.join(stored, KEY, "left").select(
        "*",
        F.when(prev.isNull(), F.col("_stored").isNotNull()).otherwise(prev == "save").alias("existed_before"),
        (F.row_number().over(last) == 1).alias("is_last"),
        F.max(F.col("action") == "delete").over(Window.partitionBy(*KEY)).alias("_any_delete"),
    ).drop("_stored")


def budget_change_rejections(configs: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that sequential application refuses, each with its ``reason``.

    A save with a negative limit is refused whole and creates no key; a delete
    is refused when its key has no row at that moment.
    """
    _, negative = split_saves(changes)
    unknown = sequenced_changes(configs, changes).where((F.col("action") == "delete") & ~F.col("existed_before"))
    columns = ["change_id", "action", *KEY, *LIMITS, "changed_at", "changed_by"]
    return negative.select(*columns, F.lit("negative_limit").alias("reason")).unionByName(
        unknown.select(*columns, F.lit("unknown_key").alias("reason")))


def apply_budget_changes(configs: DataFrame, changes: DataFrame, as_of: datetime | str) -> DataFrame:
    """Apply saves and deletes as if one by one in ``(changed_at, change_id)`` order.

    Only a key's final change decides its row: a final delete removes it; a
    final save updates the stored row, or inserts a fresh row when the key
    was absent or deleted earlier in the batch.
    """
    seq = sequenced_changes(configs, changes)
    final = seq.where(F.col("is_last"))
    deleted_keys = final.where(F.col("action") == "delete").select(*KEY)
    saves = final.where(F.col("action") == "save").select(
        *KEY, *LIMITS, "is_custom", F.col("_any_delete").alias("_fresh"))
    kept = configs.join(deleted_keys, KEY, "left_anti").select(*configs.columns)
    # Ids of rows deleted in this batch are never handed out again.
    return _replace(kept, saves, utc(as_of), next_id_base(configs))


def check_limits(daily, weekly, monthly) -> tuple:
    """Validate new default limits on the driver: NULL allowed, negative rejected."""
    values = []
    for name, v in (("daily", daily), ("weekly", weekly), ("monthly", monthly)):
        if v is None:
            values.append(None)
            continue
        v = Decimal(str(v)).quantize(Decimal("0.01"))
        if v < 0:
            raise ValueError(f"{name} limit must not be negative: {v}")
        values.append(v)
    return tuple(values)


def append_default(defaults: DataFrame, daily, weekly, monthly, updated_by: str | None,
                   as_of: datetime | str) -> DataFrame:
    """All default versions plus a new one with id = greatest id + 1 (1 when empty)."""
    daily, weekly, monthly = check_limits(daily, weekly, monthly)
    spark = defaults.sparkSession
    row = spark.range(1).select(
        (next_id_base(defaults) + F.lit(1)).cast("bigint").alias("id"),
        *[F.lit(v).cast(MONEY).alias(c) for c, v in zip(LIMITS, (daily, weekly, monthly))],
        F.lit(utc(as_of)).alias("updated_at"),
        F.lit(updated_by).cast("string").alias("updated_by"),
    )
    return defaults.unionByName(row)


def propagate_default(configs: DataFrame, defaults: DataFrame, as_of: datetime | str) -> DataFrame:
    """Copy the current default's limits onto every non-custom row, groups included.

    Applies even an all-NULL default; with no default nothing changes.
    """
    d = default_value(defaults)
    hit = ~F.col("is_custom") & d.isNotNull()
    return configs.select(
        "id", *KEY,
        *[F.when(hit, d[c]).otherwise(F.col(c)).cast(MONEY).alias(c) for c in LIMITS],
        "is_custom", "created_at",
        F.when(hit, F.lit(utc(as_of))).otherwise(F.col("updated_at")).alias("updated_at"),
        "created_by",
    )


def propagated_count(configs: DataFrame, defaults: DataFrame) -> Column:
    """Scalar: how many rows :func:`propagate_default` rewrites (every non-custom row)."""
    d = default_value(defaults)
    return configs.agg(F.count_if(~F.col("is_custom") & d.isNotNull()).cast("bigint")).scalar()


def enroll_requesters(requesters: DataFrame, configs: DataFrame, defaults: DataFrame,
                      as_of: datetime | str) -> DataFrame:
    """New non-custom ``user`` rows, copies of the current default, for unknown requesters.

    ``requesters`` has a ``requester`` column.  NULL and empty names are
    skipped; a name with a ``user`` row of exactly equal entity_id already
    has a budget.  Nobody is enrolled when there is no default or all its
    limits are NULL.
    """
    d = default_value(defaults)
    usable = d.isNotNull() & (d[LIMITS[0]].isNotNull() | d[LIMITS[1]].isNotNull()
                              | d[LIMITS[2]].isNotNull())
    users = configs.where(F.col("entity_type") == "user").select(F.col("entity_id").alias("requester"))
    named = requesters.select("requester").where(
        F.col("requester").isNotNull() & (F.col("requester") != "")).distinct()
    new = named.join(users, "requester", "left_anti").where(usable)
    ts = F.lit(utc(as_of))
    rows = new.select(
        F.lit("user").alias("entity_type"),
        F.col("requester").alias("entity_id"),
        *[d[c].cast(MONEY).alias(c) for c in LIMITS],
        F.lit(False).alias("is_custom"),
        ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(None).cast("string").alias("created_by"),
    )
    return with_new_ids(rows, next_id_base(configs), KEY).select(*CONFIG_COLUMNS)


def enroll_users(usage: DataFrame, configs: DataFrame, defaults: DataFrame,
                 as_of: datetime | str) -> DataFrame:
    """Enroll the requesters of the 30-day window that have no ``user`` budget row."""
    return enroll_requesters(discovered_requesters(usage, as_of), configs, defaults, as_of)


def budget_history(audit_log: DataFrame, defaults: DataFrame) -> DataFrame:
    """Which budget applied to each user at any past time, from the audit trail.

    After a saved budget, its limits apply; after a deleted or automatically
    assigned one, the default version with the greatest id at the time does.  Periods
    of one user follow each other without gaps, and neighbours differ.
    """
    actions = ("save_budget", "delete_budget", "auto_assign_budget")
    # Of entries at one time, only the last has a period of its own.
    changes = (audit_log.where(F.col("action").isin(*actions) & F.col("user_id").isNotNull())
               .groupBy("user_id", F.col("created_at").alias("since"))
               .agg(F.max_by(F.struct("action", "details"), "id").alias("entry")))
    by_user = Window.partitionBy("user_id").orderBy("since")
    saved = F.when(F.col("entry.action") == "save_budget", F.struct(F.lit("user").alias("source"), *[
        F.get_json_object("entry.details", f"$.{period}").cast(MONEY).alias(limit)
        for period, limit in zip(("daily", "weekly", "monthly"), LIMITS)]))
    periods = changes.select("user_id", "since", F.lead("since").over(by_user).alias("until"), saved.alias("own"))

    # The versions of the default are few and travel as one value.
    newest = F.max(F.struct("id", *LIMITS)).over(Window.orderBy("updated_at"))
    versions = defaults.select(F.col("updated_at").alias("since"), newest.alias("version")).distinct().select(
        "since", F.lead("since").over(Window.orderBy("since")).alias("until"),
        F.struct(F.lit("default").alias("source"), *[F.col(f"version.{c}").alias(c) for c in LIMITS]).alias("budget"))
    known = versions.agg(F.collect_list(F.struct("since", "until", "budget"))).scalar()
    first = defaults.agg(F.min("updated_at")).scalar()
    nothing = F.struct(F.lit(None).cast("timestamp").alias("since"), first.alias("until"), F.lit(None).cast(
        "struct<source:string," + ",".join(f"{c}:{MONEY.simpleString()}" for c in LIMITS) + ">").alias("budget"))
    overlaps = lambda v: ((v["until"].isNull() | (v["until"] > F.col("since")))
                          & (v["since"].isNull() | F.col("until").isNull() | (v["since"] < F.col("until"))))
    always = F.array(F.struct(F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("timestamp").alias("until"),
                              F.col("own").alias("budget")))
    parts = periods.withColumn("versions", F.concat(F.array(nothing), known)).withColumn(
        "part", F.explode(F.when(F.col("own").isNotNull(), always).otherwise(F.filter("versions", overlaps))))
    pieces = parts.select("user_id", F.greatest("since", "part.since").alias("valid_from"), F.col("part.budget").alias("budget"))
    in_order = Window.partitionBy("user_id").orderBy("valid_from")
    changed = F.col("place") == 1
    starts = (pieces.withColumns({"place": F.row_number().over(in_order), "earlier": F.lag("budget").over(in_order)})
              .where(changed | ~F.col("budget").eqNullSafe(F.col("earlier"))))
    return starts.select("user_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"),
                         "budget.source", *[f"budget.{c}" for c in LIMITS])
