"""Budget warnings: raise, upsert, list, expire and resolve.

The warnings table is keyed by ``(user_id, reason)``.  Any active warning of
a user suppresses new ones, whatever its reason or expiry, and only expiry
(or a hand resolve) deactivates a warning; falling back under budget does not.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.functions.ids import next_id_base, with_new_ids
from spendgate.functions.limits import violations
from spendgate.functions.periods import REASON_PERIOD, period_expiry, utc
from spendgate.operators.cost import WINDOW_LABELS
from spendgate.operators.enforcement import costs_for_evaluation
from spendgate.operators.policy import LIMITS, effective_budgets
from spendgate.schemas import MONEY, WARNINGS

WARNING_COLUMNS = [f.name for f in WARNINGS.fields]
KEY = ["user_id", "reason"]


def new_warnings(costs: DataFrame, configs: DataFrame, defaults: DataFrame,
                 warnings: DataFrame, as_of: datetime | str) -> DataFrame:
    """One warning per over-budget costed user who has no active warning.

    The reason is the first broken of daily, weekly, monthly; the warning
    expires at 00:00 UTC after the period containing ``as_of``.
    """
    as_of = utc(as_of)
    c = costs_for_evaluation(costs)
    budgets = effective_budgets(c.select(F.col("requester").alias("email")), configs, defaults)
    j = c.join(budgets, F.col("requester") == F.col("email"))
    spends = tuple(F.col(f"dollar_cost_{w}") for w in WINDOW_LABELS)
    first = F.get(violations(tuple(F.col(x) for x in LIMITS), spends), 0)
    over = j.select(F.col("requester").alias("user_id"), first.alias("_v")).where(F.col("_v").isNotNull())
    active = warnings.where(F.col("is_active")).select("user_id").distinct()
    fresh = over.join(active, "user_id", "left_anti")
    expiry = F.lit(None).cast("timestamp")
    for reason, period in reversed(list(REASON_PERIOD.items())):
        expiry = F.when(F.col("_v.reason") == reason, F.lit(period_expiry(period, as_of))).otherwise(expiry)
    return fresh.select(
        "user_id",
        F.col("_v.reason").alias("reason"),
        F.col("_v.usage").cast(MONEY).alias("dollar_usage"),
        F.col("_v.limit").cast(MONEY).alias("dollar_limit"),
        F.lit(as_of).alias("enforced_at"),
        expiry.alias("expires_at"),
    )


def merge_warnings(warnings: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new warnings on ``(user_id, reason)``.

    A matched row takes the new amounts, ``enforced_at`` and ``expires_at``
    and becomes active again, keeping its id and even an old
    ``resolved_at``.  A new key is inserted active with a new id.
    """
    n = new.select(*KEY, *[F.col(c).alias(f"_n_{c}") for c in
                           ("dollar_usage", "dollar_limit", "enforced_at", "expires_at")],
                   F.lit(True).alias("_new"))
    j = warnings.withColumn("_old", F.lit(True)).join(n, KEY, "full_outer")
    has_new, has_old = F.col("_new").isNotNull(), F.col("_old").isNotNull()

    def pick(c):
        return F.when(has_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)

    kept = j.where(has_old).select(
        "id", *KEY, pick("dollar_usage"), pick("dollar_limit"), pick("enforced_at"),
        pick("expires_at"), "resolved_at",
        F.when(has_new, F.lit(True)).otherwise(F.col("is_active")).alias("is_active"))
    added = j.where(~has_old).select(
        *KEY, F.col("_n_dollar_usage").alias("dollar_usage"),
        F.col("_n_dollar_limit").alias("dollar_limit"),
        F.col("_n_enforced_at").alias("enforced_at"), F.col("_n_expires_at").alias("expires_at"),
        F.lit(None).cast("timestamp").alias("resolved_at"), F.lit(True).alias("is_active"))
    added = with_new_ids(added, next_id_base(warnings), KEY)
    return kept.unionByName(added).select(*WARNING_COLUMNS)


def active_warnings(warnings: DataFrame, users: DataFrame | Iterable[str] | None = None,
                    user_col: str = "user_id") -> DataFrame:
    """Active warnings, expired or not, optionally only for the given exact user ids."""
    active = warnings.where(F.col("is_active"))
    if users is None:
        return active
    if isinstance(users, DataFrame):
        return active.join(users.select(F.col(user_col).alias("user_id")).distinct(), "user_id",
                           "left_semi").select(*warnings.columns)
    return active.where(F.col("user_id").isin(list(users)))


def _is_expired(as_of: datetime):
    return F.col("is_active") & (F.col("expires_at") <= F.lit(as_of))


def expired_warnings(warnings: DataFrame, as_of: datetime | str) -> DataFrame:
    """Active rows whose period has ended by ``as_of``."""
    return warnings.where(_is_expired(utc(as_of)))


def expire_warnings(warnings: DataFrame, as_of: datetime | str) -> DataFrame:
    """Deactivate every active warning with ``expires_at <= as_of``, stamping ``resolved_at``."""
    as_of = utc(as_of)
    hit = _is_expired(as_of)
    return warnings.select(
        *[c for c in WARNING_COLUMNS if c not in ("resolved_at", "is_active")],
        F.when(hit, F.lit(as_of)).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    ).select(*WARNING_COLUMNS)


def resolve_warnings(warnings: DataFrame, keys: DataFrame, as_of: datetime | str) -> DataFrame:
    """Resolve the rows named by exact ``(user_id, reason)`` keys, even inactive ones.

    Unknown keys change nothing.  Budget checks never read warnings, so this
    unblocks nobody; a later cycle warns again if the user is still over.
    """
    as_of = utc(as_of)
    marked = keys.select(*KEY).distinct().withColumn("_hit", F.lit(True))
    j = warnings.join(marked, KEY, "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[c for c in WARNING_COLUMNS if c not in ("resolved_at", "is_active")],
        F.when(hit, F.lit(as_of)).otherwise(F.col("resolved_at")).alias("resolved_at"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
    ).select(*WARNING_COLUMNS)


def matched_keys(warnings: DataFrame, keys: DataFrame) -> DataFrame:
    """Stored rows a hand resolve touches (audited); unknown keys are not."""
    return warnings.join(keys.select(*KEY).distinct(), KEY, "left_semi").select(*warnings.columns)
