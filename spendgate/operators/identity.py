"""Administrators and per-viewer report filtering."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.functions.limits import violations
from spendgate.operators.policy import LIMITS, effective_budgets
from spendgate.schemas import COST

ADMIN_GROUP = "admins"
"""Members of this group are always administrators."""


def parse_admin_groups(text: str | None) -> list[str]:
    """Comma-separated group names, trimmed, empty entries dropped."""
    return [g.strip() for g in (text or "").split(",") if g.strip()]


def flag_admins(directory: DataFrame, admin_groups: str | list[str] = "finops-admins") -> DataFrame:
    """Per directory email: whether the user is in ``admins`` or a configured admin group.

    NULL or empty group lists mean not an administrator.
    """
    groups = parse_admin_groups(admin_groups) if isinstance(admin_groups, str) else list(admin_groups)
    wanted = F.array(*[F.lit(g) for g in [ADMIN_GROUP, *groups]])
    is_admin = F.coalesce(F.exists("groups", lambda g: F.array_contains(wanted, g)), F.lit(False))
    return directory.select("email", is_admin.alias("is_admin"))


def visible_rows(report: DataFrame, directory: DataFrame, viewer: str,
                 admin_groups: str | list[str] = "finops-admins",
                 user_col: str = "requester") -> DataFrame:
    """Rows of a report that ``viewer`` may see: all for an administrator, else their own.

    The viewer's admin flag is a one-value scalar subquery.  This is a
    report filter, not a security boundary.
    """
    admin = flag_admins(directory, admin_groups).where(F.col("email") == F.lit(viewer)) \
        .agg(F.coalesce(F.max(F.col("is_admin").cast("int")), F.lit(0))).scalar()
    return report.where((admin == 1) | (F.col(user_col) == F.lit(viewer)))


def spelling_key(name: Column | str) -> Column:
    """What spellings of one name share: composed Unicode, no outer white space, lower case."""
    @F.udf("string", useArrow=True)
    def key(text):
        return None if text is None else unicodedata.normalize("NFC", text).strip().lower()

    name = F.col(name) if isinstance(name, str) else name
    plain = F.lower(F.btrim(name, F.lit(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f")))
    # Only names beyond ASCII have to leave the JVM.
    return F.coalesce(key(F.when(name.rlike(r"[^\x00-\x7F]"), name)), plain)


def split_identities(directory: DataFrame, costs: DataFrame, configs: DataFrame,
                     defaults: DataFrame) -> DataFrame:
    """Directory users whose requests are also logged under other spellings of their email.

    ``costs`` has one row per requester.  ``hidden_reason`` is the first limit
    that the combined spend breaks while the spend under the email itself
    breaks none: the split lets the user past their budget.
    """
    dollars = ["dollar_cost_1d", "dollar_cost_7d", "dollar_cost_30d"]
    costs = costs.where("requester is not null").select("requester", *dollars)
    emails = directory.select("email")
    other = (costs.join(emails, F.col("requester") == F.col("email"), "left_anti")
             .withColumn("key", spelling_key("requester")))
    found = (emails.withColumn("key", spelling_key("email")).join(other, "key").groupBy("email").agg(
        F.sort_array(F.collect_list("requester")).alias("other_spellings"),
        *[F.sum(c).alias(f"other_{c}") for c in dollars]))
    own = [F.coalesce(c, F.lit(0)).cast(COST) for c in dollars]
    named = (found.join(costs, F.col("email") == F.col("requester"), "left")
             .select("email", "other_spellings", *[x.alias(c.replace("dollar", "own")) for x, c in zip(own, dollars)],
                     *[(x + F.col(f"other_{c}")).cast(COST).alias(c.replace("dollar", "combined"))
                       for x, c in zip(own, dollars)]))
    budgets = effective_budgets(named, configs, defaults).select("email", *LIMITS)
    limits = tuple(F.col(c) for c in LIMITS)
    broken = lambda kind: violations(limits, tuple(F.col(f"{kind}_cost_{w}") for w in ("1d", "7d", "30d")))
    reason = F.when(F.size(broken("own")) == 0, F.try_element_at(broken("combined"), F.lit(1))["reason"])
    return named.join(budgets, "email", "left").withColumn("hidden_reason", reason).drop(*LIMITS)
