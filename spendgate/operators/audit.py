"""The append-only audit trail.

Entries are built as ``(action, user_id, details)`` rows, with ``details`` a
JSON object whose keys depend on the action, and appended with a new id and
``created_at = as_of``:

============================  ===========  ==========================================
action                        user_id      details keys
============================  ===========  ==========================================
``add_warning``               the user     reason, usage, limit
``resolve_warning``           the user     reason
``auto_assign_budget``        the user     source
``save_budget``               the user     daily, weekly, monthly
``delete_budget``             the user     (NULL details)
``save_default_budget``       NULL         daily, weekly, monthly, propagated_count
============================  ===========  ==========================================
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendgate.functions.ids import next_id_base, with_new_ids
from spendgate.functions.periods import utc
from spendgate.schemas import AUDIT_LOG

AUDIT_COLUMNS = [f.name for f in AUDIT_LOG.fields]
ENTRY_COLUMNS = ["action", "user_id", "details"]


def details_json(**fields: Column) -> Column:
    """A JSON object of the given fields, keeping NULL values as ``null``."""
    return F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                     {"ignoreNullFields": "false"})


def _money(c: str) -> Column:
    return F.col(c).cast("double")


def entries(df: DataFrame, action: str, user: Column | None, details: Column | None) -> DataFrame:
    return df.select(
        F.lit(action).alias("action"),
        (user if user is not None else F.lit(None)).cast("string").alias("user_id"),
        (details if details is not None else F.lit(None)).cast("string").alias("details"),
    )


def add_warning_entries(new_warnings: DataFrame) -> DataFrame:
    return entries(new_warnings, "add_warning", F.col("user_id"),
                   details_json(reason=F.col("reason"), usage=_money("dollar_usage"),
                                limit=_money("dollar_limit")))


def resolve_warning_entries(resolved: DataFrame) -> DataFrame:
    return entries(resolved, "resolve_warning", F.col("user_id"),
                   details_json(reason=F.col("reason")))


def auto_assign_entries(enrolled: DataFrame, source: str) -> DataFrame:
    return entries(enrolled, "auto_assign_budget", F.col("entity_id"),
                   details_json(source=F.lit(source)))


def save_budget_entries(saved: DataFrame) -> DataFrame:
    return entries(saved, "save_budget", F.col("entity_id"),
                   details_json(daily=_money("daily_dollar_limit"),
                                weekly=_money("weekly_dollar_limit"),
                                monthly=_money("monthly_dollar_limit")))


def delete_budget_entries(removed: DataFrame) -> DataFrame:
    return entries(removed, "delete_budget", F.col("entity_id"), None)


def save_default_entries(version: DataFrame) -> DataFrame:
    """``version`` has the three limits and ``propagated_count``."""
    return entries(version, "save_default_budget", None,
                   details_json(daily=_money("daily_dollar_limit"),
                                weekly=_money("weekly_dollar_limit"),
                                monthly=_money("monthly_dollar_limit"),
                                propagated_count=F.col("propagated_count")))


def audit_rows(log: DataFrame, new_entries: DataFrame, as_of: datetime | str,
               id_base: Column | None = None) -> DataFrame:
    """The entries as audit rows: new unique ids above the log's, ``created_at = as_of``.

    ``id_base`` is the greatest id in use when the caller knows it; otherwise
    it is read from ``log``.
    """
    rows = new_entries.select(*ENTRY_COLUMNS).withColumn("created_at", F.lit(utc(as_of)))
    base = id_base if id_base is not None else next_id_base(log)
    return with_new_ids(rows, base, ENTRY_COLUMNS).select(*AUDIT_COLUMNS)


def append_audit(log: DataFrame, new_entries: DataFrame, as_of: datetime | str) -> DataFrame:
    """The log plus the entries, each with a new unique id and ``created_at = as_of``."""
    return log.select(*AUDIT_COLUMNS).unionByName(audit_rows(log, new_entries, as_of))


def recent_audit(log: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` newest entries, newest first (ties: greater id first)."""
    return log.orderBy(F.col("created_at").desc(), F.col("id").desc()).limit(limit)
