"""Batch jobs over a data folder: each reads the tables it needs and returns a DataFrame.

Every function here takes ``(spark, data_dir)`` plus keyword parameters and
reads the service's tables from ``data_dir`` (one Parquet dataset per table,
named as in :mod:`spendgate.schemas`).  ``as_of`` is the single clock of a
run; it defaults to :data:`DEFAULT_AS_OF`, the clock at which the bundled
state tables were dumped, so that reruns are reproducible.  Jobs that change
state write it under the cluster's checkpoint folder and return the new table.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgate.operators import (audit, backtest, cost, enforcement, identity, policy, reports, spend,
                                 summaries, telemetry, warnings)
from spendgate.plans import cycles, ingest
from spendgate.schemas import STATE_TABLES
from spendgate.session import new_work_dir
from spendgate.sources import otel as otel_source
from spendgate.sources import prices as prices_source
from spendgate.sources import usage as usage_source
from spendgate.sources.state import APPEND_ONLY, StateStore
from spendgate.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

DEFAULT_AS_OF = datetime(2026, 11, 26, 12, 0, tzinfo=timezone.utc)
"""Default evaluation clock: just after the bundled state dump (11:55 UTC)."""

DEFAULT_SINCE = datetime(2026, 10, 27, 0, 0, tzinfo=timezone.utc)
"""Default lower bound of a raw log scan: the start of the 30-day window at the default clock."""

DEFAULT_REPLAY_END = datetime(2026, 12, 1, 0, 0, tzinfo=timezone.utc)
"""Default end of a replay: the end of the bundled log."""

DEFAULT_LIMITS = (Decimal("6.00"), Decimal("25.00"), Decimal("75.00"))
"""Default daily, weekly and monthly limits of a new default budget version."""

DEFAULT_ADMIN = "budget.admin@acme.example"
"""Default author of a saved default budget."""

DEFAULT_ADMIN_GROUPS = "finops-admins"
"""Groups whose members are administrators, besides ``admins``."""

DEFAULT_VIEWER = "tarn.ovelle@acme.example"
"""Default viewer of a filtered report."""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- cost -------------------------------------------------------------------

def user_costs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-requester spend, tokens and requests for 1d, 7d and 30d windows."""
    return cost.user_costs(_t(spark, data_dir, "request_log"),
                           _t(spark, data_dir, "endpoint_prices"), as_of)


def windowed_usage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost.windowed_usage(_t(spark, data_dir, "request_log"), as_of)


def price_usage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost.price_usage(cost.windowed_usage(_t(spark, data_dir, "request_log"), as_of),
                            _t(spark, data_dir, "endpoint_prices"))


def combined_user_costs(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost.combined_user_costs(_t(spark, data_dir, "request_log"),
                                    _t(spark, data_dir, "fallback_log"),
                                    _t(spark, data_dir, "endpoint_prices"), as_of)


def unpriced_endpoints(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cost.unpriced_endpoints(_t(spark, data_dir, "request_log"),
                                   _t(spark, data_dir, "endpoint_prices"), as_of)


def daily_user_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.daily_user_endpoint_totals(_t(spark, data_dir, "request_log"))


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.period_bounds(_t(spark, data_dir, "request_log"))


# --- sources ------------------------------------------------------------------

def usage_scan(spark: SparkSession, data_dir: str, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Request log rows with ``since <= event_time <= as_of``."""
    return usage_source.usage_scan(_t(spark, data_dir, "request_log"), since, as_of)


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices_source.price_table(_t(spark, data_dir, "endpoint_prices"))


def otel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The telemetry table, created empty if no exporter has written to it yet."""
    return otel_source.otel_table(spark, table_path(data_dir, "otel_metrics"))


def hourly_user_endpoint_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.hourly_user_endpoint_totals(_t(spark, data_dir, "request_log"))


def monthly_group_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost.monthly_group_spend(*[_t(spark, data_dir, name) for name in (
        "request_log", "endpoint_prices", "user_directory")])


def split_identities(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Users logged under several spellings, and whom that lets past their budget."""
    return identity.split_identities(
        _t(spark, data_dir, "user_directory"), user_costs(spark, data_dir, as_of),
        _t(spark, data_dir, "budget_configs"), _t(spark, data_dir, "default_budgets"))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_source.quarantined_rows(_t(spark, data_dir, "request_loads"),
                                         _t(spark, data_dir, "fallback_loads"))


def budget_change_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.budget_change_rejections(_t(spark, data_dir, "budget_configs"),
                                           _t(spark, data_dir, "budget_changes"))


def adapt_fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_source.adapt_fallback_usage(_t(spark, data_dir, "fallback_log"))


def estimate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_source.estimate_tokens(_t(spark, data_dir, "fallback_log"))


def state_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the six state tables after one round trip through a state store.

    The tables are read from ``data_dir`` with their declared schemas (an
    absent one reads as empty), written as one run of a new state location
    and read back from it.
    """
    store = _store(spark, data_dir, "state")
    store.run("seed", "seed", DEFAULT_AS_OF, _copy_state)
    counts = [store.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), "row_count") for t in STATE_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _copy_state(store: StateStore) -> dict[str, DataFrame]:
    """All six state tables as one run; append-only tables add no rows of their own."""
    return {t: store.seed(t).limit(0) if t in APPEND_ONLY else store.read(t) for t in STATE_TABLES}


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request log into a new date-partitioned usage table and read it back."""
    table = ingest.UsageTable(spark, new_work_dir(spark, "usage-table"))
    table.load_request_log(table_path(data_dir, "request_log"))
    return table.read()


def ingest_fallback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fallback log beside the request log in a new usage table; return its rows."""
    table = ingest.UsageTable(spark, new_work_dir(spark, "usage-table"))
    table.load_fallback_log(table_path(data_dir, "fallback_log"))
    return table.read_fallback()


# --- reports ------------------------------------------------------------------

def discover_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.discover_users(_t(spark, data_dir, "request_log"), as_of)


def list_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.list_users(user_costs(spark, data_dir, as_of))


def top_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    return reports.top_users(_t(spark, data_dir, "request_log"), as_of, n)


def endpoint_breakdown(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.endpoint_breakdown(_t(spark, data_dir, "request_log"), as_of)


def daily_history(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                  users=None) -> DataFrame:
    return reports.daily_history(_t(spark, data_dir, "request_log"), as_of, days, users)


def history_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return reports.history_summary(reports.daily_rows(_t(spark, data_dir, "request_log"), as_of, days))


def overview_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.overview_metrics(user_costs(spark, data_dir, as_of))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_users(_t(spark, data_dir, "request_log"))


def audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_activity(_t(spark, data_dir, "audit_log"))


def recent_audit(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return audit.recent_audit(_t(spark, data_dir, "audit_log"), limit)


# --- budget policy ------------------------------------------------------------

def current_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.current_default(_t(spark, data_dir, "default_budgets"))


def effective_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.effective_budgets(_t(spark, data_dir, "user_directory"),
                                    _t(spark, data_dir, "budget_configs"),
                                    _t(spark, data_dir, "default_budgets"))


def list_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.list_budgets(_t(spark, data_dir, "budget_configs"))


def append_default(spark: SparkSession, data_dir: str, daily=DEFAULT_LIMITS[0],
                   weekly=DEFAULT_LIMITS[1], monthly=DEFAULT_LIMITS[2],
                   updated_by=DEFAULT_ADMIN, as_of=DEFAULT_AS_OF) -> DataFrame:
    return policy.append_default(_t(spark, data_dir, "default_budgets"), daily, weekly, monthly,
                                 updated_by, as_of)


def propagate_default(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Copy the current default onto every non-custom row, write the configs, log the count."""
    store = _store(spark, data_dir, "propagate-default")
    changed = cycles.propagate_and_count(store, as_of)
    log.info("propagated the current default to %d non-custom budget rows", changed)
    return store.read("budget_configs")


def enroll_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enroll new requesters (appended to the configs, each audited); returns the new rows."""
    store = _store(spark, data_dir, "enroll")
    cycles.user_sync_cycle(store, _t(spark, data_dir, "request_log"), as_of)
    before = _t(spark, data_dir, "budget_configs").select("entity_type", "entity_id")
    after = store.read("budget_configs")
    return after.join(before, ["entity_type", "entity_id"], "left_anti").select(*after.columns)


def _changes_job(spark, data_dir, as_of, actions):
    store = _store(spark, data_dir, "budget-changes")
    cycles.apply_budget_changes(store, _t(spark, data_dir, "budget_changes"), as_of, actions)
    return store.read("budget_configs")


def upsert_budgets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the batch's saves to the stored configs (audited) and return the new table."""
    return _changes_job(spark, data_dir, as_of, "save")


def delete_budgets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the batch's deletes to the stored configs (audited) and return the new table."""
    return _changes_job(spark, data_dir, as_of, "delete")


def apply_budget_changes(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Apply the whole batch of saves and deletes in order and return the new configs."""
    return _changes_job(spark, data_dir, as_of, "all")


def set_default_budget(spark: SparkSession, data_dir: str, daily=DEFAULT_LIMITS[0],
                       weekly=DEFAULT_LIMITS[1], monthly=DEFAULT_LIMITS[2],
                       updated_by=DEFAULT_ADMIN, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Save a new default, propagate it and audit once; returns the version and count."""
    store = _store(spark, data_dir, "default-budget")
    before = store.read("budget_configs")
    cycles.set_default_budget(store, daily, weekly, monthly, updated_by, as_of)
    return cycles.default_version(before, store.read("default_budgets"))


def backtest_budgets(spark: SparkSession, data_dir: str, daily=DEFAULT_LIMITS[0], weekly=DEFAULT_LIMITS[1],
                     monthly=DEFAULT_LIMITS[2]) -> DataFrame:
    """Whom a new default budget would have stopped, over the whole log."""
    return backtest.backtest_budgets(*[_t(spark, data_dir, name) for name in (
        "request_log", "endpoint_prices", "budget_configs")], daily, weekly, monthly)


# --- spend over the whole log -------------------------------------------------

def _usage_and_prices(spark, data_dir):
    return _t(spark, data_dir, "request_log"), _t(spark, data_dir, "endpoint_prices")


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.spend_rollup(*_usage_and_prices(spark, data_dir))


def spend_spikes(spark: SparkSession, data_dir: str, factor=3, min_cost=Decimal("5.00")) -> DataFrame:
    return spend.spend_spikes(*_usage_and_prices(spark, data_dir), factor, min_cost)


def usage_sessions(spark: SparkSession, data_dir: str, pause=timedelta(minutes=30)) -> DataFrame:
    return spend.usage_sessions(*_usage_and_prices(spark, data_dir), pause)


def monthly_endpoint_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return spend.monthly_endpoint_forecast(*_usage_and_prices(spark, data_dir), as_of)


def late_usage_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post the corrections of every delivery to a new table, one delivery after the other; return the table."""
    usage, prices = _usage_and_prices(spark, data_dir)
    deliveries, root = _t(spark, data_dir, "request_loads"), new_work_dir(spark, "adjustments")
    ingest.post_adjustments(root, usage, deliveries, prices)
    return ingest.posted_adjustments(spark, root)


def active_users_any_window(spark: SparkSession, data_dir: str, spans=(7, 30)) -> DataFrame:
    """Distinct users of any span of days, from stored summaries of each day."""
    stored = _stored(spark, summaries.daily_active_summaries(_t(spark, data_dir, "request_log")), "active-users")
    return summaries.active_users_any_window(stored, spans)


def request_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of request sizes per endpoint and month, from stored summaries."""
    stored = _stored(spark, summaries.request_size_summaries(_t(spark, data_dir, "request_log")), "request-sizes")
    return summaries.request_size_quantiles(stored, "endpoint_name", "usage_month")


def _stored(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    folder = new_work_dir(spark, label)
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def budget_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy.budget_history(_t(spark, data_dir, "audit_log"), _t(spark, data_dir, "default_budgets"))


# --- enforcement and warnings --------------------------------------------------

def _enforcement_inputs(spark, data_dir):
    return (_t(spark, data_dir, "user_directory"), _t(spark, data_dir, "budget_configs"),
            _t(spark, data_dir, "default_budgets"), _t(spark, data_dir, "usage_snapshots"))


def merge_snapshots(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Price usage at ``as_of``, write the merged snapshots and return them."""
    store = _store(spark, data_dir, "snapshots")
    cycles.store_snapshots(store, _t(spark, data_dir, "request_log"),
                           _t(spark, data_dir, "endpoint_prices"), as_of)
    return store.read("usage_snapshots")


def snapshot_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.snapshot_lookup(_t(spark, data_dir, "usage_snapshots"),
                                       _t(spark, data_dir, "user_directory"))


def budget_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.budget_violations(_t(spark, data_dir, "usage_snapshots"),
                                         _t(spark, data_dir, "budget_configs"),
                                         _t(spark, data_dir, "default_budgets"))


def check_budgets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Publish the allow/deny table for every directory user and return it."""
    store = _store(spark, data_dir, "verdicts")
    cycles.publish_verdicts(store, _t(spark, data_dir, "user_directory"), as_of)
    return store.read("budget_verdicts")


def budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.budget_status(*_enforcement_inputs(spark, data_dir))


def budget_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.budget_utilization(budget_status(spark, data_dir))


def verdict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enforcement.verdict_summary(*_enforcement_inputs(spark, data_dir))


def stale_blocked_users(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enforcement.stale_blocked_users(*_enforcement_inputs(spark, data_dir),
                                           _t(spark, data_dir, "request_log"), as_of)


def user_detail_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return enforcement.user_detail_report(*_enforcement_inputs(spark, data_dir),
                                          _t(spark, data_dir, "request_log"), as_of)


def new_warnings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return warnings.new_warnings(user_costs(spark, data_dir, as_of),
                                 _t(spark, data_dir, "budget_configs"),
                                 _t(spark, data_dir, "default_budgets"),
                                 _t(spark, data_dir, "budget_warnings"), as_of)


def merge_warnings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return warnings.merge_warnings(_t(spark, data_dir, "budget_warnings"),
                                   new_warnings(spark, data_dir, as_of))


def active_warnings(spark: SparkSession, data_dir: str, users=None) -> DataFrame:
    return warnings.active_warnings(_t(spark, data_dir, "budget_warnings"), users)


def expire_warnings(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resolve every ended warning (each audited), write the table and return it."""
    store = _store(spark, data_dir, "expire")
    cycles.expire_and_audit(store, as_of)
    return store.read("budget_warnings")


def resolve_warnings(spark: SparkSession, data_dir: str, keys=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Resolve warnings by ``(user_id, reason)``; by default every monthly-limit warning."""
    stored = _t(spark, data_dir, "budget_warnings")
    if keys is None:
        keys = stored.where(F.col("reason") == "monthly_limit").select("user_id", "reason")
    store = _store(spark, data_dir, "resolve")
    cycles.resolve_and_audit(store, keys, as_of)
    return store.read("budget_warnings")


def append_audit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The audit trail plus one add_warning entry per new warning at ``as_of``."""
    return audit.append_audit(_t(spark, data_dir, "audit_log"),
                              audit.add_warning_entries(new_warnings(spark, data_dir, as_of)), as_of)


# --- cycles -------------------------------------------------------------------

def _store(spark: SparkSession, data_dir: str, label: str) -> StateStore:
    return StateStore(spark, new_work_dir(spark, label), seed_dir=data_dir)


def evaluation_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run one evaluation cycle on a new state location seeded from ``data_dir``."""
    store = _store(spark, data_dir, "evaluation")
    cycles.evaluation_cycle(store, _t(spark, data_dir, "request_log"),
                            _t(spark, data_dir, "endpoint_prices"), as_of)
    return store.read("budget_warnings")


def user_sync_cycle(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run one user-sync cycle on a new state location seeded from ``data_dir``."""
    store = _store(spark, data_dir, "user-sync")
    cycles.user_sync_cycle(store, _t(spark, data_dir, "request_log"), as_of)
    return store.read("budget_configs")


def cycle_replay(spark: SparkSession, data_dir: str, start=DEFAULT_AS_OF,
                 end=DEFAULT_REPLAY_END, step=timedelta(hours=6)) -> DataFrame:
    """Replay user sync and evaluation every ``step`` from ``start`` to ``end``."""
    store = _store(spark, data_dir, "replay")
    cycles.cycle_replay(store, _t(spark, data_dir, "request_log"),
                        _t(spark, data_dir, "endpoint_prices"), start, end, step)
    return store.read("budget_warnings")


# --- sessions and telemetry -----------------------------------------------------

def merge_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the registrations into the stored session mapping (empty if absent); write it."""
    store = _store(spark, data_dir, "sessions")
    cycles.store_session_mappings(store, _t(spark, data_dir, "session_registrations"),
                                  "session_registrations")
    return store.read("session_mappings")


def session_owner_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.session_owner_conflicts(_t(spark, data_dir, "session_registrations"))


def otel_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.otel_points(_t(spark, data_dir, "otel_metrics"))


def attribute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.attribute_metrics(_t(spark, data_dir, "otel_metrics"),
                                       _t(spark, data_dir, "session_registrations"))


def owner_at_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.owner_at_time_metrics(_t(spark, data_dir, "otel_metrics"),
                                           _t(spark, data_dir, "session_registrations"))


def unmapped_otel_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.unmapped_otel_points(_t(spark, data_dir, "otel_metrics"),
                                          _t(spark, data_dir, "session_registrations"))


def otel_histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.otel_histogram_quantiles(_t(spark, data_dir, "otel_metrics"),
                                              _t(spark, data_dir, "session_registrations"))


def otel_cost_reconciliation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             metric: str = "cli.cost.usage") -> DataFrame:
    return telemetry.otel_cost_reconciliation(_t(spark, data_dir, "otel_metrics"),
                                              _t(spark, data_dir, "session_registrations"),
                                              user_costs(spark, data_dir, as_of), as_of, metric)


# --- identity -------------------------------------------------------------------

def flag_admins(spark: SparkSession, data_dir: str, admin_groups: str = DEFAULT_ADMIN_GROUPS) -> DataFrame:
    return identity.flag_admins(_t(spark, data_dir, "user_directory"), admin_groups)


def visible_rows(spark: SparkSession, data_dir: str, viewer: str = DEFAULT_VIEWER,
                 admin_groups: str = DEFAULT_ADMIN_GROUPS, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The daily history report as ``viewer`` may see it."""
    return identity.visible_rows(daily_history(spark, data_dir, as_of),
                                 _t(spark, data_dir, "user_directory"), viewer, admin_groups)
