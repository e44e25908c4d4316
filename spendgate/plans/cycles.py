"""The service's state-changing jobs, each run once per ``(as_of, kind)`` on a state store.

* :func:`evaluation_cycle` prices usage, stores snapshots, warns newly
  over-budget users, expires ended warnings and audits both (every 5 minutes).
* :func:`user_sync_cycle` enrolls new requesters into the default budget.
* :func:`set_default_budget` saves a default version and propagates it.
* :func:`apply_budget_changes` applies a batch of admin saves and deletes.
* :func:`cycle_replay` runs the two timers over a span of clocks.

Each job writes its tables to a new folder and records completion last (see
:class:`~spendgate.sources.state.StateStore`), so a retry with the same
``as_of`` writes nothing twice and a stopped replay resumes after the last
completed run.  The cost frame of a cycle is checkpointed to the cluster's
checkpoint folder, so the log is scanned once and lost executors do not
recompute it from the log.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendgate.functions.periods import utc, windows
from spendgate.operators import audit, cost, enforcement, policy, telemetry, warnings
from spendgate.operators.enforcement import costs_for_evaluation, merge_snapshots
from spendgate.session import new_work_dir, work_root
from spendgate.sources.state import StateStore, run_id
from spendgate.sources.usage import usage_scan


def evaluation_changes(store, costs: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """New snapshots and warnings of one evaluation, plus its audit entries (no ids yet).

    ``store`` is anything with ``read(table)``.  Suppression and expiry both
    look at the warnings as they were before this cycle.
    """
    configs, defaults = store.read("budget_configs"), store.read("default_budgets")
    old_warnings = store.read("budget_warnings")
    costs = costs_for_evaluation(costs)
    snapshots = merge_snapshots(store.read("usage_snapshots"), costs, as_of)
    # Used by both the merge and the audit, so computed once.
    new = warnings.new_warnings(costs, configs, defaults, old_warnings, as_of).checkpoint(eager=True)
    merged = warnings.expire_warnings(warnings.merge_warnings(old_warnings, new), as_of)
    expired = warnings.expired_warnings(old_warnings, as_of)
    entries = audit.add_warning_entries(new).unionByName(audit.resolve_warning_entries(expired))
    return {"usage_snapshots": snapshots, "budget_warnings": merged, "audit_entries": entries}


def evaluation_tables(store, costs: DataFrame, as_of: datetime) -> dict[str, DataFrame]:
    """New snapshots, warnings and audit rows of one evaluation from per-requester costs."""
    tables = evaluation_changes(store, costs, as_of)
    entries = tables.pop("audit_entries")
    tables["audit_log"] = audit.audit_rows(store.read("audit_log"), entries, as_of, store.audit_id_base())
    return tables


def evaluation_cycle(store: StateStore, usage: DataFrame, prices: DataFrame,
                     as_of: datetime | str) -> bool:
    """One evaluation cycle at ``as_of``; False when that cycle already completed."""
    as_of = utc(as_of)
    work_root(store.spark)

    def build(st: StateStore):
        costs = cost.user_costs(usage, prices, as_of).checkpoint(eager=True)
        return evaluation_tables(st, costs, as_of)

    return store.run(run_id(as_of, "evaluation"), "evaluation", as_of, build)


def user_sync_cycle(store: StateStore, usage: DataFrame, as_of: datetime | str) -> bool:
    """One user-sync cycle: enroll new requesters of the 30-day window, audit each."""
    as_of = utc(as_of)
    work_root(store.spark)

    def build(st: StateStore):
        configs = st.read("budget_configs")
        enrolled = policy.enroll_users(usage, configs, st.read("default_budgets"), as_of) \
            .checkpoint(eager=True)
        entries = audit.auto_assign_entries(enrolled, policy.AUTO_ASSIGN_SOURCE)
        return {
            "budget_configs": configs.unionByName(enrolled),
            "audit_log": audit.audit_rows(st.read("audit_log"), entries, as_of, st.audit_id_base()),
        }

    return store.run(run_id(as_of, "user-sync"), "user-sync", as_of, build)


def default_version(configs: DataFrame, defaults: DataFrame) -> DataFrame:
    """The current default with the number of non-custom rows it propagates to."""
    return policy.current_default(defaults).select(
        "id", *policy.LIMITS,
        policy.propagated_count(configs, defaults).alias("propagated_count"))


def set_default_budget(store: StateStore, daily, weekly, monthly, updated_by: str | None,
                       as_of: datetime | str) -> bool:
    """Append a default version, propagate it to every non-custom row, audit once."""
    as_of = utc(as_of)

    def build(st: StateStore):
        configs = st.read("budget_configs")
        defaults = policy.append_default(st.read("default_budgets"), daily, weekly, monthly,
                                         updated_by, as_of)
        version = default_version(configs, defaults)
        return {
            "default_budgets": defaults,
            "budget_configs": policy.propagate_default(configs, defaults, as_of),
            "audit_log": audit.audit_rows(st.read("audit_log"), audit.save_default_entries(version),
                                          as_of, st.audit_id_base()),
        }

    limits = "-".join("none" if v is None else str(v) for v in policy.check_limits(daily, weekly, monthly))
    return store.run(f"{run_id(as_of, 'default-budget')}-{limits}", "default-budget", as_of, build)


def apply_budget_changes(store: StateStore, changes: DataFrame, as_of: datetime | str,
                         actions: str = "all") -> bool:
    """Apply a batch of admin budget changes with validation and audit.

    ``actions`` is ``"all"`` (saves and deletes in order), ``"save"`` or
    ``"delete"``.  Repeated deliveries of a change id count once; saves with
    a negative limit are written to ``rejected_budget_changes`` and deletes
    of unknown keys to ``unknown_budget_deletes`` in the run's folder.
    """
    as_of = utc(as_of)
    if actions not in ("all", "save", "delete"):
        raise ValueError(f"unknown actions {actions!r}")

    def build(st: StateStore):
        configs, log = st.read("budget_configs"), st.read("audit_log")
        valid, rejected = policy.split_saves(changes)
        if actions == "save":
            new_configs = policy.upsert_budgets(configs, changes, as_of)
            entries = audit.save_budget_entries(policy.last_save_per_key(valid))
        elif actions == "delete":
            new_configs = policy.delete_budgets(configs, changes)
            entries = audit.delete_budget_entries(policy.removed_budgets(configs, changes))
        else:
            new_configs = policy.apply_budget_changes(configs, changes, as_of)
            seq = policy.sequenced_changes(configs, changes)
            removed = seq.where((F.col("action") == "delete") & F.col("existed_before"))
            entries = audit.save_budget_entries(valid).unionByName(
                audit.delete_budget_entries(removed))
        tables = {
            "budget_configs": new_configs,
            "audit_log": audit.audit_rows(log, entries, as_of, st.audit_id_base()),
        }
        if actions != "delete":
            tables["rejected_budget_changes"] = rejected
        if actions != "save":
            tables["unknown_budget_deletes"] = policy.unknown_deletes(configs, changes)
        return tables

    name = f"{run_id(as_of, f'budget-changes-{actions}')}-{batch_fingerprint(changes)}"
    return store.run(name, "budget-changes", as_of, build)


def batch_fingerprint(changes: DataFrame) -> str:
    """Identity of a change batch: count and hash of its distinct change ids (one small job).

    A retry of the same batch at the same clock finds its completed run; a
    different batch at the same clock is a different run.
    """
    ids = changes.select("change_id").distinct()
    n, lo, hi, h = ids.agg(F.count(F.lit(1)), F.min("change_id"), F.max("change_id"),
                           F.bit_xor(F.xxhash64("change_id"))).first()
    return f"{n}-{lo}-{hi}-{(h or 0) & 0xFFFFFFFFFFFF:x}"


def replay_clocks(start: datetime | str, end: datetime | str, step: timedelta) -> list[datetime]:
    """Clocks from ``start`` to ``end`` inclusive in steps of ``step``."""
    t, end = utc(start), utc(end)
    out = []
    while t <= end:
        out.append(t)
        t += step
    return out


def cycle_replay(store: StateStore, usage: DataFrame, prices: DataFrame,
                 start: datetime | str, end: datetime | str,
                 step: timedelta = timedelta(hours=6)) -> int:
    """Run user sync then evaluation at every clock, each on the state the last run left.

    Rows after each clock are unseen by that run.  Completed runs are
    skipped, so a restarted replay resumes where it stopped.  Returns the
    number of runs executed now.

    Where all clocks are on the hour, the log is read once and summed by hour;
    every run prices its windows from these sums.
    """
    clocks, done = replay_clocks(start, end, step), 0
    if clocks and all(t == t.replace(minute=0, second=0, microsecond=0) for t in clocks):
        needed = usage_scan(usage, windows(clocks[0]).trailing_30d, clocks[-1])
        folder = new_work_dir(store.spark, "replay-usage")
        cost.hourly_steps(needed).write.parquet(f"{folder}/hours")
        usage = store.spark.read.parquet(f"{folder}/hours")
    for t in clocks:
        done += user_sync_cycle(store, usage, t)
        done += evaluation_cycle(store, usage, prices, t)
    return done


def store_snapshots(store: StateStore, usage: DataFrame, prices: DataFrame,
                    as_of: datetime | str) -> bool:
    """Price usage at ``as_of`` and write the merged snapshots (none is ever deleted)."""
    as_of = utc(as_of)
    return store.run(run_id(as_of, "snapshots"), "snapshots", as_of, lambda st: {
        "usage_snapshots": merge_snapshots(st.read("usage_snapshots"),
                                           cost.user_costs(usage, prices, as_of), as_of)})


def publish_verdicts(store: StateStore, directory: DataFrame, as_of: datetime | str) -> bool:
    """Write the allow/deny table for every directory user from the stored state."""
    as_of = utc(as_of)
    return store.run(run_id(as_of, "verdicts"), "verdicts", as_of, lambda st: {
        "budget_verdicts": enforcement.check_budgets(
            directory, st.read("budget_configs"), st.read("default_budgets"),
            st.read("usage_snapshots"))})


def expire_and_audit(store: StateStore, as_of: datetime | str) -> bool:
    """Resolve every ended warning and audit each one."""
    as_of = utc(as_of)

    def build(st: StateStore):
        old = st.read("budget_warnings")
        entries = audit.resolve_warning_entries(warnings.expired_warnings(old, as_of))
        return {"budget_warnings": warnings.expire_warnings(old, as_of),
                "audit_log": audit.audit_rows(st.read("audit_log"), entries, as_of, st.audit_id_base())}

    return store.run(run_id(as_of, "expire-warnings"), "expire-warnings", as_of, build)


def resolve_and_audit(store: StateStore, keys: DataFrame, as_of: datetime | str) -> bool:
    """Resolve warnings by hand; audit matched rows only, with user and reason.

    The keys are part of the run's name: other keys at the same clock are
    another run, and only a retry with the same keys does nothing.
    """
    as_of = utc(as_of)

    def build(st: StateStore):
        old = st.read("budget_warnings")
        entries = audit.resolve_warning_entries(warnings.matched_keys(old, keys))
        return {"budget_warnings": warnings.resolve_warnings(old, keys, as_of),
                "audit_log": audit.audit_rows(st.read("audit_log"), entries, as_of, st.audit_id_base())}

    n, mark = keys.select("user_id", "reason").distinct().agg(
        F.count(F.lit(1)), F.bit_xor(F.xxhash64("user_id", "reason"))).first()
    name = f"{run_id(as_of, 'resolve-warnings')}-{n}-{(mark or 0) & 0xFFFFFFFFFFFF:x}"
    return store.run(name, "resolve-warnings", as_of, build)


def propagate_and_count(store: StateStore, as_of: datetime | str) -> int:
    """Apply the current default to every non-custom row; returns how many rows it rewrote."""
    as_of = utc(as_of)
    counted: list[int] = []

    def build(st: StateStore):
        configs, defaults = st.read("budget_configs"), st.read("default_budgets")
        counted.append(configs.agg(F.count_if(~F.col("is_custom"))).first()[0]
                       if defaults.limit(1).count() else 0)
        return {"budget_configs": policy.propagate_default(configs, defaults, as_of)}

    store.run(run_id(as_of, "propagate-default"), "propagate-default", as_of, build)
    return counted[0] if counted else 0


def store_session_mappings(store: StateStore, registrations: DataFrame, batch: str) -> bool:
    """Merge a batch of registrations into the stored session mapping.

    ``batch`` names the registrations (for example their landing file), so
    merging the same batch again is skipped; merging is idempotent anyway.
    """
    return store.run(f"sessions-{batch}", "sessions", None, lambda st: {
        "session_mappings": telemetry.merge_sessions(st.read("session_mappings"), registrations)})
