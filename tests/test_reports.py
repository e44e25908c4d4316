"""Reports over small tables built here, with results worked out by hand.

All names, emails and amounts below are made up for the tests.  A million input
tokens cost $5.00 on ep-a and $3.00 on ep-b, a million output tokens $25.00 and $15.00.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

from spendgate.operators import audit, cost, enforcement, policy, reports, spend, telemetry, warnings
from spendgate.plans.cycles import cycle_replay
from spendgate.sources.usage import adapt_fallback_usage
from tests.test_semantics import AS_OF, PRICES, table, ts, usage_row

M = 1_000_000


def rows(df):
    return [tuple(row) for row in df.collect()]


def budget(who, daily=None, weekly=None, monthly=None, custom=True, kind="user", id=1):
    return {"id": id, "entity_type": kind, "entity_id": who, "daily_dollar_limit": daily, "weekly_dollar_limit": weekly,
            "monthly_dollar_limit": monthly, "is_custom": custom, "created_at": AS_OF, "updated_at": AS_OF}


def default(id, daily=None, weekly=None, monthly=None):
    return {"id": id, "daily_dollar_limit": daily, "weekly_dollar_limit": weekly, "monthly_dollar_limit": monthly,
            "updated_at": AS_OF}


def snapshot(who, day=None, week=None, month=None, at=AS_OF, id=1):
    return {"id": id, "user_id": who, "dollar_cost_1d": day, "dollar_cost_7d": week, "dollar_cost_30d": month,
            "updated_at": at}


# --- usage ------------------------------------------------------------------------

def test_endpoints_of_the_month_largest_first(spark):
    log = table(spark, "request_log", [
        usage_row("u", "ep-a", ts(2026, 11, 1), 10), usage_row("u", "ep-a", ts(2026, 10, 31, 23, 59, 59), 99),
        usage_row(None, "ep-b", AS_OF, 20, 10), usage_row("u", "EP-A", ts(2026, 11, 2), None),
        usage_row("u", "ep-b", AS_OF + timedelta(microseconds=1), 99)])
    assert rows(reports.endpoint_breakdown(log, AS_OF)) == [("ep-b", 30, 1), ("ep-a", 10, 1), ("EP-A", None, 1)]


def test_fallback_requests_count_but_cost_nothing(spark):
    log = table(spark, "request_log", [usage_row("u", "ep-a", AS_OF, M)])
    fallback = table(spark, "fallback_log", [
        {"requester": "u", "request_time": AS_OF, "input_token_count": 5, "output_token_count": 7},
        {"requester": "v", "request_time": AS_OF, "input_token_count": None, "output_token_count": 7}])
    assert [(r.requester, r.endpoint_name, r.input_tokens, r.output_tokens, r.total_tokens)
            for r in adapt_fallback_usage(fallback).orderBy("requester").collect()] == [
        ("u", None, 5, 7, 12), ("v", None, None, 7, None)]
    found = cost.combined_user_costs(log, fallback, table(spark, "endpoint_prices", PRICES), AS_OF)
    assert {(r.requester, r.dollar_cost_1d, r.total_tokens_1d, r.request_count_1d) for r in found.collect()} == {
        ("u", D("5.00"), M + 12, 2), ("v", D("0.00"), None, 1)}


def test_hourly_steps_give_the_windows_of_the_log_at_every_hour(spark):
    times = [ts(2026, 10, 27), ts(2026, 11, 23), ts(2026, 11, 26), ts(2026, 11, 26, 11, 59, 59, 999999), AS_OF,
             AS_OF + timedelta(microseconds=1), ts(2026, 11, 26, 13)]
    log = table(spark, "request_log", [usage_row(who, "ep-a", t, 10 ** i, None if who == "n" else 1)
                                       for i, t in enumerate(times) for who in ("u", "n", None)] * 2)
    steps = cost.hourly_steps(log)
    for hour in (0, 11, 12, 13, 14):
        at = ts(2026, 11, 26, hour)
        want = cost.windowed_usage(log, at)
        assert set(rows(cost.windowed_usage(steps, at).select(*want.columns))) == set(rows(want))


def test_a_replay_runs_both_timers_at_every_clock(spark):
    class Clocks:
        """Stands in for a state store and notes which runs are asked for."""
        def __init__(self):
            self.spark, self.runs = spark, []

        def run(self, name, kind, as_of, build):
            self.runs.append((kind, as_of))
            return True

    start = datetime(2026, 11, 26, 12, tzinfo=timezone.utc)
    clocks, log = Clocks(), table(spark, "request_log", [usage_row("u", "ep-a", AS_OF, M)])
    prices = table(spark, "endpoint_prices", PRICES)
    assert cycle_replay(clocks, log, prices, start, start + timedelta(hours=6)) == 4
    assert clocks.runs == [(kind, start + timedelta(hours=h)) for h in (0, 6) for kind in ("user-sync", "evaluation")]
    assert cycle_replay(clocks, log, prices, start, start - timedelta(hours=1)) == 0


# --- spend ------------------------------------------------------------------------

def test_subtotals_add_rounded_costs_and_tell_null_from_all(spark):
    log = table(spark, "request_log", [
        {**usage_row("u", "ep-a", ts(2026, 10, 31), M), "requester_type": "USER"},
        {**usage_row("u", "ep-a", ts(2026, 11, 1), M), "requester_type": None},
        {**usage_row("v", "ep-b", ts(2026, 11, 1), M), "requester_type": "USER"}])
    found = spend.spend_rollup(log, table(spark, "endpoint_prices", PRICES))
    got = {(r.usage_month, r.endpoint_name, r.requester_type, r.all_months, r.all_endpoints, r.all_types):
           (r.dollar_cost, r.total_tokens, r.request_count, r.users) for r in found.collect()}
    assert got[None, None, None, True, True, True] == (D("13.00"), 3 * M, 3, 2)
    assert got[None, None, None, True, True, False] == (D("5.00"), M, 1, 1)
    assert got[None, None, "USER", True, True, False] == (D("8.00"), 2 * M, 2, 2)
    assert got[date(2026, 11, 1), None, None, False, True, True] == (D("8.00"), 2 * M, 2, 2)
    assert got[None, "ep-a", None, True, False, True] == (D("10.00"), 2 * M, 2, 1)
    assert len(got) == found.count() == 1 + 2 + 2 + 2 + 3 + 3 + 3 + 3


def test_spikes_count_idle_days_and_skip_the_first_two_weeks(spark):
    day = lambda n: ts(2026, 9, 1) + timedelta(days=n)
    log = table(spark, "request_log", [
        usage_row("steady", "ep-a", day(0), 9 * M),                            # the log's first day has no history
        *[usage_row("steady", "ep-a", day(n), 2 * M) for n in range(1, 20)],   # $10 every day
        usage_row("steady", "ep-a", day(20), 6 * M),                           # exactly 3 times the mean
        usage_row("burst", "ep-a", day(10), 14 * M), usage_row("burst", "ep-a", day(24), 4 * M),
        usage_row("burst", "ep-a", day(25), M - 10_000),                       # below the least cost
        usage_row("new", "ep-a", day(14), M), usage_row("", "ep-a", day(20), 9 * M)])
    found = spend.spend_spikes(log, table(spark, "endpoint_prices", PRICES))
    # $70 on one of the 14 days before is $5 a day.
    assert set(rows(found)) == {("burst", day(24).date(), D("20.00"), D("5.00")),
                                ("new", day(14).date(), D("5.00"), D("0.00"))}


def test_sessions_equal_a_plain_loop(spark):
    gaps = [0, 0, 1800, 1801, 5, 1799, 1800, 4000, 86_400, 0, 1800]
    times, now = [], ts(2026, 11, 1, 23, 50)
    for gap in gaps:
        now += timedelta(seconds=gap)
        times.append(now)
    want = []
    for t in times:
        if want and t - want[-1][1] <= timedelta(minutes=30):
            want[-1][1:] = [t, want[-1][2] + 1]
        else:
            want.append([t, t, 1])
    log = table(spark, "request_log", [usage_row(who, "ep-a", t, M) for t in reversed(times) for who in ("u", "v", None)])
    found = spend.usage_sessions(log, table(spark, "endpoint_prices", PRICES)).collect()
    assert sorted((r.requester, r.session_start, r.session_end, r.request_count, r.total_tokens, r.dollar_cost)
                  for r in found) == [(who, a, b, n, n * M, D("5.00") * n) for who in ("u", "v") for a, b, n in want]


# --- budgets ----------------------------------------------------------------------

def test_budget_rows_are_labelled_found_and_deleted_by_exact_key(spark):
    defaults = table(spark, "default_budgets", [default(2, D(2)), default(10, D(10)), default(9, D(9))])
    assert [r.id for r in policy.current_default(defaults).collect()] == [10]
    assert policy.current_default(defaults.limit(0)).count() == 0
    configs = table(spark, "budget_configs", [
        budget("a", D(0)), budget("b", D(1), custom=False, id=2), budget("c", id=3), budget("a", D(1), kind="group", id=4)])
    assert {(r.entity_type, r.entity_id, r.label) for r in policy.list_budgets(configs).collect()} == {
        ("user", "a", "Custom"), ("user", "b", "Default"), ("user", "c", "Unlimited"), ("group", "a", "Custom")}
    change = {"entity_type": "user", "changed_at": AS_OF, "changed_by": "admin"}
    changes = table(spark, "budget_changes", [
        {**change, "change_id": 1, "action": "delete", "entity_id": "a"},
        {**change, "change_id": 2, "action": "delete", "entity_id": "B"},
        {**change, "change_id": 3, "action": "save", "entity_id": "c"}])
    assert {(r.entity_type, r.entity_id) for r in policy.delete_budgets(configs, changes).collect()} == {
        ("user", "b"), ("user", "c"), ("group", "a")}


def test_stored_spend_beside_limits(spark):
    people = table(spark, "user_directory", [{"email": e} for e in ("a", "b", "c")])
    configs = table(spark, "budget_configs", [budget("a", D(1))])
    defaults = table(spark, "default_budgets", [default(1, D(5), D(6), D(7))])
    stored = table(spark, "usage_snapshots", [snapshot("a", D(2), D(3), D(4)), snapshot("B", D(9), id=2)])
    assert [r.user_id for r in enforcement.snapshot_lookup(stored, people).collect()] == ["a"]
    assert set(rows(enforcement.budget_status(people, configs, defaults, stored))) == {
        ("a", D(1), None, None, D(2), D(3), D(4)), ("b", D(5), D(6), D(7), None, None, None),
        ("c", D(5), D(6), D(7), None, None, None)}


def test_users_blocked_by_old_spend_alone(spark):
    people = table(spark, "user_directory", [{"email": e} for e in ("idle", "busy", "free")])
    configs, defaults = table(spark, "budget_configs", []), table(spark, "default_budgets", [default(1, D(1))])
    stored = table(spark, "usage_snapshots", [snapshot("idle", D(2)), snapshot("busy", D(2), id=2), snapshot("free", D(1), id=3)])
    log = table(spark, "request_log", [usage_row("busy", "ep-a", ts(2026, 10, 27), 7, 2),
                                       usage_row("busy", "ep-a", AS_OF, 4),
                                       usage_row("idle", "ep-a", ts(2026, 10, 26, 23, 59, 59), 1)])
    found = enforcement.stale_blocked_users(people, configs, defaults, stored, log, AS_OF).collect()
    assert [(r.email, r.reason, r.usage, r.limit) for r in found] == [("idle", "daily_limit", D(2), D(1))]
    detail = enforcement.user_detail_report(people, configs, defaults, stored, log, AS_OF)
    assert {(r.email, r.budget_source, r.snapshot_cost_1d, r.total_tokens_30d, r.daily_average) for r in detail.collect()} == {
        ("idle", "default", D(2), 0, 0), ("busy", "default", D(2), 13, 6), ("free", "default", D(1), 0, 0)}


def test_active_warnings_and_newest_audit_entries(spark):
    warning = {"dollar_usage": D(2), "dollar_limit": D(1), "enforced_at": AS_OF, "expires_at": ts(2026, 11, 1)}
    stored = table(spark, "budget_warnings", [
        {**warning, "id": i, "user_id": who, "reason": reason, "is_active": active}
        for i, (who, reason, active) in enumerate([("a", "daily_limit", True), ("a", "weekly_limit", False),
                                                   ("b", "daily_limit", True)])])
    assert {r.id for r in warnings.active_warnings(stored).collect()} == {0, 2}
    assert {r.id for r in warnings.active_warnings(stored, ["a", "B"]).collect()} == {0}
    log = table(spark, "audit_log", [
        {"id": i, "action": action, "user_id": who, "created_at": ts(2026, 11, day)}
        for i, (action, who, day) in enumerate([("add_warning", "a", 3), ("add_warning", "a", 1), ("save_budget", "a", 3),
                                                ("add_warning", None, 2)])])
    assert [r.id for r in audit.recent_audit(log, 3).collect()] == [2, 0, 3]
    found = {tuple(r)[:3] for r in reports.audit_activity(log).select("user_id", "action", "entries").collect()}
    assert found == {("a", "add_warning", 2), ("a", "save_budget", 1)}


# --- telemetry --------------------------------------------------------------------

def point(spark, name, kind, session, at, value, temporality="delta"):
    from spendgate.schemas import OTEL_METRICS

    nanos = int(at.replace(tzinfo=timezone.utc).timestamp()) * 10 ** 9
    fields = {"start_time_unix_nano": 0, "time_unix_nano": nanos, "value": value,
              "attributes": {"session.id": session} if session else {}, "aggregation_temporality": temporality}
    struct = tuple(fields.get(f) for f in OTEL_METRICS[kind].dataType.fieldNames())
    return {"name": name, "metric_type": kind, kind: struct}


def registered(*calls):
    return [{"registration_id": i, "session_id": s, "user_email": who, "registered_at": at}
            for i, (s, who, at) in enumerate(calls)]


def test_telemetry_of_a_session_that_changes_hands(spark):
    noon = ts(2026, 11, 20, 12)
    hour = lambda n: noon + timedelta(hours=n)
    calls = table(spark, "session_registrations", registered(
        ("s", "a", hour(0)), ("s", "b", hour(2)), ("t", "a", hour(0)), ("t", "a", hour(1))))
    assert set(rows(telemetry.session_owner_conflicts(calls))) == {("s", 2, 2, "a", "b")}
    metrics = table(spark, "otel_metrics", [
        point(spark, "cost", "sum", "s", hour(-1), 1.0), point(spark, "cost", "sum", "s", hour(1), 2.0),
        point(spark, "cost", "sum", "s", hour(2), 4.0), point(spark, "cost", "sum", None, hour(2), 8.0),
        point(spark, "cost", "sum", "S", hour(2), 16.0), point(spark, "load", "gauge", "t", hour(3), 32.0)])
    flat = telemetry.otel_points(metrics).where("metric_type = 'gauge'").collect()
    assert [(r.name, r.time, r.attributes, r.value, r["count"]) for r in flat] == [
        ("load", hour(3), {"session.id": "t"}, 32.0, None)]
    assert set(rows(telemetry.unmapped_otel_points(metrics, calls))) == {("cost", 5, 1, 1), ("load", 1, 0, 0)}
    assert {(r.user_email, r.name, r.total, r.points) for r in telemetry.owner_at_time_metrics(metrics, calls).collect()} == {
        (None, "cost", 25.0, 3), ("a", "cost", 2.0, 1), ("b", "cost", 4.0, 1), ("a", "load", 32.0, 1)}


def test_telemetry_cost_beside_gateway_cost(spark):
    calls = table(spark, "session_registrations", registered(("s", "a", AS_OF), ("t", "b", AS_OF)))
    metrics = table(spark, "otel_metrics", [point(spark, "cli.cost.usage", "sum", s, AS_OF, 6.5) for s in ("s", "t")])
    log = table(spark, "request_log", [usage_row(who, "ep-a", AS_OF, M) for who in ("a", "c", None)])
    costs = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF)
    assert set(rows(telemetry.otel_cost_reconciliation(metrics, calls, costs, AS_OF))) == {
        ("a", 6.5, D("5.00"), 1.5), ("b", 6.5, None, None), ("c", None, D("5.00"), None)}
