"""Exact semantics on small tables built here, including odd rows.

All names, emails and amounts below are made up for the tests.
"""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendgate import schemas
from spendgate.functions.ids import next_id_base, with_new_ids
from spendgate.functions.periods import period_end, period_start, windows
from spendgate.operators import audit, cost, enforcement, identity, policy, reports, warnings
from spendgate.plans import cycles
from spendgate.session import new_work_dir
from spendgate.sources.state import StateStore
from spendgate.sources.usage import estimate_tokens

UTC = timezone.utc
AS_OF = datetime(2026, 11, 26, 12, 0)


def ts(*a):
    """A UTC wall-clock time; collected timestamps come back naive in UTC."""
    return datetime(*a)


def table(spark, name, rows):
    schema = schemas.TABLES[name] if isinstance(name, str) else name
    cols = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


PRICES = [
    {"endpoint_name": "ep-a", "input_rate": D("0.000071429"), "output_rate": D("0.000357143")},
    {"endpoint_name": "ep-b", "input_rate": D("0.000042857"), "output_rate": D("0.000214286")},
    {"endpoint_name": "ep-c", "input_rate": D("0.000001000"), "output_rate": D("0")},
]


def usage_row(requester, endpoint, t, i=0, o=0, total=None):
    return {"requester": requester, "endpoint_name": endpoint, "event_time": t,
            "input_tokens": i, "output_tokens": o,
            "total_tokens": total if total is not None else (None if i is None or o is None else i + o)}


# --- periods and windows ---------------------------------------------------------

def test_period_vectors():
    assert (period_start("day", date(2026, 3, 15)), period_end("day", date(2026, 3, 15))) == \
        (date(2026, 3, 15), date(2026, 3, 16))
    assert (period_start("week", date(2026, 3, 11)), period_end("week", date(2026, 3, 11))) == \
        (date(2026, 3, 9), date(2026, 3, 16))
    assert period_start("week", date(2026, 3, 9)) == date(2026, 3, 9)
    assert (period_start("month", date(2026, 12, 25)), period_end("month", date(2026, 12, 25))) == \
        (date(2026, 12, 1), date(2027, 1, 1))
    with pytest.raises(ValueError):
        period_start("year", date(2026, 3, 15))
    w = windows(AS_OF)
    assert (w.day, w.week, w.month, w.trailing_30d) == tuple(
        datetime(2026, m, d, tzinfo=UTC) for m, d in ((11, 26), (11, 23), (11, 1), (10, 27)))


def test_period_bounds_operator_matches_python(spark):
    log = table(spark, "request_log", [usage_row("u", "ep-a", ts(2026, 3, 11, 5)),
                                       usage_row("u", "ep-a", ts(2026, 12, 25, 23, 59))])
    got = {(r.usage_date, r.period): (r.period_start, r.period_end)
           for r in reports.period_bounds(log).collect()}
    assert got[(date(2026, 3, 11), "week")] == (date(2026, 3, 9), date(2026, 3, 16))
    assert got[(date(2026, 12, 25), "month")] == (date(2026, 12, 1), date(2027, 1, 1))
    assert len(got) == 6
    with pytest.raises(ValueError):
        reports.period_bounds(log, ["year"])


def test_window_boundaries_count_1_3_5(spark):
    times = [ts(2026, 11, 26), ts(2026, 11, 25, 23, 59, 59), ts(2026, 11, 23),
             ts(2026, 11, 22, 23, 59, 59), ts(2026, 10, 27), ts(2026, 10, 26, 23, 59, 59),
             ts(2026, 11, 26, 12, 0, 1)]  # the last one is after as_of
    log = table(spark, "request_log", [usage_row("u", "ep-a", t, 1, 1) for t in times])
    r = cost.windowed_usage(log, AS_OF).first()
    assert (r.request_count_1d, r.request_count_7d, r.request_count_30d) == (1, 3, 5)


# --- cost ------------------------------------------------------------------------

def test_costs_round_per_group_then_sum(spark):
    log = table(spark, "request_log", [
        usage_row("big", "ep-a", ts(2026, 11, 26, 1), 1_000_000, 1_000_000),
        usage_row("small", "ep-a", ts(2026, 11, 26, 1), 900, 0),
        usage_row("small", "ep-b", ts(2026, 11, 26, 1), 1500, 0),
        usage_row("half", "ep-c", ts(2026, 11, 26, 1), 1_500_000, 0),
    ])
    got = {r.requester: r.dollar_cost_30d for r in
           cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF).collect()}
    assert got == {"big": D("30.00"), "small": D("0.00"), "half": D("0.11")}


def test_unpriced_endpoint_costs_nothing_but_counts(spark):
    log = table(spark, "request_log", [usage_row("u", "EP-A", ts(2026, 11, 26, 1), 10, 10),
                                       usage_row("u", "ep-a ", ts(2026, 11, 26, 1), 10, 10)])
    r = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF).first()
    assert (r.dollar_cost_1d, r.total_tokens_1d, r.request_count_1d) == (D("0.00"), 40, 2)
    un = cost.unpriced_endpoints(log, table(spark, "endpoint_prices", PRICES), AS_OF)
    assert sorted(r.endpoint_name for r in un.collect()) == ["EP-A", "ep-a "]


def test_null_token_sum_zeroes_the_group_cost(spark):
    log = table(spark, "request_log", [
        usage_row("u", "ep-a", ts(2026, 11, 26, 1), None, 1_000_000),
        usage_row("u", "ep-a", ts(2026, 11, 16, 1), None, 1_000_000),
    ])
    r = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF).first()
    assert (r.dollar_cost_1d, r.dollar_cost_7d, r.dollar_cost_30d) == (D("25.00"), D("25.00"), D("0.00"))


def test_null_and_empty_requesters_are_their_own_rows(spark):
    log = table(spark, "request_log", [usage_row(None, "ep-a", ts(2026, 11, 26, 1), 1, 1),
                                       usage_row("", "ep-a", ts(2026, 11, 26, 1), 1, 1),
                                       usage_row("Ann@x", "ep-a", ts(2026, 11, 26, 1), 1, 1),
                                       usage_row("ann@x", "ep-a", ts(2026, 11, 26, 1), 1, 1)])
    costs = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF)
    assert costs.count() == 4
    assert [r.requester for r in reports.list_users(costs).collect()] == ["Ann@x", "ann@x"]
    assert [r.requester for r in reports.discover_users(log, AS_OF).collect()] == ["Ann@x", "ann@x"]


def test_price_list_with_repeated_endpoint_fails(spark):
    bad = table(spark, "endpoint_prices", PRICES + [PRICES[0]])
    log = table(spark, "request_log", [usage_row("u", "ep-a", ts(2026, 11, 26, 1), 1, 1)])
    with pytest.raises(Exception, match="repeats endpoint"):
        cost.user_costs(log, bad, AS_OF).collect()


def test_daily_totals_reconcile_with_log(spark, sf001):
    from spendgate.sources.tables import read_table

    log = read_table(spark, sf001, "request_log")
    totals = cost.daily_user_endpoint_totals(log)
    assert totals.agg(F.sum("request_count")).first()[0] == log.count()


# --- budgets, verdicts and bands -----------------------------------------------------

def budget_case(spark, spends, limits, own=True):
    users = table(spark, "user_directory", [{"email": "u@x"}])
    configs = table(spark, "budget_configs", [{
        "id": 1, "entity_type": "user", "entity_id": "u@x", "daily_dollar_limit": limits[0],
        "weekly_dollar_limit": limits[1], "monthly_dollar_limit": limits[2], "is_custom": True,
        "created_at": AS_OF, "updated_at": AS_OF}] if own else [])
    defaults = table(spark, "default_budgets", [{
        "id": 1, "daily_dollar_limit": limits[0], "weekly_dollar_limit": limits[1],
        "monthly_dollar_limit": limits[2], "updated_at": AS_OF}] if not own else [])
    snaps = table(spark, "usage_snapshots", [{
        "id": 1, "user_id": "u@x", "dollar_cost_1d": spends[0], "dollar_cost_7d": spends[1],
        "dollar_cost_30d": spends[2], "updated_at": AS_OF}] if spends is not None else [])
    return users, configs, defaults, snaps


@pytest.mark.parametrize("spends,expected", [
    ((D("10"), D("50"), D("100")), []),
    ((D("52.30"), D("50"), D("100")), ["daily_limit"]),
    ((D("10"), D("110"), D("110")), ["weekly_limit"]),
    ((D("10"), D("50"), D("350")), ["monthly_limit"]),
    ((D("55"), D("110"), D("350")), ["daily_limit", "weekly_limit", "monthly_limit"]),
])
def test_violation_vectors(spark, spends, expected):
    users, configs, defaults, snaps = budget_case(spark, spends, (D("50"), D("100"), D("300")))
    r = enforcement.budget_violations(snaps, configs, defaults).first()
    assert [v.reason for v in r.violations] == expected
    assert r.exceeded == bool(expected)


def test_zero_limit_blocks_zero_spend_and_equality_passes(spark):
    _, configs, defaults, snaps = budget_case(spark, (D("0"), D("1.10"), D("0")),
                                              (D("0"), D("1.10"), None))
    r = enforcement.budget_violations(snaps, configs, defaults).first()
    assert [v.reason for v in r.violations] == ["daily_limit"]


def test_unlimited_budget_allows_any_spend(spark):
    users, configs, defaults, snaps = budget_case(spark, (D("999"),) * 3, (None, None, None))
    r = enforcement.check_budgets(users, configs, defaults, snaps).first()
    assert r.allowed and (r.reason, r.usage, r.limit, r.period) == (None, D("999"), D("0"), "monthly")


def test_denial_reports_first_violation(spark):
    users, configs, defaults, snaps = budget_case(spark, (D("52.30"),) * 3, (D("50"), None, None))
    r = enforcement.check_budgets(users, configs, defaults, snaps).first()
    assert (r.allowed, r.reason, r.usage, r.limit, r.period) == \
        (False, "daily_limit", D("52.30"), D("50"), "daily")


def test_approval_reports_first_set_limit_from_monthly(spark):
    users, configs, defaults, snaps = budget_case(spark, (D("1"), D("2"), D("3")),
                                                  (D("50"), D("100"), None))
    r = enforcement.check_budgets(users, configs, defaults, snaps).first()
    assert (r.allowed, r.usage, r.limit, r.period) == (True, D("2"), D("100"), "weekly")


def test_no_snapshot_is_allowed_even_under_zero_limit(spark):
    users, configs, defaults, snaps = budget_case(spark, None, (D("0"), D("0"), D("0")))
    r = enforcement.check_budgets(users, configs, defaults, snaps).first()
    assert (r.allowed, r.reason, r.usage, r.limit, r.period) == (True, None, None, None, None)


def test_own_row_wins_as_a_whole(spark):
    users = table(spark, "user_directory", [{"email": "u@x"}, {"email": "U@x"}, {"email": "v@x"}])
    configs = table(spark, "budget_configs", [
        {"id": 1, "entity_type": "user", "entity_id": "u@x", "monthly_dollar_limit": D("300"),
         "is_custom": True, "created_at": AS_OF, "updated_at": AS_OF},
        {"id": 2, "entity_type": "group", "entity_id": "v@x", "daily_dollar_limit": D("1"),
         "is_custom": True, "created_at": AS_OF, "updated_at": AS_OF}])
    defaults = table(spark, "default_budgets", [
        {"id": 1, "daily_dollar_limit": D("1"), "updated_at": AS_OF},
        {"id": 2, "daily_dollar_limit": D("50"), "updated_at": AS_OF}])
    got = {r.email: (r.source, r.daily_dollar_limit, r.monthly_dollar_limit)
           for r in policy.effective_budgets(users, configs, defaults).collect()}
    assert got == {"u@x": ("user", None, D("300")), "U@x": ("default", D("50"), None),
                   "v@x": ("default", D("50"), None)}
    empty = table(spark, "default_budgets", [])
    assert policy.effective_budgets(users, configs, empty).count() == 1


@pytest.mark.parametrize("usage,limit,status,pct", [
    (D("74.99"), D("100"), "On Track", 74.99), (D("75.00"), D("100"), "Warning", 75.0),
    (D("100.00"), D("100"), "Over Budget", 100.0), (D("1.10"), D("1.10"), "Over Budget", 100.0),
    (D("5"), D("0"), "Over Budget", None), (None, D("10"), "On Track", None),
    (D("5"), None, "No Limit", None),
])
def test_utilization_bands(spark, usage, limit, status, pct):
    status_df = table(spark, schemas._fields(
        ("email", schemas.StringType()), ("daily_limit", schemas.MONEY),
        ("weekly_limit", schemas.MONEY), ("monthly_limit", schemas.MONEY),
        ("cost_1d", schemas.MONEY), ("cost_7d", schemas.MONEY), ("cost_30d", schemas.MONEY)),
        [{"email": "u@x", "daily_limit": limit, "cost_1d": usage}])
    r = enforcement.budget_utilization(status_df).where("period = 'daily'").first()
    assert r.status == status
    assert (r.percent_used is None and pct is None) or abs(r.percent_used - pct) < 1e-9
    if limit == 0:
        assert r.percent_capped == 100.0


def test_verdict_summary_counts_sum_to_directory(spark, sf001):
    from spendgate.plans import jobs

    rows = jobs.verdict_summary(spark, sf001).collect()
    assert len(rows) == 6
    assert sum(r.users for r in rows) == jobs._t(spark, sf001, "user_directory").count()


# --- reports ---------------------------------------------------------------------------

def test_overview_metrics_vectors(spark):
    costs = table(spark, schemas._fields(("dollar_cost_1d", schemas.COST),
                                         ("request_count_1d", schemas.LongType())),
                  [{"dollar_cost_1d": D("10"), "request_count_1d": 5},
                   {"dollar_cost_1d": D("20"), "request_count_1d": 10}])
    assert tuple(reports.overview_metrics(costs).first()) == (D("30.00"), 15, 2)
    assert tuple(reports.overview_metrics(costs.limit(0)).first()) == (D("0.00"), 0, 0)


def test_history_summary_average_is_floored(spark):
    log = table(spark, "request_log", [
        usage_row("u", "ep-a", ts(2026, 11, 25, 3), 0, 0, 150), usage_row("u", "ep-a", ts(2026, 11, 24, 3), 0, 0, 300),
        usage_row("v", "ep-a", ts(2026, 11, 25, 3), 0, 0, 100), usage_row("v", "ep-a", ts(2026, 11, 24, 3), 0, 0, 101)])
    got = {r.requester: (r.total_tokens_30d, r.daily_average, r.active_days, r.days[0].usage_date)
           for r in reports.history_summary(reports.daily_rows(log, AS_OF)).collect()}
    assert got == {"u": (450, 225, 2, date(2026, 11, 25)), "v": (201, 100, 2, date(2026, 11, 25))}


def test_top_users_ties_are_deterministic(spark):
    log = table(spark, "request_log", [usage_row(n, "ep-a", ts(2026, 11, 2), 0, 0, 10) for n in "cab"]
                + [usage_row(None, "ep-a", ts(2026, 11, 2), 0, 0, 10)])
    got = [(r.rank, r.requester) for r in reports.top_users(log, AS_OF, 3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c")]


def test_flag_admins_vectors(spark):
    users = table(spark, "user_directory", [
        {"email": "a", "groups": ["admins"]}, {"email": "b", "groups": ["finops-admins"]},
        {"email": "c", "groups": ["eng"]}, {"email": "d", "groups": None}, {"email": "e", "groups": []}])
    got = {r.email: r.is_admin for r in identity.flag_admins(users, " finops-admins, ,").collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "e": False}
    rows = table(spark, "request_log", [usage_row("a", "ep-a", AS_OF), usage_row("c", "ep-a", AS_OF)])
    assert identity.visible_rows(rows, users, "a").count() == 2
    assert [r.requester for r in identity.visible_rows(rows, users, "c").collect()] == ["c"]
    assert identity.visible_rows(rows, users, "nobody").count() == 0


def test_estimate_tokens_vectors(spark):
    fb = table(spark, "fallback_log", [
        {"requester": "u", "request_time": AS_OF, "input_character_count": 0, "output_character_count": 3},
        {"requester": "u", "request_time": AS_OF, "input_character_count": 7, "output_token_count": 0,
         "output_character_count": 99},
        {"requester": "u", "request_time": AS_OF}])
    got = [tuple(r)[2:] for r in estimate_tokens(fb).collect()]
    assert got == [(0, True, 1, True), (2, True, 0, False), (None, False, None, False)]


# --- writes: ids, merges, changes ------------------------------------------------------

def test_new_ids_are_unique_and_above_the_base(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    out = with_new_ids(rows, F.lit(41).cast("bigint"), ["k"], buckets=7)
    ids = [r.id for r in out.collect()]
    assert len(set(ids)) == 1000 and min(ids) > 41
    assert max(ids) < 41 + 1000 + 7 * 40  # nearly dense for evenly hashed keys
    again = sorted((r.k, r.id) for r in out.collect())
    assert again == sorted((r.k, r.id) for r in out.collect())


def test_merge_snapshots_is_idempotent_and_keeps_old_rows(spark):
    old = table(spark, "usage_snapshots", [
        {"id": 7, "user_id": "gone@x", "dollar_cost_30d": D("5"), "updated_at": ts(2026, 11, 1)},
        {"id": 8, "user_id": "u@x", "dollar_cost_30d": D("1"), "updated_at": ts(2026, 11, 1)}])
    log = table(spark, "request_log", [usage_row("u@x", "ep-a", ts(2026, 11, 26, 1), 1000, 1000),
                                       usage_row("new@x", "ep-a", ts(2026, 11, 26, 1), 1, 1),
                                       usage_row(None, "ep-a", ts(2026, 11, 26, 1), 1, 1)])
    costs = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF)
    once = enforcement.merge_snapshots(old, costs, AS_OF)
    twice = enforcement.merge_snapshots(once, costs, AS_OF)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    by_user = {r.user_id: r for r in once.collect()}
    assert set(by_user) == {"gone@x", "u@x", "new@x"}
    assert by_user["gone@x"].updated_at == ts(2026, 11, 1)
    assert by_user["u@x"].id == 8 and by_user["u@x"].updated_at == AS_OF
    assert by_user["new@x"].id > 8


def change(cid, action, key, limits=(None, None, None), at=AS_OF - timedelta(hours=1), custom=True):
    return {"change_id": cid, "action": action, "entity_type": "user", "entity_id": key,
            "daily_dollar_limit": limits[0], "weekly_dollar_limit": limits[1],
            "monthly_dollar_limit": limits[2], "is_custom": custom if action == "save" else None,
            "changed_at": at, "changed_by": "admin@x"}


def configs_of(spark):
    return table(spark, "budget_configs", [
        {"id": 1, "entity_type": "user", "entity_id": "a@x", "daily_dollar_limit": D("1"),
         "is_custom": False, "created_at": ts(2026, 1, 1), "updated_at": ts(2026, 1, 1), "created_by": "boot"},
        {"id": 2, "entity_type": "user", "entity_id": "b@x", "daily_dollar_limit": D("2"),
         "is_custom": False, "created_at": ts(2026, 1, 1), "updated_at": ts(2026, 1, 1)}])


def test_upsert_last_save_wins_and_negatives_are_rejected(spark):
    t = AS_OF - timedelta(hours=1)
    ch = table(spark, "budget_changes", [
        change(10, "save", "a@x", (D("5"), None, None), t), change(11, "save", "a@x", (D("6"), None, None), t),
        change(11, "save", "a@x", (D("6"), None, None), t), change(12, "save", "a@x", (D("-1"), None, None), t),
        change(13, "save", " a@x", (D("9"), None, None), t)])
    got = {r.entity_id: r for r in policy.upsert_budgets(configs_of(spark), ch, AS_OF).collect()}
    assert got["a@x"].daily_dollar_limit == D("6") and got["a@x"].is_custom
    assert got["a@x"].id == 1 and got["a@x"].created_by == "boot" and got["a@x"].updated_at == AS_OF
    assert got[" a@x"].id > 2 and got[" a@x"].created_by is None
    assert got["b@x"].updated_at == ts(2026, 1, 1)


def test_changes_apply_in_order(spark):
    t = AS_OF - timedelta(hours=2)
    ch = table(spark, "budget_changes", [
        change(1, "delete", "a@x", at=t), change(2, "save", "a@x", (D("7"), None, None), t + timedelta(minutes=1)),
        change(3, "save", "b@x", (D("8"), None, None), t), change(4, "delete", "b@x", at=t + timedelta(minutes=1)),
        change(5, "delete", "zz@x", at=t)])
    got = {r.entity_id: r for r in policy.apply_budget_changes(configs_of(spark), ch, AS_OF).collect()}
    assert set(got) == {"a@x"}
    assert got["a@x"].id > 2 and got["a@x"].created_at == AS_OF and got["a@x"].created_by is None
    assert [r.entity_id for r in policy.unknown_deletes(configs_of(spark), ch).collect()] == ["zz@x"]


def test_enrollment_needs_a_usable_default(spark):
    log = table(spark, "request_log", [usage_row(n, "ep-a", ts(2026, 11, 20)) for n in ["a@x", "new@x", "", None]])
    defaults = table(spark, "default_budgets", [{"id": 3, "daily_dollar_limit": D("5"), "updated_at": AS_OF}])
    rows = policy.enroll_users(log, configs_of(spark), defaults, AS_OF).collect()
    assert [(r.entity_id, r.daily_dollar_limit, r.is_custom) for r in rows] == [("new@x", D("5"), False)]
    assert rows[0].id > 2
    null_default = table(spark, "default_budgets", [{"id": 4, "updated_at": AS_OF}])
    assert policy.enroll_users(log, configs_of(spark), defaults.unionByName(null_default), AS_OF).count() == 0


def test_propagation_overwrites_every_non_custom_row(spark):
    defaults = table(spark, "default_budgets", [{"id": 9, "updated_at": AS_OF}])
    out = policy.propagate_default(configs_of(spark), defaults, AS_OF).collect()
    assert all(r.daily_dollar_limit is None and r.updated_at == AS_OF for r in out)
    version = cycles.default_version(configs_of(spark), defaults).first()
    assert version.propagated_count == 2


def test_append_default_rejects_negative_limits(spark):
    defaults = table(spark, "default_budgets", [])
    assert policy.append_default(defaults, 1, None, 3, "me", AS_OF).first().id == 1
    with pytest.raises(ValueError):
        policy.append_default(defaults, -1, None, None, "me", AS_OF)


# --- warnings and cycles ----------------------------------------------------------------

def warning(user, reason, active=True, expires=ts(2026, 11, 27), resolved=None, wid=1):
    return {"id": wid, "user_id": user, "reason": reason, "dollar_usage": D("52.30"),
            "dollar_limit": D("50"), "enforced_at": ts(2026, 11, 24, 6), "expires_at": expires,
            "resolved_at": resolved, "is_active": active}


def test_active_warning_of_any_reason_suppresses(spark):
    log = table(spark, "request_log", [usage_row("u@x", "ep-a", ts(2026, 11, 26, 1), 1_000_000, 1_000_000)])
    costs = cost.user_costs(log, table(spark, "endpoint_prices", PRICES), AS_OF)
    configs = table(spark, "budget_configs", [{"id": 1, "entity_type": "user", "entity_id": "u@x",
                                               "daily_dollar_limit": D("1"), "is_custom": True,
                                               "created_at": AS_OF, "updated_at": AS_OF}])
    defaults = table(spark, "default_budgets", [])
    active = table(spark, "budget_warnings", [warning("u@x", "weekly_limit")])
    assert warnings.new_warnings(costs, configs, defaults, active, AS_OF).count() == 0
    inactive = table(spark, "budget_warnings", [warning("u@x", "daily_limit", active=False,
                                                        resolved=ts(2026, 11, 25))])
    new = warnings.new_warnings(costs, configs, defaults, inactive, AS_OF).first()
    assert (new.reason, new.dollar_usage, new.expires_at) == ("daily_limit", D("30.00"), ts(2026, 11, 27))
    merged = warnings.merge_warnings(inactive, warnings.new_warnings(
        costs, configs, defaults, inactive, AS_OF)).first()
    assert merged.is_active and merged.id == 1 and merged.resolved_at == ts(2026, 11, 25)


def test_resolve_touches_only_named_keys(spark):
    ws = table(spark, "budget_warnings", [warning("u@x", "daily_limit"), warning("v@x", "daily_limit", wid=2)])
    keys = spark.createDataFrame([("u@x", "daily_limit"), ("nobody", "daily_limit")], "user_id string, reason string")
    got = {r.user_id: (r.is_active, r.resolved_at) for r in warnings.resolve_warnings(ws, keys, AS_OF).collect()}
    assert got == {"u@x": (False, AS_OF), "v@x": (True, None)}
    assert warnings.matched_keys(ws, keys).count() == 1


def test_cycle_expires_then_rewarns_next_cycle_and_retries_are_idempotent(spark):
    store = StateStore(spark, new_work_dir(spark, "test-cycle"))
    prices = table(spark, "endpoint_prices", PRICES)
    log = table(spark, "request_log", [usage_row("u@x", "ep-a", ts(2026, 11, 26, 0, 10), 1_000_000, 1_000_000)])
    seed = {
        "budget_configs": table(spark, "budget_configs", [{
            "id": 1, "entity_type": "user", "entity_id": "u@x", "daily_dollar_limit": D("1"),
            "is_custom": True, "created_at": AS_OF, "updated_at": AS_OF}]),
        "budget_warnings": table(spark, "budget_warnings", [warning("u@x", "daily_limit", expires=ts(2026, 11, 26))]),
        "audit_log": table(spark, "audit_log", []),
    }
    store.run("seed", "seed", ts(2026, 11, 25), lambda st: seed)
    assert cycles.evaluation_cycle(store, log, prices, ts(2026, 11, 26, 6))
    first = store.read("budget_warnings").first()
    assert (first.is_active, first.resolved_at) == (False, ts(2026, 11, 26, 6))
    assert not cycles.evaluation_cycle(store, log, prices, ts(2026, 11, 26, 6))
    assert cycles.evaluation_cycle(store, log, prices, ts(2026, 11, 26, 12))
    again = store.read("budget_warnings").first()
    assert (again.is_active, again.resolved_at, again.id) == (True, ts(2026, 11, 26, 6), 1)
    actions = sorted(r.action for r in store.read("audit_log").collect())
    assert actions == ["add_warning", "resolve_warning"]
    snap = store.read("usage_snapshots").first()
    assert (snap.user_id, snap.dollar_cost_1d) == ("u@x", D("30.00"))


def test_audit_details_are_json_with_nulls(spark):
    version = spark.createDataFrame([(None, D("2"), D("3"), 5)],
                                    "daily_dollar_limit decimal(10,2), weekly_dollar_limit decimal(10,2), "
                                    "monthly_dollar_limit decimal(10,2), propagated_count bigint")
    rows = audit.audit_rows(table(spark, "audit_log", [{"id": 4, "action": "x", "created_at": AS_OF}]),
                            audit.save_default_entries(version), AS_OF).collect()
    import json

    assert rows[0].id > 4 and rows[0].user_id is None
    assert json.loads(rows[0].details) == {"daily": None, "weekly": 2.0, "monthly": 3.0, "propagated_count": 5}
    assert next_id_base(table(spark, "audit_log", [])) is not None


def test_estimate_from_text_and_otel_table_creation(spark, tmp_path):
    from spendgate.sources.otel import otel_table
    from spendgate.sources.usage import estimate_from_text

    # Made-up conversation snippets for the test.
    df = spark.createDataFrame([("", None), ("abc", None), ("abcdefg", 5), (None, None)],
                               "text string, tokens bigint")
    got = [(r.tokens, r.tokens_estimated) for r in estimate_from_text(df, "text", "tokens").collect()]
    assert got == [(0, True), (1, True), (5, False), (None, False)]
    path = str(tmp_path / "otel")
    assert otel_table(spark, path).count() == 0
    assert otel_table(spark, path).schema == schemas.OTEL_METRICS
