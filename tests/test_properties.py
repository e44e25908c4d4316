"""Queries without a single right SQL answer, checked by brute force or by their laws."""

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from spendgate.operators import policy, reports, telemetry
from spendgate.plans import cycles, jobs
from spendgate.plans.ingest import UsageTable
from spendgate.session import new_work_dir
from spendgate.sources.state import StateStore
from spendgate.sources.tables import read_table, table_path

AS_OF = datetime(2026, 11, 26, 12, tzinfo=timezone.utc)


def test_approx_active_users_within_five_percent(spark, sf001):
    log = read_table(spark, sf001, "request_log")
    exact = {r.d: r.n for r in log.where((F.col("requester").isNotNull()) & (F.col("requester") != ""))
             .groupBy(F.to_date("event_time").alias("d")).agg(F.countDistinct("requester").alias("n")).collect()}
    approx = {r.usage_date: r.active_users for r in reports.approx_active_users(log).collect()}
    all_dates = {r.d for r in log.select(F.to_date("event_time").alias("d")).distinct().collect()}
    assert set(approx) == all_dates
    for d, est in approx.items():
        assert abs(est - exact.get(d, 0)) <= 0.05 * exact.get(d, 0), (d, est, exact.get(d))


def test_histogram_quantiles_fall_in_the_right_bucket(spark, sf001):
    metrics = read_table(spark, sf001, "otel_metrics")
    regs = read_table(spark, sf001, "session_registrations")
    got = {(r.user_email, r.name, tuple(r.explicit_bounds or ())): r
           for r in telemetry.otel_histogram_quantiles(metrics, regs).collect()}
    # Brute force: merge buckets in Python from the distinct attributed points.
    fields = {f: F.col(f"histogram.{f}") for f in ("count", "min", "max", "bucket_counts", "explicit_bounds")}
    owners = telemetry.session_owners(regs)
    pts = telemetry.distinct_points(metrics.where(F.col("metric_type") == "histogram"), **fields) \
        .join(owners, "session_id", "left").collect()
    groups: dict = {}
    for p in pts:
        key = (p.user_email, p.name, tuple(p.explicit_bounds or ()))
        g = groups.setdefault(key, {"n": 0, "buckets": {}, "lo": math.inf, "hi": -math.inf})
        g["n"] += p["count"] or 0
        for i, c in enumerate(p.bucket_counts or []):
            g["buckets"][i] = g["buckets"].get(i, 0) + (c or 0)
        if p["min"] is not None:
            g["lo"] = min(g["lo"], p["min"])
        if p["max"] is not None:
            g["hi"] = max(g["hi"], p["max"])
    assert set(got) == set(groups)
    for key, g in groups.items():
        row = got[key]
        assert row.observations == g["n"]
        for q, est in ((0.5, row.p50), (0.95, row.p95)):
            if g["n"] == 0:
                assert est is None
                continue
            rank, cum = math.ceil(q * g["n"]), 0
            for i in sorted(g["buckets"]):
                cum += g["buckets"][i]
                if cum >= rank:
                    break
            bounds = key[2]
            lo = g["lo"] if i == 0 else bounds[i - 1]
            hi = g["hi"] if i >= len(bounds) else bounds[i]
            # The edge buckets end at the observed min and max, which can lie
            # on the far side of the nearest bound; the estimate stays between both ends.
            assert min(lo, hi) - 1e-9 <= est <= max(lo, hi) + 1e-9, (key, q, est, lo, hi)


def simulate_changes(configs, changes, as_of):
    """Apply admin changes one by one in (changed_at, change_id) order, in plain Python."""
    table = {(r.entity_type, r.entity_id): r.asDict() for r in configs}
    seen, ordered = set(), []
    for c in sorted(changes, key=lambda c: (c.changed_at, c.change_id)):
        if c.change_id in seen:
            continue
        seen.add(c.change_id)
        ordered.append(c)
    for c in ordered:
        key = (c.entity_type, c.entity_id)
        limits = (c.daily_dollar_limit, c.weekly_dollar_limit, c.monthly_dollar_limit)
        if c.action == "delete":
            table.pop(key, None)
        elif not any(v is not None and v < 0 for v in limits):
            row = table.get(key) or {"id": None, "created_at": as_of, "created_by": None}
            row.update(entity_type=key[0], entity_id=key[1], daily_dollar_limit=limits[0],
                       weekly_dollar_limit=limits[1], monthly_dollar_limit=limits[2],
                       is_custom=c.is_custom if c.is_custom is not None else True, updated_at=as_of)
            table[key] = row
    return table


def test_budget_change_batch_equals_sequential_application(spark, sf001):
    configs = read_table(spark, sf001, "budget_configs")
    changes = read_table(spark, sf001, "budget_changes")
    as_of = AS_OF.replace(tzinfo=None)
    want = simulate_changes(configs.collect(), changes.collect(), as_of)
    got = {(r.entity_type, r.entity_id): r.asDict()
           for r in policy.apply_budget_changes(configs, changes, AS_OF).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        g = got[key]
        for col in ("daily_dollar_limit", "weekly_dollar_limit", "monthly_dollar_limit", "is_custom",
                    "created_by", "updated_at"):
            assert g[col] == row[col], (key, col)
        if row["id"] is not None:
            assert g["id"] == row["id"]
    ids = [r["id"] for r in got.values()]
    assert len(set(ids)) == len(ids)
    old_ids = {r.id for r in configs.collect()}
    assert all(i in old_ids or i > max(old_ids) for i in ids)


def test_replay_resumes_after_a_stop_without_duplicates(spark, sf0001):
    usage = read_table(spark, sf0001, "request_log")
    prices = read_table(spark, sf0001, "endpoint_prices")
    end = AS_OF + timedelta(hours=12)
    whole = StateStore(spark, new_work_dir(spark, "replay-whole"), seed_dir=sf0001)
    cycles.cycle_replay(whole, usage, prices, AS_OF, end)
    part = StateStore(spark, new_work_dir(spark, "replay-part"), seed_dir=sf0001)
    cycles.cycle_replay(part, usage, prices, AS_OF, AS_OF + timedelta(hours=6))  # stopped here
    assert cycles.cycle_replay(part, usage, prices, AS_OF, end) == 2  # only the last clock runs
    for t in ("budget_warnings", "usage_snapshots", "budget_configs"):
        key = {"budget_warnings": ["user_id", "reason"], "usage_snapshots": ["user_id"],
               "budget_configs": ["entity_type", "entity_id"]}[t]
        a, b = whole.read(t), part.read(t)
        assert a.groupBy(*key).count().where("count > 1").count() == 0
        cols = [c for c in a.columns if c != "id"]
        assert sorted(map(tuple, a.select(cols).collect()), key=str) == \
            sorted(map(tuple, b.select(cols).collect()), key=str)
    audit_a, audit_b = whole.read("audit_log"), part.read("audit_log")
    assert audit_a.count() == audit_b.count()
    assert audit_b.select("id").distinct().count() == audit_b.count()


def test_ingest_twice_adds_nothing_and_keeps_every_row(spark, sf001):
    table = UsageTable(spark, new_work_dir(spark, "ingest-twice"))
    src = table_path(sf001, "request_log")
    assert table.load_request_log(src)
    assert not table.load_request_log(src)
    loaded = table.read()
    log = read_table(spark, sf001, "request_log")
    assert loaded.count() + table.quarantined().count() == log.count()
    per = ["requester", "endpoint_name"]
    sums = [F.count(F.lit(1)).alias("n"), F.sum("input_tokens").alias("i"), F.sum("total_tokens").alias("t")]
    assert sorted(map(tuple, loaded.groupBy(*per).agg(*sums).collect()), key=str) == \
        sorted(map(tuple, log.groupBy(*per).agg(*sums).collect()), key=str)


def test_state_tables_round_trip(spark, sf001):
    counts = {r.table_name: r.row_count for r in jobs.state_tables(spark, sf001).collect()}
    assert counts["session_mappings"] == 0 and len(counts) == 6
    for t in ("budget_configs", "default_budgets", "budget_warnings", "usage_snapshots", "audit_log"):
        assert counts[t] == read_table(spark, sf001, t).count()


def test_merge_sessions_is_idempotent(spark, sf001):
    regs = read_table(spark, sf001, "session_registrations")
    once = telemetry.merge_sessions(spark.createDataFrame([], "session_id string, user_email string, created_at timestamp"), regs)
    twice = telemetry.merge_sessions(once, regs)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_evaluation_cycle_keys_and_ids_are_unique(spark, sf001):
    out = jobs.evaluation_cycle(spark, sf001)
    assert out.groupBy("user_id", "reason").count().where("count > 1").count() == 0
    assert out.select("id").distinct().count() == out.count()
    new = jobs.new_warnings(spark, sf001)
    active_new = out.join(new.select("user_id", "reason"), ["user_id", "reason"]).where("is_active")
    assert active_new.count() == new.count()


def test_scan_of_ingested_table_prunes_date_partitions(spark, sf001):
    from spendgate.operators import cost

    table = UsageTable(spark, new_work_dir(spark, "ingest-prune"))
    table.load_request_log(table_path(sf001, "request_log"))
    usage = table.read()
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        cost.user_costs(usage, read_table(spark, sf001, "endpoint_prices"), AS_OF).explain()
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-10-27" in plan
    got = sorted(map(tuple, cost.user_costs(usage, read_table(spark, sf001, "endpoint_prices"), AS_OF).collect()), key=str)
    want = sorted(map(tuple, jobs.user_costs(spark, sf001, AS_OF).collect()), key=str)
    assert got == want


def test_expiry_and_resolve_jobs_audit_each_row_once(spark, sf001):
    import json

    from spendgate.operators import warnings as w

    stored = read_table(spark, sf001, "budget_warnings")
    expired = w.expired_warnings(stored, AS_OF).count()
    store = StateStore(spark, new_work_dir(spark, "expire-audit"), seed_dir=sf001)
    assert cycles.expire_and_audit(store, AS_OF)
    assert not cycles.expire_and_audit(store, AS_OF)
    log = store.read("audit_log")
    new = log.where(F.col("created_at") == F.lit(AS_OF)).collect()
    assert len(new) == expired and all(r.action == "resolve_warning" for r in new)
    assert all(set(json.loads(r.details)) == {"reason"} for r in new)
    keys = spark.createDataFrame([("nobody@x", "daily_limit")], "user_id string, reason string") \
        .unionByName(stored.select("user_id", "reason").limit(2))
    later = AS_OF + timedelta(hours=1)
    assert cycles.resolve_and_audit(store, keys, later)
    assert store.read("audit_log").where(F.col("created_at") == F.lit(later)).count() == 2
    assert log.select("id").distinct().count() == log.count()


def test_audit_compaction_keeps_every_row(spark, sf0001):
    from spendgate.sources.state import compact_append_only

    usage = read_table(spark, sf0001, "request_log")
    store = StateStore(spark, new_work_dir(spark, "compact"), seed_dir=sf0001)
    cycles.user_sync_cycle(store, usage, AS_OF)
    before = sorted(map(tuple, store.read("audit_log").collect()), key=str)
    assert compact_append_only(store, AS_OF + timedelta(minutes=1))
    assert sorted(map(tuple, store.read("audit_log").collect()), key=str) == before
    cycles.user_sync_cycle(store, usage, AS_OF + timedelta(hours=1))
    after = store.read("audit_log")
    assert after.count() >= len(before) and after.select("id").distinct().count() == after.count()


def test_same_batch_retries_but_a_new_batch_applies(spark, sf001):
    changes = read_table(spark, sf001, "budget_changes")
    store = StateStore(spark, new_work_dir(spark, "retry-batches"), seed_dir=sf001)
    assert cycles.apply_budget_changes(store, changes, AS_OF)
    assert not cycles.apply_budget_changes(store, changes, AS_OF)
    assert cycles.apply_budget_changes(store, changes.limit(2), AS_OF)
    assert cycles.set_default_budget(store, 1, 2, 3, "admin@x", AS_OF)
    assert not cycles.set_default_budget(store, 1, 2, 3, "admin@x", AS_OF)
    assert cycles.set_default_budget(store, 1, 2, None, "admin@x", AS_OF)
    assert store.read("default_budgets").count() == read_table(spark, sf001, "default_budgets").count() + 2
