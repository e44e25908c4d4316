"""Physical plans have the intended shape: one scan, pushed filters, no Python in the hot path."""

import contextlib
import io
import re

import pytest

from spendgate.plans import jobs


def plan_of(df, mode="simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_user_costs_scans_once_with_pushed_time_filter_and_broadcast_prices(spark, sf001):
    plan = plan_of(jobs.user_costs(spark, sf001), "formatted")
    assert len(re.findall(r"Location: .*request_log", plan)) == 1
    assert re.search(r"PushedFilters: \[IsNotNull\(event_time\), GreaterThanOrEqual\(event_time", plan)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "destination_model" not in read_schema and "requester_type" not in read_schema


def test_aggregation_runs_before_the_first_shuffle(spark, sf001):
    plan = plan_of(jobs.user_costs(spark, sf001))
    lines = plan.splitlines()
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(requester" in line
                         and "endpoint_name" in line)
    assert "partial_sum" in lines[first_exchange + 1]


def test_telemetry_attribution_reads_points_once(spark, sf001):
    plan = plan_of(jobs.attribute_metrics(spark, sf001))
    assert len(re.findall(r"FileScan parquet .*otel_metrics", plan)) == 1


BATCH = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
         and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
         and name not in {"cycle_replay", "evaluation_cycle", "user_sync_cycle", "upsert_budgets",
                          "delete_budgets", "apply_budget_changes", "set_default_budget", "state_tables",
                          "ingest_request_log", "ingest_fallback_log", "split_identities"}]


@pytest.mark.parametrize("name", BATCH)
def test_no_python_udfs_in_batch_queries(spark, sf0001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf0001))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


def test_spellings_are_compared_per_requester_not_per_request(spark, sf0001):
    """Composing Unicode needs Python; only aggregated rows may reach it."""
    plan = plan_of(jobs.split_identities(spark, sf0001))
    assert plan.index("ArrowEvalPython") < plan.index("HashAggregate(keys=[requester") < plan.index("request_log")
