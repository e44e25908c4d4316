"""Deliveries after the first load: evaluation, quarantine and hourly totals."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from spendgate.operators import cost, policy
from spendgate.plans import jobs
from spendgate.schemas import BUDGET_CHANGES, BUDGET_CONFIGS
from spendgate.sources.tables import read_table
from spendgate.streaming import jobs as stream_jobs
from tests.helpers import spark_rows


def test_incremental_evaluation_equals_the_cost_of_the_whole_log(spark, sf0001):
    """A requester seen at the last delivery has exactly the spend of the whole log at that clock."""
    found = stream_jobs.incremental_evaluation(spark, sf0001)
    loads = read_table(spark, sf0001, "request_loads")
    last = datetime.fromtimestamp(loads.agg(F.max(F.unix_seconds("loaded_at"))).first()[0], timezone.utc)
    log = read_table(spark, sf0001, "request_log").unionByName(loads.drop("load_id", "loaded_at"))
    costs = cost.user_costs(log, read_table(spark, sf0001, "endpoint_prices"), last).where("requester is not null")
    columns = [c for c in costs.columns if c != "requester"]
    wanted = costs.select(F.col("requester").alias("user_id"), *columns)
    assert spark_rows(found.where(F.col("updated_at") == F.lit(last)).select("user_id", *columns)) == spark_rows(wanted)
    assert found.select("id").distinct().count() == found.count() == found.select("user_id").distinct().count()


def test_quarantined_and_dated_rows_are_all_rows(spark, sf0001):
    found = dict(map(tuple, jobs.quarantined_rows(spark, sf0001).groupBy("source").count().collect()))
    for source, table, when in (("request_log", "request_loads", "event_time"),
                                ("fallback_log", "fallback_loads", "request_time")):
        rows = read_table(spark, sf0001, table)
        assert found.get(source, 0) + rows.where(F.col(when).isNotNull()).count() == rows.count()


@pytest.mark.parametrize("clock", ["2026-11-26T12:00:00Z", "2026-11-01T00:00:00Z"])
def test_windows_follow_from_hourly_totals(spark, sf0001, clock):
    hours = jobs.hourly_user_endpoint_totals(spark, sf0001)
    at = F.lit(datetime.fromisoformat(clock))
    before = hours.where(F.col("usage_hour") < at).select(
        "requester", "endpoint_name", F.col("usage_hour").alias("event_time"), "total_tokens", "request_count")
    exactly = hours.where((F.col("usage_hour") == at) & (F.col("on_hour_request_count") > 0)).select(
        "requester", "endpoint_name", F.col("usage_hour").alias("event_time"),
        F.col("on_hour_total_tokens").alias("total_tokens"), F.col("on_hour_request_count").alias("request_count"))
    found = (before.unionByName(exactly).where(F.col("event_time") >= F.date_trunc("day", at) - F.expr("interval 30 days"))
             .groupBy("requester", "endpoint_name").agg(F.sum("total_tokens"), F.sum("request_count")))
    wanted = cost.windowed_usage(read_table(spark, sf0001, "request_log"), clock)
    assert spark_rows(found.toDF("r", "e", "t", "n")) == spark_rows(
        wanted.select("requester", "endpoint_name", "total_tokens_30d", "request_count_30d").toDF("r", "e", "t", "n"))


def test_rejections_follow_the_order_of_changes(spark):
    # Made-up changes of one budget.
    at = datetime(2026, 11, 26, tzinfo=timezone.utc)
    rows = [(1, "delete", None), (2, "save", -1), (3, "delete", None), (4, "save", 5), (5, "delete", None),
            (6, "delete", None), (6, "delete", None)]
    changes = spark.createDataFrame(
        [(i, action, limit, at) for i, action, limit in rows], "change_id long, action string, n int, changed_at timestamp")
    values = {"entity_type": F.lit("user"), "entity_id": F.lit("a@example.com"), "daily_dollar_limit": F.col("n"),
              "is_custom": F.col("action") == "save"}
    changes = changes.select(*[(F.col(f.name) if f.name in changes.columns else values.get(f.name, F.lit(None)))
                               .cast(f.dataType).alias(f.name) for f in BUDGET_CHANGES])
    found = policy.budget_change_rejections(spark.createDataFrame([], BUDGET_CONFIGS), changes)
    assert sorted((r.change_id, r.reason) for r in found.collect()) == [
        (1, "unknown_key"), (2, "negative_limit"), (3, "unknown_key"), (6, "unknown_key")]
