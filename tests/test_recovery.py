"""Runs that were killed, repeated or overlap leave the state as one clean run would."""

import os
import signal
import subprocess
import sys
import time
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendgate.operators.telemetry import attribute_metrics
from spendgate.plans import cycles
from spendgate.plans.ingest import UsageTable
from spendgate.schemas import OTEL_METRICS, USAGE
from spendgate.sources.prices import price_table
from spendgate.sources.state import StateStore
from spendgate.sources.tables import read_table

NOON = datetime(2026, 11, 26, 12, tzinfo=timezone.utc)

KILLED_RUN = """
import sys, time
from datetime import datetime, timezone
from spendgate.session import build_session
from spendgate.sources.state import StateStore
spark = build_session("local[1]")
store = StateStore(spark, sys.argv[1], seed_dir=sys.argv[2])
def build(st):
    st.write(st.new_attempt("killed"), {"budget_warnings": st.read("budget_warnings")})
    print("WRITING", flush=True)
    time.sleep(600)
store.run("killed", "evaluation", datetime.now(timezone.utc), build)
"""


def test_a_killed_run_leaves_nothing_and_the_next_one_completes_once(spark, sf0001, tmp_path):
    root = str(tmp_path / "state")
    paths = os.pathsep.join([str(Path(cycles.__file__).parents[2]), os.environ.get("PYTHONPATH", "")])
    other = subprocess.Popen([sys.executable, "-c", KILLED_RUN, root, sf0001], stdout=subprocess.PIPE,
                             stderr=subprocess.DEVNULL, text=True, start_new_session=True,
                             env=os.environ | {"PYTHONPATH": paths})
    assert any("WRITING" in line for line in other.stdout)
    os.killpg(other.pid, signal.SIGKILL)
    other.wait()
    store = StateStore(spark, root, seed_dir=sf0001)
    log, prices = read_table(spark, sf0001, "request_log"), read_table(spark, sf0001, "endpoint_prices")
    assert cycles.evaluation_cycle(store, log, prices, NOON)
    audit = store.read("audit_log").count()
    assert not cycles.evaluation_cycle(store, log, prices, NOON)
    assert store.read("audit_log").count() == audit
    assert store.ledger().count() == 1


def test_of_two_overlapping_runs_the_later_one_fails_unseen(spark, sf0001, tmp_path):
    first, second = (StateStore(spark, str(tmp_path / "state"), seed_dir=sf0001) for _ in range(2))
    configs = lambda store, n: {"budget_configs": store.read("budget_configs").limit(n)}

    def overtaken(store):
        assert second.run("second", "test", NOON, lambda other: configs(other, 2))
        return configs(store, 1)

    with pytest.raises(RuntimeError, match="another run"):
        first.run("first", "test", NOON, overtaken)
    assert first.read("budget_configs").count() == 2
    assert first.run("first", "test", NOON, lambda store: configs(store, 1))
    assert second.read("budget_configs").count() == 1


def test_different_hand_resolves_at_one_clock_both_apply(spark, sf0001, tmp_path):
    store = StateStore(spark, str(tmp_path / "state"), seed_dir=sf0001)
    active = store.read("budget_warnings").where("is_active").select("user_id", "reason").orderBy("id")
    one, two = ([tuple(row)] for row in active.limit(2).collect())
    before = store.read("budget_warnings").where("is_active").count()
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, reason string")
    assert cycles.resolve_and_audit(store, frame(one), NOON)
    assert cycles.resolve_and_audit(store, frame(two), NOON)
    assert not cycles.resolve_and_audit(store, frame(one), NOON)
    assert store.read("budget_warnings").where("is_active").count() == before - 2


def test_a_folder_loaded_again_adds_exactly_its_new_files(spark, sf0001, tmp_path):
    log, folder = read_table(spark, sf0001, "request_log"), str(tmp_path / "landing")
    table = UsageTable(spark, str(tmp_path / "table"))
    log.limit(60).coalesce(1).write.parquet(folder)
    assert table.load_request_log(folder)
    log.limit(7).coalesce(1).write.mode("append").parquet(folder)
    assert table.load_request_log(folder)
    assert not table.load_request_log(folder)
    assert table.read().count() + table.quarantined().count() == 67


def test_a_load_that_stopped_halfway_is_redone(spark, sf0001, tmp_path, monkeypatch):
    source, table = f"{sf0001}/request_log.parquet", UsageTable(spark, str(tmp_path / "table"))
    record = UsageTable._record

    def stop_before_the_end(self, load, kind, source, done):
        if done:
            raise KeyboardInterrupt
        record(self, load, kind, source, done)

    with monkeypatch.context() as patched:
        patched.setattr(UsageTable, "_record", stop_before_the_end)
        with pytest.raises(KeyboardInterrupt):
            table.load_request_log(source)
    assert table.read().count() == 0
    assert table.load_request_log(source)
    assert table.read().count() == read_table(spark, sf0001, "request_log").where("event_time is not null").count()


def test_a_repeated_price_fails_whatever_is_read(spark):
    # Made-up prices.
    doubled = spark.createDataFrame([("a", 1, 1), ("a", 1, 1)], "endpoint_name string, input_rate int, output_rate int")
    with pytest.raises(Exception, match="repeats endpoint a"):
        price_table(doubled).count()


def test_points_that_differ_only_in_their_resource_are_two(spark, sf0001):
    point = read_table(spark, sf0001, "otel_metrics").where("metric_type = 'sum'").limit(1)
    kind = OTEL_METRICS["resource"].dataType
    other = point.withColumn("resource", F.from_json(F.lit('{"dropped_attributes_count": 7}'), kind))
    points = point.unionByName(point).unionByName(other)
    assert attribute_metrics(points, read_table(spark, sf0001, "session_registrations")).first()["points"] == 2


def test_of_points_at_one_time_the_same_one_counts_in_any_order(spark, sf0001):
    point = read_table(spark, sf0001, "otel_metrics").where("metric_type = 'gauge'").limit(1)
    if not point.count():
        point = read_table(spark, sf0001, "otel_metrics").where(
            "metric_type = 'sum' and sum.aggregation_temporality ilike '%cumulative%'").limit(1)
    field = point.first()["metric_type"]
    points = [point.withColumn(field, F.col(field).withField("value", F.lit(float(value)))) for value in range(5)]
    owners = read_table(spark, sf0001, "session_registrations")
    totals = set()
    for order in (points, points[::-1], points[2:] + points[:2]):
        rows = order[0]
        for other in order[1:]:
            rows = rows.unionByName(other)
        totals.add(attribute_metrics(rows.coalesce(1), owners).first()["total"])
    assert len(totals) == 1
