"""Streams, once every file is read, equal the batch jobs over the same tables."""

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendgate.operators import cost, enforcement
from spendgate.operators.telemetry import attribute_metrics
from spendgate.plans import jobs
from spendgate.schemas import INGESTED_USAGE, USAGE
from spendgate.sources.state import StateStore
from spendgate.sources.tables import read_table
from spendgate.streaming import jobs as stream_jobs
from spendgate.streaming import telemetry as tel
from spendgate.streaming import usage as us
from spendgate.streaming.sink import RunningTable
from tests.helpers import spark_rows

END = datetime(2026, 12, 1, tzinfo=timezone.utc)


def test_stream_ingest_equals_batch_ingest(spark, sf001):
    assert spark_rows(stream_jobs.stream_ingest_request_log(spark, sf001)) == \
        spark_rows(jobs.ingest_request_log(spark, sf001))


def test_stream_daily_totals_equal_batch_totals_on_recent_dates(spark, sf001):
    streamed = stream_jobs.stream_daily_totals(spark, sf001)
    batch = jobs.daily_user_endpoint_totals(spark, sf001)
    newest = batch.agg(F.max("usage_date")).first()[0]
    recent = batch.where(F.col("usage_date") >= F.date_sub(F.lit(newest), 30))
    assert spark_rows(streamed) == spark_rows(recent)


def test_stream_evaluation_snapshots_equal_batch_merge(spark, sf001):
    streamed = stream_jobs.stream_evaluation(spark, sf001, as_of=END)
    costs = cost.user_costs(read_table(spark, sf001, "request_log"),
                            read_table(spark, sf001, "endpoint_prices"), END)
    batch = enforcement.merge_snapshots(read_table(spark, sf001, "usage_snapshots"), costs, END)
    cols = [c for c in batch.columns if c != "id"]
    assert spark_rows(streamed.select(cols)) == spark_rows(batch.select(cols))
    keys = streamed.groupBy("user_id").count().where("count > 1").count()
    assert keys == 0


def test_stream_user_sync_enrolls_every_named_requester(spark, sf001):
    configs = stream_jobs.stream_user_sync(spark, sf001)
    log = read_table(spark, sf001, "request_log")
    named = log.where(F.col("requester").isNotNull() & (F.col("requester") != "")) \
        .select("requester").distinct()
    users = configs.where(F.col("entity_type") == "user").select(F.col("entity_id").alias("requester"))
    assert named.join(users, "requester", "left_anti").count() == 0
    assert configs.groupBy("entity_type", "entity_id").count().where("count > 1").count() == 0
    assert configs.select("id").distinct().count() == configs.count()


def test_stream_session_mappings_equal_batch(spark, sf001):
    assert spark_rows(stream_jobs.stream_session_mappings(spark, sf001)) == \
        spark_rows(jobs.merge_sessions(spark, sf001))


def test_stream_otel_attribution_equals_batch(spark, sf001):
    assert spark_rows(stream_jobs.stream_otel_attribution(spark, sf001)) == \
        spark_rows(jobs.attribute_metrics(spark, sf001))


def test_scheduled_run_expires_warnings_without_new_rows(spark, sf0001):
    from spendgate.session import new_work_dir

    root = new_work_dir(spark, "stream-scheduled")
    store = StateStore(spark, f"{root}/state", seed_dir=sf0001)
    service = us.UsageService(store, us.UsageTotals(spark, f"{root}/totals"),
                              read_table(spark, sf0001, "endpoint_prices"), as_of=END)
    stream_jobs._run(service.start(us.usage_stream(spark, stream_jobs.stream_source(sf0001, "request_log")),
                                   f"{root}/_checkpoint"))
    later = datetime(2026, 12, 8, tzinfo=timezone.utc)
    assert service.run_scheduled(later)
    assert not service.run_scheduled(later)
    warnings_after = store.read("budget_warnings")
    assert warnings_after.where(F.col("is_active") & (F.col("expires_at") <= F.lit(later))).count() == 0


def test_streams_resume_from_checkpoint_without_loss_or_duplicates(spark, sf001, tmp_path):
    # Land the log in two files, restarting the streams between them.
    log = pq.read_table(f"{sf001}/request_log.parquet")
    half = log.num_rows // 2
    landing = tmp_path / "landing"
    landing.mkdir()
    out = str(tmp_path / "out")
    totals = us.UsageTotals(spark, str(tmp_path / "totals"))

    def run():
        stream = us.usage_stream(spark, str(landing), max_files_per_trigger=1)
        for q in us.start_ingest(stream, out, str(tmp_path / "cp-ingest")):
            stream_jobs._run(q)
        q = (us.usage_stream(spark, str(landing), max_files_per_trigger=1).writeStream
             .foreachBatch(lambda rows, batch_id: totals.add(rows, batch_id, END))
             .option("checkpointLocation", str(tmp_path / "cp-totals")).trigger(availableNow=True).start())
        stream_jobs._run(q)

    pq.write_table(log.slice(0, half), landing / "part-1.parquet")
    run()
    pq.write_table(log.slice(half), landing / "part-2.parquet")
    run()
    run()  # nothing new: changes nothing
    ingested = spark.read.schema(INGESTED_USAGE).parquet(f"{out}/data")
    assert spark_rows(ingested) == spark_rows(jobs.ingest_request_log(spark, sf001))
    kept = F.col("usage_date") >= F.lit(END.date() - timedelta(days=us.KEPT_DAYS))
    assert spark_rows(totals.daily.read()) == spark_rows(jobs.daily_user_endpoint_totals(spark, sf001).where(kept))


def usage_rows(spark, rows):
    """Made-up requests from (requester, event time) pairs, of one token each."""
    values = {"endpoint_name": F.lit("e"), "input_tokens": F.lit(1), "output_tokens": F.lit(0), "total_tokens": F.lit(1)}
    rows = spark.createDataFrame(rows, "requester string, event_time timestamp")
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else values.get(f.name, F.lit(None)))
                         .cast(f.dataType).alias(f.name) for f in USAGE])


def test_a_hundred_days_store_a_bounded_number_of_dates(spark, tmp_path):
    """Late rows of the last 31 days count, and a row dated far ahead removes nothing."""
    totals, first = us.UsageTotals(spark, str(tmp_path / "totals")), datetime(2026, 1, 1, 12, tzinfo=timezone.utc)
    day = timedelta(days=1)
    for batch in range(10):
        days = [first + i * day for i in range(10 * batch, 10 * batch + 10)]
        rows = [row for at in days for row in (("a", at), ("late", at - 31 * day))]
        clock = days[-1]
        totals.add(usage_rows(spark, rows + [("ahead", first + 350 * day)] * (batch == 5)), batch, clock)
    totals.add(usage_rows(spark, rows), batch, clock)  # replayed after a restart
    stored = [(row["requester"], row["usage_date"], row["request_count"]) for row in totals.daily.read().collect()]
    assert len({date for _, date, _ in stored}) == us.KEPT_DAYS + 2
    assert ("ahead", (first + 350 * day).date(), 1) in stored
    assert {date: n for name, date, n in stored if name == "late"} == {
        (clock - i * day).date(): 1 for i in range(31, us.KEPT_DAYS + 1)}
    windows = {row["requester"]: row["request_count_30d"] for row in totals.windowed(clock).collect()}
    assert windows == {"a": 31}
    files = [path for path in (tmp_path / "totals" / "daily").rglob("*.parquet")]
    assert len({path.parent for path in files}) == 2


def test_a_running_table_survives_a_batch_that_stopped_halfway(spark, tmp_path):
    schema = spark.createDataFrame([], "k string, v long").schema
    table, add = RunningTable(spark, str(tmp_path / "t"), schema), lambda v: (
        lambda stored: stored.unionByName(spark.createDataFrame([("a", v)], schema)).groupBy("k").agg(F.sum("v").alias("v")))
    for batch, value in ((0, 1), (1, 10), (2, 100), (2, 100), (3, 1000), (3, 1000)):
        table.update(batch, add(value))
    assert [tuple(row) for row in table.read().collect()] == [("a", 1111)]


@pytest.fixture
def newest_first(spark, sf001, tmp_path):
    """A table as two files: its newer half first, then the older half in a file dated a month back."""
    def land(name, order_by):
        rows = read_table(spark, sf001, name).withColumn("_order", order_by).orderBy("_order").toArrow()
        rows = rows.drop_columns(["_order"])
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir()
        half = rows.num_rows // 2
        pq.write_table(rows.slice(half), folder / "a.parquet")
        yield str(folder)
        pq.write_table(rows.slice(0, half), folder / "b.parquet")
        old = time.time() - 30 * 86400
        os.utime(folder / "b.parquet", (old, old))
        yield str(folder)
    return land


def test_late_and_old_files_count_in_every_usage_stream(spark, sf001, tmp_path, newest_first):
    store = StateStore(spark, str(tmp_path / "state"), seed_dir=sf001)
    noon = datetime(2026, 11, 26, 12, tzinfo=timezone.utc)
    prices = read_table(spark, sf001, "endpoint_prices")
    service = us.UsageService(store, us.UsageTotals(spark, str(tmp_path / "totals")), prices, as_of=noon)
    for folder in newest_first("request_log", F.col("event_time")):
        stream = us.usage_stream(spark, folder)
        stream_jobs._run(service.start(stream, str(tmp_path / "cp")))
        for q in us.start_ingest(stream, str(tmp_path / "table"), str(tmp_path / "cp-ingest")):
            stream_jobs._run(q)
    log = read_table(spark, sf001, "request_log")
    assert spark.read.schema(INGESTED_USAGE).parquet(str(tmp_path / "table" / "data")).count() == \
        log.where("event_time is not null").count()
    # The clock is inside a day: of that day, only the requests before noon count.
    wanted = enforcement.merge_snapshots(read_table(spark, sf001, "usage_snapshots"),
                                         cost.user_costs(log, prices, noon), noon)
    columns = [c for c in wanted.columns if c not in ("id", "updated_at")]
    assert spark_rows(store.read("usage_snapshots").select(columns)) == spark_rows(wanted.select(columns))
    users = store.read("budget_configs").where("entity_type = 'user'").select(F.col("entity_id").alias("requester"))
    named = log.where("requester is not null and requester != ''").select("requester").distinct()
    assert named.join(users, "requester", "left_anti").count() == 0


def test_late_and_old_files_count_in_the_telemetry_streams(spark, sf001, tmp_path, newest_first):
    when = F.coalesce("sum.time_unix_nano", "gauge.time_unix_nano", "histogram.time_unix_nano")
    for folder in newest_first("otel_metrics", when):
        stream_jobs._run(tel.start_points(tel.metrics_stream(spark, folder), str(tmp_path / "points"),
                                          str(tmp_path / "cp")))
    points = spark.read.schema(tel.STORED_POINTS).parquet(str(tmp_path / "points"))
    assert points.count() == read_table(spark, sf001, "otel_metrics").count()
    owners = read_table(spark, sf001, "session_registrations")
    assert spark_rows(attribute_metrics(points, owners)) == spark_rows(jobs.attribute_metrics(spark, sf001))
