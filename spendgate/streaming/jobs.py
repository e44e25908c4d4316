"""Streaming jobs over a data folder, run until every present file is processed.

Each function streams one table of ``data_dir`` (``availableNow`` trigger),
keeps its progress in a checkpoint folder under the cluster's checkpoint
location, and returns the table the stream maintains.  In production the
same builders run with a processing-time trigger over a landing folder.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendgate.operators.telemetry import attribute_metrics
from spendgate.schemas import INGESTED_USAGE
from spendgate.session import new_work_dir
from spendgate.sources.state import StateStore
from spendgate.sources.tables import read_table
from spendgate.streaming import telemetry as tel
from spendgate.streaming import usage as us

STREAM_AS_OF = datetime(2026, 12, 1, 0, 0, tzinfo=timezone.utc)
"""Default trigger clock of a replayed stream: the end of the bundled log."""

AVAILABLE_NOW = {"availableNow": True}


def stream_source(data_dir: str, name: str) -> str:
    """A file-stream path matching exactly the table's dataset in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request log into a new date-partitioned table; return the table."""
    root = new_work_dir(spark, "stream-ingest")
    for q in us.start_ingest(us.usage_stream(spark, stream_source(data_dir, "request_log")),
                             root, f"{root}/_checkpoints", AVAILABLE_NOW):
        _run(q)
    return spark.read.schema(INGESTED_USAGE).parquet(f"{root}/data")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily totals from the request-log stream, for the last 31 dates."""
    root = new_work_dir(spark, "stream-daily")
    totals = us.UsageTotals(spark, f"{root}/totals")
    q = (us.usage_stream(spark, stream_source(data_dir, "request_log")).writeStream
         .foreachBatch(lambda rows, batch_id: totals.add(rows, batch_id, STREAM_AS_OF))
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(**AVAILABLE_NOW).start())
    _run(q)
    return us.recent_daily_totals(totals.daily.read())


def _usage_service(spark, data_dir, label, as_of, evaluate, sync):
    root = new_work_dir(spark, label)
    store = StateStore(spark, f"{root}/state", seed_dir=data_dir)
    service = us.UsageService(store, us.UsageTotals(spark, f"{root}/totals"),
                              read_table(spark, data_dir, "endpoint_prices"), as_of,
                              evaluate=evaluate, sync=sync)
    _run(service.start(us.usage_stream(spark, stream_source(data_dir, "request_log")),
                       f"{root}/_checkpoint", AVAILABLE_NOW))
    return store


def stream_evaluation(spark: SparkSession, data_dir: str, as_of=STREAM_AS_OF) -> DataFrame:
    """Keep snapshots and warnings current from the log stream; return the snapshots."""
    return _usage_service(spark, data_dir, "stream-evaluation", as_of, True, False) \
        .read("usage_snapshots")


def incremental_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate after every delivery of log files from stored totals; return the last snapshots.

    The log so far is summed up once.  Each delivery then adds its own rows, and
    one evaluation runs at its time, so no closed day is read again.
    """
    root = new_work_dir(spark, "incremental-evaluation")
    store = StateStore(spark, f"{root}/state", seed_dir=data_dir)
    totals, prices = us.UsageTotals(spark, f"{root}/totals"), read_table(spark, data_dir, "endpoint_prices")
    deliveries = read_table(spark, data_dir, "request_loads")
    micros = deliveries.select(F.unix_micros("loaded_at").alias("at")).distinct().orderBy("at").collect()
    clocks = [datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=row["at"]) for row in micros]
    if clocks:
        totals.add(read_table(spark, data_dir, "request_log"), 0, clocks[0])
    for number, clock in enumerate(clocks, 1):
        delivered = deliveries.where(F.col("loaded_at") == F.lit(clock)).drop("load_id", "loaded_at")
        us.UsageService(store, totals, prices, clock, sync=False).process(delivered, number)
    return store.read("usage_snapshots")


def stream_user_sync(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Enroll requesters as they appear in the log stream; return the budget configs.

    Without ``as_of`` each trigger stamps enrollments with its own time.
    """
    return _usage_service(spark, data_dir, "stream-user-sync", as_of, False, True) \
        .read("budget_configs")


def stream_session_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the session-to-user mapping current from the registration stream."""
    root = new_work_dir(spark, "stream-sessions")
    table = tel.SessionMappings(spark, f"{root}/mappings")
    q = (tel.session_mapping_stream(
        tel.registrations_stream(spark, stream_source(data_dir, "session_registrations")))
         .writeStream.outputMode("update").foreachBatch(table.write_batch)
         .option("checkpointLocation", f"{root}/_checkpoint").trigger(**AVAILABLE_NOW).start())
    _run(q)
    return table.read()


def stream_otel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user telemetry totals from the metric stream, attributed via current owners."""
    root = new_work_dir(spark, "stream-otel")
    _run(tel.start_points(tel.metrics_stream(spark, stream_source(data_dir, "otel_metrics")),
                          f"{root}/points", f"{root}/_checkpoint"))
    points = spark.read.schema(tel.STORED_POINTS).parquet(f"{root}/points")
    return attribute_metrics(points, read_table(spark, data_dir, "session_registrations"))
