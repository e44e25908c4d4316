"""Streaming jobs over the request log: ingest, daily totals, evaluation and user sync.

Progress lives in each query's checkpoint folder.  File sinks are
exactly-once by themselves; ``foreachBatch`` sinks key their writes by batch
id, so a batch replayed after a restart writes nothing twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from spendgate.functions.periods import utc, windows
from spendgate.operators import audit, cost, policy
from spendgate.plans.cycles import evaluation_changes
from spendgate.plans.ingest import with_event_date
from spendgate.schemas import INGESTED_USAGE, USAGE
from spendgate.session import work_root
from spendgate.sources.files import file_stream, read_stored, write_partitions
from spendgate.sources.state import StateStore, run_id
from spendgate.streaming.sink import RunningTable

DAILY_TOTALS = StructType([
    StructField("requester", StringType(), True),
    StructField("endpoint_name", StringType(), True),
    StructField("usage_date", DateType(), True),
    StructField("input_tokens", LongType(), True),
    StructField("output_tokens", LongType(), True),
    StructField("total_tokens", LongType(), True),
    StructField("request_count", LongType(), True),
])
DAILY_KEYS = ["requester", "endpoint_name", "usage_date"]

KEPT_DAYS = 45
"""Days before the clock for which daily totals are stored; spend windows reach back 30."""


def usage_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The request log as a stream of files, read with its declared schema."""
    return file_stream(spark, USAGE, source, max_files_per_trigger)


def start_ingest(usage: DataFrame, table_root: str, checkpoint_root: str,
                 trigger: dict | None = None) -> list[StreamingQuery]:
    """Load streamed rows into ``<table_root>/data``, partitioned by ``event_date``.

    Rows without ``event_time`` go to ``<table_root>/quarantine``.  Both
    outputs are file sinks, whose commit log makes restarts exactly-once;
    late rows are never dropped (no watermark).
    """
    trigger = trigger or {"availableNow": True}
    rows = with_event_date(usage)
    placed = (rows.where(F.col("event_time").isNotNull()).writeStream.format("parquet")
              .partitionBy("event_date").option("path", f"{table_root}/data")
              .option("checkpointLocation", f"{checkpoint_root}/ingest-data")
              .trigger(**trigger).start())
    quarantined = (rows.where(F.col("event_time").isNull()).writeStream.format("parquet")
                   .option("path", f"{table_root}/quarantine")
                   .option("checkpointLocation", f"{checkpoint_root}/ingest-quarantine")
                   .trigger(**trigger).start())
    return [placed, quarantined]


class UsageTotals:
    """Stored usage from which spend at any clock follows without the raw log.

    ``daily`` has token and request totals per requester, endpoint and UTC
    date.  Every batch adds its own sums, so late rows reach their closed day, and
    drops dates more than ``KEPT_DAYS`` before its clock, which no window reaches
    any more; a row dated ahead of the clock removes nothing.  ``requests`` has the
    single requests of days that were not over when they arrived, partitioned by
    date: the day of the clock is priced from these, up to the clock.  Clocks must
    not go back by a day or more.  Rows without an event time are in ``quarantine``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.daily = RunningTable(spark, f"{root}/daily", DAILY_TOTALS)

    def add(self, rows: DataFrame, batch_id: int, as_of: datetime) -> None:
        """Take in one batch of raw rows; a batch taken in before changes nothing."""
        day = windows(as_of).day
        dated = with_event_date(rows.where("event_time is not null")).withColumn("batch", F.lit(batch_id))
        write_partitions(rows.where("event_time is null").withColumn("batch", F.lit(batch_id)),
                         f"{self.root}/quarantine", "batch")
        write_partitions(dated.where(F.col("event_time") >= F.lit(day)), f"{self.root}/requests", "event_date", "batch")
        new = cost.daily_user_endpoint_totals(dated)
        kept = F.col("usage_date") >= F.lit(day.date() - timedelta(days=KEPT_DAYS))
        self.daily.update(batch_id, lambda stored: stored.unionByName(new).where(kept).groupBy(*DAILY_KEYS).agg(
            *[F.sum(c).alias(c) for c in DAILY_TOTALS.fieldNames() if c not in DAILY_KEYS]))

    def quarantine(self) -> DataFrame:
        return read_stored(self.spark, f"{self.root}/quarantine", USAGE)

    def windowed(self, as_of: datetime) -> DataFrame:
        """The three spend windows at ``as_of``, as :func:`cost.windowed_usage` over the log."""
        requests = read_stored(self.spark, f"{self.root}/requests", INGESTED_USAGE)
        return cost.windowed_stored_usage(self.daily.read(), requests, as_of)


def recent_daily_totals(totals: DataFrame, days: int = 30) -> DataFrame:
    """Rows dated within ``days`` days before the newest date in the table."""
    newest = totals.agg(F.max("usage_date")).scalar()
    return totals.where(F.col("usage_date") >= F.date_sub(newest, days))


class UsageService:
    """One writer per state location for everything driven by the request-log stream.

    Every micro-batch adds its usage to the stored totals, then in a single run
    on the state store enrolls the batch's new requesters (``sync``) and
    evaluates budgets from the totals (``evaluate``).  Costs come from token
    totals, never from rounded dollars, so they equal a batch job over the
    whole log.  ``as_of`` fixes the clock of every trigger (for replays);
    without it each trigger uses the current time.
    """

    def __init__(self, store: StateStore, totals: UsageTotals, prices: DataFrame,
                 as_of: datetime | str | None = None, evaluate: bool = True, sync: bool = True,
                 name: str = "usage"):
        self.store, self.totals, self.prices, self.name = store, totals, prices, name
        self.as_of = utc(as_of) if as_of is not None else None
        self.evaluate, self.sync = evaluate, sync

    def _clock(self) -> datetime:
        return self.as_of or datetime.now(timezone.utc)

    def _build(self, as_of: datetime, requesters: DataFrame | None):
        def build(st: StateStore):
            tables: dict[str, DataFrame] = {}
            entries = None
            configs = st.read("budget_configs")
            if self.sync and requesters is not None:
                enrolled = policy.enroll_requesters(requesters, configs, st.read("default_budgets"),
                                                    as_of).checkpoint(eager=True)
                configs = configs.unionByName(enrolled)
                tables["budget_configs"] = configs
                entries = audit.auto_assign_entries(enrolled, policy.AUTO_ASSIGN_SOURCE)
            if self.evaluate:
                costs = cost.costs_per_requester(cost.price_usage(
                    self.totals.windowed(as_of), self.prices)).checkpoint(eager=True)
                evaluated = evaluation_changes(_Overlay(st, tables), costs, as_of)
                eval_entries = evaluated.pop("audit_entries")
                entries = eval_entries if entries is None else entries.unionByName(eval_entries)
                tables.update(evaluated)
            if entries is not None:
                tables["audit_log"] = audit.audit_rows(st.read("audit_log"), entries, as_of,
                                                       st.audit_id_base())
            return tables
        return build

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler for raw request-log rows.

        The run is named by the stream and batch id, so a batch replayed
        after a restart finds its completed run and changes nothing.
        """
        as_of = self._clock()
        work_root(batch.sparkSession)
        batch.persist()
        try:
            self.totals.add(batch, batch_id, as_of)
            self.store.run(f"stream-{self.name}-{batch_id:012d}", "stream", as_of,
                           self._build(as_of, batch.select("requester")))
        finally:
            batch.unpersist()

    def run_scheduled(self, as_of: datetime | str | None = None) -> bool:
        """An evaluation without new rows, e.g. at midnight or when warnings expire."""
        as_of = utc(as_of) if as_of is not None else self._clock()
        work_root(self.store.spark)
        return self.store.run(run_id(as_of, "scheduled"), "scheduled", as_of,
                              self._build(as_of, None))

    def start(self, usage: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        return (usage.writeStream
                .foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())


class _Overlay:
    """A store view where tables changed earlier in the same run replace stored ones."""

    def __init__(self, store: StateStore, changed: dict[str, DataFrame]):
        self.store, self.changed = store, changed

    def read(self, table: str) -> DataFrame:
        return self.changed[table] if table in self.changed else self.store.read(table)

    def audit_id_base(self):
        return self.store.audit_id_base()
