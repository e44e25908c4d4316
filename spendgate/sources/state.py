"""Versioned storage of the service's state tables.

A state location holds one folder per completed run::

    <root>/runs/<run_id>/<attempt>/<table>/   Parquet, one folder per table
    <root>/_ledger/                           one row per completed run, numbered

A run writes every table it changes into a new attempt folder and appends
its ledger row last, so readers only ever see complete runs and a run that
stopped halfway is simply ignored.  Run ids are named by their clock
(``as_of``) and kind, so retrying a completed run finds it in the ledger and
writes nothing twice.  Tables a run did not change are read from the run
that last wrote them; before any run, from an optional seed folder holding
one ``<table>.parquet`` dataset per table; a table written nowhere reads as
empty with its declared schema.

A location has one writer: a streaming query, or the scheduler of the batch
jobs.  Should two runs overlap all the same, both take the same number in the
ledger; the first row with a number counts, and the other run fails unseen.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from spendgate.functions.ids import next_id_base
from spendgate.schemas import STATE_TABLES, TABLES
from spendgate.sources.files import exists
from spendgate.sources.tables import empty_table, read_or_empty, table_path

APPEND_ONLY = {"audit_log"}
"""Tables to which a run writes only its new rows; readers union every run's rows."""

LEDGER = StructType([
    StructField("seq", LongType(), False),
    StructField("run_id", StringType(), False),
    StructField("kind", StringType(), True),
    StructField("as_of", TimestampType(), True),
    StructField("path", StringType(), False),
    StructField("tables", StringType(), True),
    StructField("completed_at", TimestampType(), True),
    StructField("audit_high_id", LongType(), True),
])


class StateStore:
    """The state tables at one location, read from the latest complete run."""

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed_dir = seed_dir
        self._running = None

    # --- ledger ---
    def ledger(self) -> DataFrame:
        path = f"{self.root}/_ledger"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], LEDGER)
        return self.spark.read.schema(LEDGER).parquet(path)

    def _runs(self) -> list[Row]:
        """Completed runs, oldest first.

        The ledger holds one small row per run, so it is read to the driver.
        During a run it is read once: all its tables come from the same state.
        """
        if self._running is not None:
            return self._running
        first = {}
        for run in sorted(self.ledger().collect(), key=lambda run: (run["seq"], run["completed_at"], run["path"])):
            first.setdefault(run["seq"], run)
        return list(first.values())

    def audit_id_base(self):
        """Scalar column: the greatest audit id so far.

        Runs record the highest audit id they wrote in the ledger, so after the
        first run this is a literal and the audit log is never rescanned.
        """
        marks = [run["audit_high_id"] for run in self._runs() if run["audit_high_id"] is not None]
        if marks:
            return F.lit(max(marks)).cast("bigint")
        return next_id_base(self.read("audit_log"))

    def completed(self, run_id: str) -> bool:
        return any(run["run_id"] == run_id for run in self._runs())

    def _latest_writes(self) -> dict[str, str]:
        """Table name -> folder of the run that wrote it last."""
        return {t: run["path"] for run in self._runs() for t in run["tables"].split(",")}

    def seed(self, table: str) -> DataFrame:
        if self.seed_dir is not None:
            return read_or_empty(self.spark, table_path(self.seed_dir, table), table)
        return empty_table(self.spark, table)

    def read(self, table: str) -> DataFrame:
        if table in APPEND_ONLY:
            writes = [(run["path"], run["kind"]) for run in self._runs() if table in run["tables"].split(",")]
            bases = [i for i, (_, kind) in enumerate(writes) if kind == COMPACTION]
            if bases:
                # A compaction holds every row up to it; later runs append to it.
                writes = writes[bases[-1]:]
                df = self.spark.read.schema(TABLES[table]).parquet(f"{writes[0][0]}/{table}")
                paths = [p for p, _ in writes[1:]]
            else:
                df = self.seed(table)
                paths = [p for p, _ in writes]
            if paths:
                df = df.unionByName(self.spark.read.schema(df.schema).parquet(
                    *[f"{p}/{table}" for p in paths]))
            return df
        written = self._latest_writes().get(table)
        if written is not None:
            return read_or_empty(self.spark, f"{written}/{table}", table)
        return self.seed(table)

    def read_all(self) -> dict[str, DataFrame]:
        return {t: self.read(t) for t in STATE_TABLES}

    # --- writing a run ---
    def new_attempt(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}/attempt-{uuid.uuid4().hex[:12]}"

    def write(self, attempt: str, tables: dict[str, DataFrame]) -> None:
        """Write each table of a run; for an append-only table, only the run's new rows.

        The tables of one run are independent outputs, so their jobs are
        submitted together and share the cluster instead of running one by one.
        """
        def save(item):
            name, df = item
            df.write.mode("errorifexists").parquet(f"{attempt}/{name}")

        if len(tables) <= 1:
            for item in tables.items():
                save(item)
            return
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for done in [pool.submit(save, item) for item in tables.items()]:
                done.result()

    def commit(self, run_id: str, kind: str, as_of: datetime, attempt: str, tables) -> None:
        """Record a run as complete, in the place after the runs it has read.

        The highest audit id so far is carried forward, taken from this run's
        own audit rows when it wrote any (a small read of just those rows).
        """
        runs = self._runs()
        seq = (runs[-1]["seq"] if runs else 0) + 1
        high = [run["audit_high_id"] for run in runs if run["audit_high_id"] is not None]
        if "audit_log" in tables:
            written = self.spark.read.schema(TABLES["audit_log"]).parquet(f"{attempt}/audit_log") \
                .agg(F.max("id")).first()[0]
            if written is not None:
                high.append(written)
        row = (seq, run_id, kind, as_of, attempt, ",".join(tables), datetime.now(timezone.utc),
               max(high) if high else None)
        self.spark.createDataFrame([row], LEDGER).coalesce(1).write.mode("append").parquet(f"{self.root}/_ledger")
        self._running = None
        if attempt not in {run["path"] for run in self._runs()}:
            raise RuntimeError(f"another run on {self.root} finished during run {run_id}")

    def run(self, run_id: str, kind: str, as_of: datetime, build) -> bool:
        """Run ``build(store) -> {table: DataFrame}`` once for ``run_id``.

        Returns False without doing anything when the run already completed.
        """
        self._running = self._runs()
        try:
            if self.completed(run_id):
                return False
            tables = build(self)
            attempt = self.new_attempt(run_id)
            self.write(attempt, tables)
            self.commit(run_id, kind, as_of, attempt, list(tables))
            return True
        finally:
            self._running = None


COMPACTION = "compaction"


def compact_append_only(store: StateStore, as_of: datetime) -> bool:
    """Fold every append-only table (seed plus each run's rows) into one folder.

    Readers then open one folder plus the runs after it instead of one folder
    per run since the beginning.  Rows are unchanged; only files move.
    """
    return store.run(run_id(as_of, COMPACTION), COMPACTION, as_of,
                     lambda st: {t: st.read(t) for t in sorted(APPEND_ONLY)})


def run_id(as_of: datetime, kind: str) -> str:
    """Sortable run id: the full UTC clock, then the kind."""
    return f"{as_of.astimezone(timezone.utc):%Y%m%dT%H%M%S.%f}Z-{kind}"
