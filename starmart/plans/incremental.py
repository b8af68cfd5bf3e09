"""Incremental extraction of staging changes, tracked in a checkpoint ledger.

The ledger holds one row per load run and table: the high-water mark
(``last_sync_timestamp``), run time, rows processed and ``success`` or
``failed``. A table's mark is its newest successful mark; failed runs are
ignored. Data and ledger cannot commit together, so the data goes first, as
the version of the staging copy named after the starting mark: a retry after
a stop before the ledger row publishes a newer attempt of that same version,
which supersedes the first instead of adding a second copy, and once the
ledger row exists the next run starts after the new mark.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import cdc
from starmart.sinks.tables import TableStore
from starmart.sources.staging import SYNCED_AT

LEDGER_SCHEMA = (
    "table_name string, last_sync_timestamp timestamp, last_run_time timestamp, rows_processed bigint, status string"
)
REPORT_SCHEMA = "table_name string, previous_mark_us bigint, rows_extracted bigint, new_mark_us bigint"
log_ = logging.getLogger(__name__)
SUCCESS, FAILED = "success", "failed"


def checkpoint_marks(ledger: DataFrame) -> DataFrame:
    """Per table: newest successful mark, latest run time, the latest run's
    status (a failed run wins a tie), successful runs and rows they loaded."""
    ok = F.col("status") == SUCCESS
    latest = F.max(F.struct(F.col("last_run_time"), (F.col("status") == FAILED).alias("failed"), F.col("status")))
    return ledger.groupBy("table_name").agg(
        F.max(F.when(ok, F.col("last_sync_timestamp"))).alias("success_mark"),
        F.max("last_run_time").alias("last_run_time"),
        latest["status"].alias("last_status"),
        F.count_if(ok).alias("successful_runs"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("long").alias("rows_loaded"),
    )


@dataclass
class Ledger:
    """The checkpoint ledger, an append-only Parquet dataset at ``path``."""

    spark: SparkSession
    path: str

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return bool(p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(p))

    def ensure(self, history: DataFrame | None = None) -> None:
        """Create the ledger if absent, seeded with ``history`` rows when given."""
        if not self._exists():
            rows = history if history is not None else self.spark.createDataFrame([], LEDGER_SCHEMA)
            rows.select(*[c.split()[0] for c in LEDGER_SCHEMA.split(", ")]).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def marks_us(self) -> dict[str, int | None]:
        """Newest successful mark per table, in microseconds since the epoch.

        The ledger holds a handful of rows per table, so the marks are
        collected: one small row per table.
        """
        rows = checkpoint_marks(self.read()).select(
            "table_name", F.unix_micros("success_mark").alias("mark")
        ).collect()
        return {r["table_name"]: r["mark"] for r in rows}

    def record(self, table: str, mark_us: int | None, run_time: dt.datetime, rows: int, status: str) -> None:
        row = self.spark.createDataFrame(
            [(table, mark_us, run_time, rows, status)],
            "table_name string, mark bigint, last_run_time timestamp, rows_processed bigint, status string",
        )
        row.select(
            "table_name",
            F.timestamp_micros("mark").alias("last_sync_timestamp"),
            "last_run_time",
            "rows_processed",
            "status",
        ).write.mode("append").parquet(self.path)


def extract_version(mark_us: int | None) -> str:
    """Version of a staging copy holding the changes after a mark."""
    return "from-all" if mark_us is None else f"from-{mark_us:020d}"


def read_staging_copy(spark: SparkSession, staging_root: str, table: str) -> DataFrame:
    """Every extract appended to a table's staging copy, each once."""
    return TableStore(spark, staging_root).read_since(table)


def incremental_load(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    ledger: Ledger,
    staging_root: str,
    run_time: dt.datetime | None = None,
    parallel: int = 4,
) -> DataFrame:
    """Extract each log's changes after its mark, write them to the staging
    copy, then append a ledger row. Returns per table the previous mark, rows
    extracted and the new mark (the previous one when nothing was new). A
    failed table has NULL rows extracted, and its error is logged.

    Up to ``parallel`` tables are extracted as concurrent Spark jobs; their
    ledger rows are appended one at a time, since appends into one Parquet
    folder must not commit concurrently.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc)
    ledger.ensure()
    marks = ledger.marks_us()
    store = TableStore(spark, staging_root)
    ledger_lock = threading.Lock()

    def load(item: tuple[str, DataFrame]) -> tuple:
        table, log = item
        mark = marks.get(table)
        since = None if mark is None else F.timestamp_micros(F.lit(mark))
        extract = cdc.changes_since(log, since)
        obs = Observation(f"extract_{table}_{uuid.uuid4().hex[:8]}")
        try:
            written = store.write(
                table,
                extract.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(F.unix_micros(SYNCED_AT)).alias("mark")),
                version=extract_version(mark),
            )
            if written.status != "success":
                raise RuntimeError(written.error)
            got = obs.get
            rows = int(got.get("rows") or 0)
            new_mark = got.get("mark") if rows else mark
            with ledger_lock:
                ledger.record(table, new_mark, run_time, rows, SUCCESS)
            return (table, mark, rows, new_mark)
        except Exception:  # a failed table is recorded and the others still load
            log_.exception("Extracting %s failed", table)
            with ledger_lock:
                ledger.record(table, mark, run_time, 0, FAILED)
            return (table, mark, None, mark)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(load, logs.items()))
    out = spark.createDataFrame(report, REPORT_SCHEMA)
    return out.select(
        "table_name",
        F.timestamp_micros("previous_mark_us").alias("previous_mark"),
        "rows_extracted",
        F.timestamp_micros("new_mark_us").alias("new_mark"),
    )
