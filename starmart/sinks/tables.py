"""A folder of Parquet tables, each replaced by publishing a new version.

Every write of table ``name`` goes to a fresh folder
``<root>/<name>/<version>/<attempt>``. Spark's output committer writes
``_SUCCESS`` only once the whole job has committed; a version counts once one
of its attempts has committed, and readers take the greatest committed
version and, within it, its latest committed attempt. So a table is never
missing, half-written or doubled: a failed write leaves the previous version
current, and a retried write of the same explicit version (a replayed
micro-batch) lands beside the first attempt and supersedes it. Nothing is
ever deleted. The file system is reached through Hadoop's API, so the same
code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
REPORT_SCHEMA = "table_name string, rows bigint, status string, error string"


@dataclass(frozen=True)
class WriteResult:
    table_name: str
    rows: int | None
    status: str
    error: str | None
    path: str | None = None

    def as_row(self) -> tuple:
        return (self.table_name, self.rows, self.status, self.error)


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # file system access -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def _subfolders(self, path: str) -> list[str]:
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(
            s.getPath().getName()
            for s in fs.listStatus(p)
            if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
        )

    def _committed_attempt(self, name: str, version: str) -> str | None:
        """Latest committed attempt of a version, or None."""
        base = f"{self.root}/{name}/{version}"
        committed = [a for a in self._subfolders(base) if self._exists(f"{base}/{a}/{SUCCESS_MARKER}")]
        return f"{base}/{committed[-1]}" if committed else None

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        return [v for v in self._subfolders(f"{self.root}/{name}") if self._committed_attempt(name, v)]

    def current_path(self, name: str, before: str | None = None) -> str | None:
        """Path of the newest committed version (older than ``before`` if given)."""
        vs = [v for v in self.versions(name) if before is None or v < before]
        return self._committed_attempt(name, vs[-1]) if vs else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read_since(self, name: str, first: str = "") -> DataFrame:
        """All committed versions from ``first`` on (all by default), as one
        DataFrame: a log of deltas."""
        paths = [self._committed_attempt(name, v) for v in self.versions(name) if v >= first]
        if not paths:
            raise FileNotFoundError(f"table {name} has no committed version from {first}")
        return self.spark.read.parquet(*paths)

    def read(self, name: str, before: str | None = None) -> DataFrame:
        path = self.current_path(name, before)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    # writing ------------------------------------------------------------------
    @staticmethod
    def new_version() -> str:
        """A version name that sorts after every earlier one from this clock."""
        return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    @staticmethod
    def _new_attempt() -> str:
        return f"a{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(
        self, name: str, df: DataFrame, version: str | None = None, partition_by: tuple[str, ...] = ()
    ) -> WriteResult:
        """Publish ``df`` as a new version of ``name`` and count its rows on the way.

        Never raises for a failed write: the result says ``failed`` with the
        error text, and the previous version stays current.
        """
        version = version or self.new_version()
        path = f"{self.root}/{name}/{version}/{self._new_attempt()}"
        obs = Observation(f"write_{name}_{uuid.uuid4().hex[:8]}")
        try:
            writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            rows = obs.get.get("rows")
            return WriteResult(name, int(rows) if rows is not None else 0, "success", None, path)
        except Exception as exc:  # the report carries the failure instead of aborting the run
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            return WriteResult(name, None, "failed", message, None)


def write_report(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """The write results as a DataFrame: ``table_name, rows, status, error``."""
    return spark.createDataFrame([r.as_row() for r in results], REPORT_SCHEMA)
