"""Warehouse storage: versioned Parquet tables published through a commit log.

Parquet files are immutable and Spark's writers are not transactional across
tables, so the warehouse follows one small convention:

* every write of a table goes to a fresh directory ``<root>/<table>/batch=<id>``;
* a write becomes visible only when a row naming it is appended to the commit
  log ``<root>/commit_log`` (a one-file append, so it lands all at once);
* a ``replace`` commit makes that batch the whole table; ``append`` commits add
  their batch to the batches since the last replace.

A reader therefore sees either the previous or the new contents of a table,
never a mix, and a step that fails before its commit leaves nothing visible.
Batch ids are derived from the load id and step, so a retried step rewrites
the same, still invisible directory instead of adding a second copy. Fact and
reject batches of one step are committed by the same log append, so they
become visible together.

The log holds one row per published table write: it grows with the number of
loads, not with data volume, so it is read to the driver.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from claimstar.operators.joins import BROADCAST_MAX_ROWS, broadcast_if_small
from claimstar.sources.schemas import PARTITIONED_BY_SERVICE_YEAR, WAREHOUSE_SCHEMAS, nullable

COMMIT_LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("load_id", StringType(), False),
        StructField("step", StringType(), False),
        StructField("table_name", StringType(), True),
        StructField("batch", StringType(), True),
        StructField("mode", StringType(), True),
        StructField("rows_written", LongType(), True),
        StructField("rows_rejected", LongType(), True),
        StructField("watermark", StringType(), True),
        StructField("committed_at", TimestampNTZType(), True),
        StructField("table_rows", LongType(), True),
        StructField("max_key", LongType(), True),
        StructField("max_loaded_at", TimestampNTZType(), True),
    ]
)

# Surrogate key of each keyed table; its largest value is recorded with every commit.
KEY_COLUMNS = {
    "dim_plan": "plan_key",
    "dim_diagnosis": "diagnosis_key",
    "dim_procedure": "procedure_key",
    "dim_member": "member_key",
    "dim_provider": "provider_key",
    "fact_claim": "claim_key",
    "fact_claim_line": "claim_line_key",
    "dlq_claim_load": "dlq_id",
}

# Columns each table is sorted by inside its files, so min/max statistics prune
# scans on the usual access keys.
CLUSTER_KEYS = {
    "dim_date": ["date_key"],
    "dim_plan": ["plan_id"],
    "dim_diagnosis": ["diagnosis_code"],
    "dim_procedure": ["procedure_code"],
    "dim_member": ["member_id", "effective_start"],
    "dim_provider": ["provider_id", "effective_start"],
    "fact_claim": ["service_date", "provider_key"],
    "fact_claim_line": ["service_date", "claim_key"],
    "dlq_claim_load": ["error_type", "claim_id"],
}

# Rejects are stored as JSON text, which this packs into half the space that Spark's default takes.
COMPRESSION = "zstd"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    Only a local-mode session without one gets a fresh private folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="claimstar-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that serves it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of the data files at ``path``, a file or a folder, in any file system.

    A missing path has none.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    found = [(s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(p) if s.isFile()]
    return sorted(found)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme and absolute location, so that every spelling of a folder gives one name."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def default_warehouse_root(spark: SparkSession, source_dir: str, tag: str = "") -> str:
    """A warehouse folder under the shared folder, one per source directory and tag."""
    digest = hashlib.sha1(f"{qualified_path(spark, source_dir)}|{tag}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/claimstar/warehouse-{digest}"


def _safe(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.-]", "_", text)


@dataclass(frozen=True)
class TableWrite:
    """One table write inside a publish: ``mode`` is ``replace`` or ``append``.

    A ``df`` of None replaces the table with no rows without writing any file.
    """

    table: str
    df: DataFrame | None
    mode: str = "replace"


class Warehouse:
    """A warehouse folder: versioned tables plus the commit log that publishes them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Row] | None = None
        self._log_files: int | None = None
        # Steps may publish from several threads; the log append and sequence are serialized.
        self._lock = threading.RLock()

    # -- commit log ------------------------------------------------------------------

    @property
    def log_path(self) -> str:
        return f"{self.root}/commit_log"

    def _count_log_files(self) -> int | None:
        """Number of committed log files, via the Hadoop file system of the log path."""
        try:
            jvm = self.spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(self.log_path)
            fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if not fs.exists(path):
                return 0
            return sum(1 for st in fs.listStatus(path) if st.getPath().getName().endswith(".parquet"))
        except Exception:
            return None

    def commits(self) -> list[Row]:
        """The commit log, re-read whenever another writer has appended to it."""
        with self._lock:
            files = self._count_log_files()
            if self._commits is None or files is None or files != self._log_files:
                try:
                    rows = self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(self.log_path).collect()
                except AnalysisException:
                    rows = []
                self._commits = sorted(rows, key=lambda r: r["seq"])
                self._log_files = files
            return self._commits

    def step_commits(self, load_id: str, step: str) -> list[Row]:
        """Commits of a step since the warehouse was last initialized."""
        commits = self.commits()
        inits = [r["seq"] for r in commits if r["step"] == "init_warehouse"]
        since = max(inits) if inits else 0
        return [r for r in commits if r["seq"] >= since and r["load_id"] == load_id and r["step"] == step]

    def load_ids(self) -> list[str]:
        seen: list[str] = []
        for r in self.commits():
            if r["load_id"] not in seen:
                seen.append(r["load_id"])
        return seen

    def visible_batches(self, table: str) -> list[str]:
        batches: list[str] = []
        for r in self.commits():
            if r["table_name"] != table:
                continue
            if r["mode"] == "replace":
                batches = [r["batch"]] if r["batch"] else []
            elif r["batch"] and r["batch"] not in batches:
                batches.append(r["batch"])
        return batches

    # -- reads -----------------------------------------------------------------------

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored_schema(self, table: str) -> StructType:
        schema = nullable(WAREHOUSE_SCHEMAS[table])
        fields = list(schema.fields) + [StructField("batch", StringType(), True)]
        if table in PARTITIONED_BY_SERVICE_YEAR:
            fields.append(StructField("service_year", IntegerType(), True))
        return StructType(fields)

    def stored_rows(
        self, table: str, years: Iterable[int] | None = None, min_year: int | None = None
    ) -> DataFrame:
        """Visible rows with the storage columns ``batch`` (and ``service_year``).

        ``years`` / ``min_year`` select service-year partitions of the fact tables,
        so a year filter skips whole directories instead of scanning them.
        """
        schema = self._stored_schema(table)
        batches = self.visible_batches(table)
        if not batches:
            return self.spark.createDataFrame([], schema)
        tdir = self.table_dir(table)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", tdir)
            .parquet(*[f"{tdir}/batch={b}" for b in batches])
        )
        if table in PARTITIONED_BY_SERVICE_YEAR:
            if years is not None:
                df = df.where(F.col("service_year").isin([int(y) for y in years]))
            if min_year is not None:
                df = df.where(F.col("service_year") >= int(min_year))
        return df

    def table(self, table: str, years: Iterable[int] | None = None, min_year: int | None = None) -> DataFrame:
        """Published contents of a warehouse table (optionally only some service years)."""
        cols = WAREHOUSE_SCHEMAS[table].fieldNames()
        return self.stored_rows(table, years, min_year).select(*cols)

    # -- writes ----------------------------------------------------------------------

    def table_rows(self, table: str) -> int | None:
        """Rows of the published table, from the counts recorded at each commit."""
        visible = set(self.visible_batches(table))
        counts = [r["table_rows"] for r in self.commits() if r["table_name"] == table and r["batch"] in visible]
        if not visible:
            return 0
        if not counts or any(c is None for c in counts):
            return None
        return int(sum(counts))

    def _batch_stats(self, table: str, field: str) -> list:
        visible = set(self.visible_batches(table))
        return [r[field] for r in self.commits() if r["table_name"] == table and r["batch"] in visible]

    def max_key(self, table: str) -> int:
        """Largest surrogate key of a table (0 when empty), from the commit log, not a scan."""
        values = self._batch_stats(table, "max_key")
        if any(v is None for v in values) and self.table_rows(table):
            return max(int(self.table(table).agg(F.max(KEY_COLUMNS[table])).first()[0] or 0), 0)
        return max([int(v) for v in values if v is not None] + [0])

    def loaded_through(self, table: str) -> dt.date | None:
        """Day of the latest ``etl_loaded_at`` in a fact table, from the commit log."""
        values = [v for v in self._batch_stats(table, "max_loaded_at") if v is not None]
        return max(values).date() if values else None

    def dimension(self, table: str, *cols: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
        """Columns of a table, marked for broadcast when its recorded size is at most
        ``max_rows``; the size is known from the commit log, so no job runs to check it."""
        df = self.table(table).select(*cols) if cols else self.table(table)
        rows = self.table_rows(table)
        if rows is None:
            return broadcast_if_small(df, max_rows)
        return F.broadcast(df) if rows <= max_rows else df

    def _write_batch(self, write: TableWrite, batch: str) -> tuple[int, int | None, dt.datetime | None]:
        if write.df is None:
            return 0, None, None
        df = write.df.select(*WAREHOUSE_SCHEMAS[write.table].fieldNames())
        keys = CLUSTER_KEYS.get(write.table, [])
        writer_df = df
        path = f"{self.table_dir(write.table)}/batch={batch}"
        if write.table in PARTITIONED_BY_SERVICE_YEAR:
            writer_df = df.withColumn("service_year", F.year("service_date"))
            writer_df = writer_df.sortWithinPartitions("service_year", *keys)
            writer_df.write.mode("overwrite").partitionBy("service_year").parquet(path, compression=COMPRESSION)
        else:
            if keys:
                writer_df = writer_df.sortWithinPartitions(*keys)
            writer_df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        # One pass over the written files (two columns at most) records the batch's
        # size, largest key and latest load time, so later loads need no scan for them.
        written = self.spark.read.schema(self._stored_schema(write.table)).option(
            "basePath", self.table_dir(write.table)
        ).parquet(path)
        key = KEY_COLUMNS.get(write.table)
        stats = [F.count(F.lit(1)).alias("n")]
        stats.append(F.max(key).cast(LongType()).alias("k") if key else F.lit(None).cast(LongType()).alias("k"))
        has_loaded = "etl_loaded_at" in written.columns
        stats.append(F.max("etl_loaded_at").alias("t") if has_loaded else F.lit(None).cast("timestamp_ntz").alias("t"))
        row = written.agg(*stats).first()
        return int(row["n"]), row["k"], row["t"]

    def publish(
        self,
        load_id: str,
        step: str,
        writes: list[TableWrite],
        rows_written: int = 0,
        rows_rejected: int = 0,
        watermark: str | None = None,
    ) -> None:
        """Write every table of a step, then make them all visible with one log append."""
        batch = _safe(f"{load_id}.{step}")
        for w in writes:
            if w.table not in WAREHOUSE_SCHEMAS:
                raise KeyError(f"unknown warehouse table {w.table}")
        # The table writes are independent Spark jobs; run them side by side.
        with ThreadPoolExecutor(max_workers=max(1, min(len(writes), 8))) as pool:
            written = [f.result() for f in [pool.submit(self._write_batch, w, batch) for w in writes]]
        with self._lock:
            seq = max((r["seq"] for r in self.commits()), default=0) + 1
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            rows = [
                (seq, load_id, step, w.table, batch if w.df is not None else None, w.mode, int(rows_written),
                 int(rows_rejected), watermark, now, n, k, t)
                for w, (n, k, t) in zip(writes, written)
            ] or [
                (seq, load_id, step, None, None, None, int(rows_written), int(rows_rejected), watermark, now,
                 None, None, None)
            ]
            (
                self.spark.createDataFrame(rows, COMMIT_LOG_SCHEMA)
                .coalesce(1)
                .write.mode("append")
                .parquet(self.log_path)
            )
            self._commits = None

    def init_tables(self, tables: dict[str, DataFrame], load_id: str = "init") -> None:
        """Publish initial contents (unknown rows, empty facts) for a fresh warehouse."""
        if self.step_commits(load_id, "init_warehouse"):
            return
        self.publish(load_id, "init_warehouse", [TableWrite(t, df, "replace") for t, df in tables.items()])
