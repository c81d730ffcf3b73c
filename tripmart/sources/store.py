"""Layered tables: bronze, staging and silver, as Parquet tables in Spark's catalog.

A store is one database, and a table is addressed by its layer and name. Every
full write goes to a new folder; only when all of it is committed does the
catalog point the table there. So a write that fails loses no stored row, and
readers see the old table or the new one.

Tables kept in partitions are refreshed partition by partition. The merged rows
are first stored whole beside the table; then the catalog points each of their
partitions there, so no row is written twice. If a run stops in between, the next
one that writes to the table does the rest before anything else.

Folders that tables no longer point to are left to the storage's own clean-up.
"""

from __future__ import annotations

import contextlib
import hashlib
import time
import uuid
from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.operators.relational import broadcast_if_small, rows_without_keys, union_feeds, upsert_by_key
from tripmart.sources import fs

# Parquet writer settings for every stored table and export.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.row.count.limit": "1000000",
}


def _text(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextlib.contextmanager
def open_partition_files(spark: SparkSession, files: int = 24) -> Iterator[None]:
    """Let each task write to that many partitions at once.

    Otherwise a task first sorts all its rows by partition, and spills them when they are many.
    Rows of any further partitions are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def _write(df: DataFrame, folder: str, partition_by: str | None, clustered: bool = False) -> None:
    writer = df
    if partition_by and not clustered:
        # Each partition's rows gather into few tasks, or every task would write a file into every partition.
        # The adaptive planner splits a partition that is too large for one task.
        writer = df.hint("rebalance", F.col(partition_by))
    writer = writer.write.mode("errorifexists").options(**PARQUET_OPTIONS)
    with open_partition_files(df.sparkSession):
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(folder)


class TableStore:
    """Tables addressed by (layer, name), with their files under one root path.

    ``database`` names the catalog's database; by default the name derives from
    the root. A catalog that forgets its tables when the session ends gets them
    back from their files.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"tripmart_{hashlib.sha256(self.root.encode('utf-8')).hexdigest()[:12]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_text(self.root)}")

    def table(self, layer: str, name: str) -> str:
        """The table's name in SQL."""
        return f"`{self.database}`.`{layer}_{name}`"

    def _new_folder(self, *place: str) -> str:
        """A path for new files; later ones sort behind earlier ones."""
        return fs.join(self.root, *place, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def _complete(self, *place: str) -> Iterator[str]:
        """Names of the folders that finished writes left there, newest first."""
        base = fs.join(self.root, *place)
        names = reversed(fs.list_dir_names(self.spark, base))
        return (d for d in names if fs.exists(self.spark, fs.join(base, d, "_SUCCESS")))

    def _newest_complete(self, *place: str) -> str | None:
        return next(self._complete(*place), None)

    def _point_to(self, folder: str, layer: str, name: str, schema: T.StructType, partition_by: str | None) -> None:
        """Make the catalog's table read ``folder``."""
        table = self.table(layer, name)
        fields = sorted(schema, key=lambda f: f.name == partition_by)
        known = self.spark.catalog.tableExists(table)
        if known and not partition_by and self.spark.table(table).dtypes == [(f.name, f.dataType.simpleString()) for f in fields]:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_text(folder)}")
        else:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
            parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
            options = ", ".join(f"'{k}' '{v}'" for k, v in PARQUET_OPTIONS.items())
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(
                f"CREATE TABLE {table} ({columns}) USING parquet OPTIONS ({options}) {parts} LOCATION {_text(folder)}"
            )
            if partition_by:
                self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)

    def _register(self, layer: str, name: str) -> bool:
        """Enter a table whose files an earlier session wrote into the catalog."""
        newest = self._newest_complete(layer, name)
        if newest is None:
            return False
        folder = fs.join(self.root, layer, name, newest)
        parts = [d for d in fs.list_dir_names(self.spark, folder) if "=" in d]
        try:
            schema = self.spark.read.parquet(fs.join(folder, parts[0]) if parts else folder).schema
        except AnalysisException:  # a table kept in partitions that never held a row leaves no file
            return False
        partition_by = parts[0].split("=")[0] if parts else None
        if partition_by:
            schema = schema.add(partition_by, T.StringType())
        self._point_to(folder, layer, name, schema, partition_by)
        merged = f"{layer}_{name}"
        for later in sorted(d for d in self._complete("_merged", merged) if d > newest):
            self._insert(fs.join(self.root, "_merged", merged, later), layer, name)
        return True

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name)) or self._register(layer, name)

    def partition_column(self, layer: str, name: str) -> str | None:
        columns = self.spark.catalog.listColumns(self.table(layer, name))
        return next((c.name for c in columns if c.isPartition), None)

    def read(self, layer: str, name: str, with_partition: bool = False) -> DataFrame:
        """Scan a stored table; its partition column is left out unless asked for."""
        if not self.exists(layer, name):
            raise FileNotFoundError(f"table {layer}.{name} is not stored under {self.root}")
        self.spark.catalog.refreshTable(self.table(layer, name))
        df = self.spark.table(self.table(layer, name))
        partition = None if with_partition else self.partition_column(layer, name)
        return df.drop(partition) if partition else df

    def read_or_none(self, layer: str, name: str) -> DataFrame | None:
        return self.read(layer, name) if self.exists(layer, name) else None

    def replace(
        self, df: DataFrame, layer: str, name: str, partition_by: str | None = None, clustered: bool = False
    ) -> DataFrame:
        """Full refresh: store ``df`` as the table's new content, then scan it.

        ``partition_by`` names a text column; the rows are stored in one folder
        per value of it. They are shuffled by it first, unless they are ``clustered``:
        each task already holds rows of few values. Returning the stored scan cuts
        the lineage, so later steps read the table instead of recomputing the plan
        that built it.
        """
        folder = self._new_folder(layer, name)
        _write(df, folder, partition_by, clustered)
        self._point_to(folder, layer, name, df.schema, partition_by)
        return self.read(layer, name)

    def create_if_absent(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Store ``df`` only when the table does not exist yet; return the table."""
        current = self.read_or_none(layer, name)
        return self.replace(df, layer, name) if current is None else current

    def replace_partitions(self, df: DataFrame, layer: str, name: str, clustered: bool = False) -> DataFrame:
        """Replace the partitions that ``df`` holds rows for; others stay as they are.

        ``df`` may be computed from the table itself, but not from one whose insert an earlier run left
        unfinished: call ``finish_insert`` before reading it.
        """
        folder = self._new_folder("_merged", f"{layer}_{name}")
        _write(df, folder, self.partition_column(layer, name), clustered)
        self._insert(folder, layer, name)
        return self.read(layer, name)

    def _insert(self, folder: str, layer: str, name: str) -> None:
        """Make the table read the partitions that ``folder`` holds from there."""
        table, column = self.table(layer, name), self.partition_column(layer, name)
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for part in fs.list_dir_names(self.spark, folder):
            if "=" not in part:
                continue
            partition = f"PARTITION (`{column}` = {_text(unquote(part.split('=', 1)[1]))})"
            change = f"{partition} SET" if part in known else f"ADD {partition}"
            self.spark.sql(f"ALTER TABLE {table} {change} LOCATION {_text(fs.join(folder, part))}")
        self.spark.catalog.refreshTable(table)
        fs.write_text(self.spark, fs.join(folder, "_INSERTED"), "")

    def finish_insert(self, layer: str, name: str) -> None:
        """Take in merged rows that an earlier run stored, but may not have made part of the table."""
        merged = self._newest_complete("_merged", f"{layer}_{name}")
        if merged is None or not self.exists(layer, name):
            return
        folder = fs.join(self.root, "_merged", f"{layer}_{name}", merged)
        since_replaced = merged < (self._newest_complete(layer, name) or "")
        if not since_replaced and not fs.exists(self.spark, fs.join(folder, "_INSERTED")):
            self._insert(folder, layer, name)

    def upsert(
        self,
        batch: DataFrame,
        layer: str,
        name: str,
        key: str,
        partition_by: str | None = None,
        within: tuple[Column, ...] = (),
    ) -> DataFrame:
        """Merge ``batch`` into the table by ``key`` and store the result.

        Every stored row whose key occurs in the batch is removed, then every
        batch row is added; stored rows with other keys stay. Whole key groups
        are replaced, so a key held by several rows is handled as a unit.

        With ``partition_by``, all rows of a key must share a partition. Only
        the partitions that the batch touches are read, merged and replaced;
        their values (for trips, pickup months) reach the driver as a short list.
        ``within`` names further values that all rows of a key share and that are
        few (for trips, service and day). Stored rows whose values the batch lacks
        are then kept without a shuffle; a batch must be clustered by partition.
        """
        self.finish_insert(layer, name)
        if not self.exists(layer, name):
            return self.replace(batch, layer, name, partition_by)
        stored = self.read(layer, name, with_partition=True)
        batch = batch.select(*stored.columns)
        if partition_by is None:
            return self.replace(upsert_by_key(stored, batch, key), layer, name)
        touched = [r[0] for r in batch.select(partition_by).distinct().collect()]
        inside = stored.where(F.col(partition_by).isin(touched))
        if not within:
            return self.replace_partitions(upsert_by_key(inside, batch, key), layer, name)
        shared = F.hash(*within).alias("shared")
        places = broadcast_if_small(batch.select(shared).distinct())
        inside = inside.select("*", shared)
        away, near = (inside.join(places, "shared", how).select(*stored.columns) for how in ("left_anti", "left_semi"))
        kept = rows_without_keys(near, batch, key).hint("rebalance", F.col(partition_by))
        return self.replace_partitions(union_feeds(away, kept, batch), layer, name, clustered=True)


def session_work_root(spark: SparkSession) -> str:
    """The shared folder for job state: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach. A local session without one gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile

        root = tempfile.mkdtemp(prefix="tripmart-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_store(spark: SparkSession, label: str = "store") -> TableStore:
    """A fresh, empty store under the session's shared work folder."""
    root = fs.join(session_work_root(spark), "tripmart", f"{label}-{uuid.uuid4().hex[:12]}")
    return TableStore(spark, root)
