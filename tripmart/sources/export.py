"""Partitioned Parquet exports of bronze and silver tables.

Exports are zstd Parquet in row groups of at most 1,000,000 rows, one folder
per ``year=/month=``. Rewriting replaces exactly the partitions written and
leaves the others: the writer runs with dynamic partition overwrite.

Where later exports of a table may use other partitions than earlier ones (as
tables dated by their load time do), an export set tells which partitions belong
to the table now. Sets are appended to a small list beside the exported tables.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.relational import union_feeds
from tripmart.sources import fs
from tripmart.sources.store import PARQUET_OPTIONS, open_partition_files

SETS = "_export_sets"

# As many rows of a month are worth an exported file of their own.
FILE_ROWS = 50_000


def with_year_month(df: DataFrame, ts: Column | str) -> DataFrame:
    """Add int ``year`` and ``month`` of a timestamp (NULL for a NULL time)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))


def gather_months(df: DataFrame) -> DataFrame:
    """Shuffle rows of one ``year`` and ``month`` together, except where a file holds many of them already.

    ``df`` is a scan of files. Published trip files hold a month each, and a few trips of any
    other month; so only these few are shuffled. Files in no order of time are too, as far as
    each holds few rows of a month.
    """
    rows = df.withColumn("piece", F.xxhash64(df.metadataColumn("_metadata")["file_path"], "year", "month"))
    # At most one piece in FILE_ROWS rows, so they are few.
    large = F.broadcast(rows.groupBy("piece").count().where(F.col("count") >= FILE_ROWS).select("piece"))
    there, scattered = (rows.join(large, "piece", how).select(*df.columns) for how in ("left_semi", "left_anti"))
    return there.unionByName(scattered.hint("rebalance", F.col("year"), F.col("month")))


def export_partitioned(
    df: DataFrame,
    path: str,
    ts: Column | str | None = None,
    clustered: bool = False,
    from_files: bool = False,
) -> DataFrame:
    """Write ``df`` partitioned by year and month; return what was written.

    With ``ts`` the partition columns are derived from that time; without it
    ``df`` must already hold ``year`` and ``month``. Unless the input is
    already ``clustered`` by month (each scan task reads rows of one or a few
    months, as the month-partitioned fact is), the write is preceded by a
    rebalance on the partition columns: rows of one month gather into few
    files, while the adaptive planner splits a month too large for one task
    into several, so a busy month never lands in a single task. Of a plain scan
    ``from_files``, only rows that lie apart from others of their month are moved.

    Returns one row per written partition with its row count read back.
    """
    out = with_year_month(df, ts) if ts is not None else df
    out = out.withColumn("year", F.col("year").cast("int")).withColumn("month", F.col("month").cast("int"))
    written = out.select("year", "month").distinct()
    if from_files:
        out = gather_months(out)
    elif not clustered:
        out = out.hint("rebalance", F.col("year"), F.col("month"))
    with open_partition_files(df.sparkSession):
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**PARQUET_OPTIONS)
            .partitionBy("year", "month")
            .parquet(path)
        )
    back = read_partitions(df.sparkSession, path, written)
    if back is None:
        return written.withColumn("rows", F.lit(0).cast("long"))
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))


def read_partitions(spark: SparkSession, path: str, partitions: DataFrame) -> DataFrame | None:
    """Rows of the listed (year, month) partitions of an export, opening no other folder; None without any."""

    def folder(name: str, value: int | None) -> str:
        return f"{name}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"

    months = partitions.select("year", "month").distinct().collect()
    folders = [fs.join(path, folder("year", r.year), folder("month", r.month)) for r in months]
    if not folders:
        return None
    back = spark.read.option("basePath", path).parquet(*sorted(folders))
    # Without a number among the values, the columns would come back as text.
    return back.withColumn("year", F.col("year").cast("int")).withColumn("month", F.col("month").cast("int"))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an export, with their ``year`` and ``month`` columns."""
    return spark.read.parquet(path)


def _set_list(spark: SparkSession, root: str) -> DataFrame | None:
    path = fs.join(root, SETS)
    if not fs.exists(spark, fs.join(path, "_SUCCESS")):
        return None
    schema = "export_id long, table_name string, year int, month int, rows long, written boolean"
    return spark.read.schema(schema).parquet(path)


def export_set(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Partitions (year, month, rows) that hold a table's rows since its last export; None if it has no set."""
    sets = _set_list(spark, root)
    if sets is None:
        return None
    last = sets.where(F.col("table_name") == table).agg(F.max("export_id")).first()[0]
    if last is None:
        return None
    current = (F.col("table_name") == table) & (F.col("export_id") == last) & (F.col("rows") > 0)
    return sets.where(current).select("year", "month", "rows")


def record_export_set(
    spark: SparkSession, root: str, written: Mapping[str, DataFrame], kept: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Note the partitions that make up each exported table from now on; return those written.

    ``written`` holds the partitions of each table that this export wrote.
    Those in ``kept`` that it did not write still belong to their table.
    """
    export_id = time.time_ns()
    parts = []
    for name, new in written.items():
        new = new.select(F.lit(name).alias("table_name"), "year", "month", "rows")
        parts.append(new.withColumn("written", F.lit(True)))
        old = kept.get(name)
        if old is not None:
            same = old["year"].eqNullSafe(new["year"]) & old["month"].eqNullSafe(new["month"])
            old = old.join(new, same, "left_anti").select(F.lit(name).alias("table_name"), "year", "month", "rows")
            parts.append(old.withColumn("written", F.lit(False)))
    rows = union_feeds(*parts).select(F.lit(export_id).alias("export_id"), "*")
    rows.coalesce(1).write.mode("append").parquet(fs.join(root, SETS))
    done = _set_list(spark, root).where((F.col("export_id") == export_id) & F.col("written"))
    return done.select("table_name", "year", "month", "rows")


def read_exported_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of a table as last exported, with their ``year`` and ``month`` columns."""
    current = export_set(spark, root, table)
    rows = None if current is None else read_partitions(spark, fs.join(root, table), current)
    if rows is None:
        raise FileNotFoundError(f"no export of {table} with rows under {root}")
    return rows
