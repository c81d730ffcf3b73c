"""Intermediate tables that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources import fs
from tripmart.sources.store import session_work_root


class Workspace:
    """A new folder under the session's shared checkpoint folder.

    ``store`` writes a frame there as Parquet and reads it back, which cuts
    the lineage: a lost executor costs only the tasks it was running. Tables
    that no later step needs can be released; what a returned frame still
    reads stays for the storage's own clean-up of checkpoint folders.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fs.join(session_work_root(spark), "tripmart", f"{label}-{uuid.uuid4().hex[:12]}")
        self._made: dict[str, str] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = fs.join(self.root, f"{name}-{len(self._made)}")
        df.write.option("compression", "zstd").parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Delete tables of this workspace by name."""
        for name in names:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._made[name])
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
