"""Streaming upsert of revised trip deliveries into the stored star.

Upserts replace whole key groups, so they need all rows that a delivery has for
a key at once, such as a trip and its reversal. A micro-batch may hold only some
of them. So the rows received are kept, and each micro-batch merges everything
that its delivery has brought so far for the pickup months it touches; all rows
of a key share their month. The fact is then the same however the delivery is
cut into micro-batches, and also when Spark replays one after a failure.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.build import build_star, run_timestamp
from tripmart.plans.ingest import BRONZE_TABLES
from tripmart.sources import fs
from tripmart.sources.store import TableStore
from tripmart.streaming.staging_stream import read_feed_stream


def run_fact_upsert_stream(
    spark: SparkSession,
    source: str,
    store: TableStore,
    zones: DataFrame,
    feed: str = "yellow",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert every micro-batch of revised ``feed`` files into the star in ``store``.

    ``source`` holds the files of one delivery; a later delivery, which may
    revise the same trips again, comes in a folder of its own. Processes the
    files that have landed, then returns the stored fact.
    """
    stream = read_feed_stream(spark, source, max_files_per_trigger)
    delivery = f"{feed}-{hashlib.sha256(source.rstrip('/').encode('utf-8')).hexdigest()[:12]}"
    received = fs.join(store.root, "_received", delivery)
    month = F.date_format(BRONZE_TABLES[feed][1], "yyyy-MM")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(fs.join(received, f"batch={batch_id}"))
        new = spark.read.schema(batch.schema).parquet(fs.join(received, f"batch={batch_id}"))
        months = [r[0] for r in new.select(month.alias("month")).distinct().collect()]
        so_far = spark.read.schema(batch.schema).parquet(fs.join(received, "batch=*"))
        so_far = so_far.where(month.isin([m for m in months if m]) | (month.isNull() & F.lit(None in months)))
        yellow = so_far if feed == "yellow" else None
        green = so_far if feed == "green" else None
        build_star(store, yellow, green, zones, run_timestamp(), incremental=True)

    q = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", fs.join(store.root, "_checkpoints", f"fact-upsert-{delivery}"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("silver", "fat_trips")
