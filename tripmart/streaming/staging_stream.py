"""Streaming versions of staging, its monthly counts and the bronze counts.

Raw trip files are read with Spark's file stream source as they land. Each
micro-batch goes through ``foreachBatch``:

1. it is staged exactly as the batch job stages (conform, year floor,
   deduplicate, derive);
2. rows already staged by an earlier micro-batch are removed with an anti
   join. Staged rows are stored partitioned by pickup month, and the join
   reads only the months the micro-batch touches, so a late trip costs a look
   at its own month, not at the whole history;
3. the new rows are written to ``pickup_month=<m>/batch=<id>`` partitions with
   dynamic overwrite. A micro-batch that Spark replays after a failure
   rewrites exactly its own partitions and excludes its own earlier output
   from the anti join, so every row is appended exactly once;
4. optionally, the per (service, year, month) counts of the touched months
   are recomputed from the stored rows and upserted into a small counts table.

No watermark is used: a trip is counted in its own month however late it
arrives, and the only state is the stored table itself.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.plans.build import run_timestamp
from tripmart.plans.staging import GREEN, STAGED_TRIP_COLUMNS, YELLOW, conform_feed, derive_trip_columns, filter_min_year
from tripmart.sources import fs
from tripmart.sources.readers import col_ci
from tripmart.sources.store import PARQUET_OPTIONS, TableStore, open_partition_files

FEEDS = {"yellow": YELLOW, "green": GREEN}
MONTH = "pickup_month"
BATCH = "batch"
CONFORMED = [c for c in STAGED_TRIP_COLUMNS if c not in ("fat_key", "duration_trip", "trip_distance_km", "loaded_at")]


@dataclass
class StreamPaths:
    """Where a streaming staging job keeps its output and its progress."""

    staged: str
    counts_store: str
    checkpoints: str

    @classmethod
    def under(cls, root: str) -> StreamPaths:
        return cls(
            staged=fs.join(root, "staging", "stg_taxi_trips_stream"),
            counts_store=fs.join(root, "counts"),
            checkpoints=fs.join(root, "_checkpoints"),
        )


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw rows from the Parquet files of ``source``.

    ``source`` is a folder where files land, or one file, which is watched as
    its folder filtered to that file name. The schema is taken from the files
    present when the stream starts.
    """
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, source):
        return reader.parquet(source)
    folder, name = source.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    if not fs.exists(spark, path):
        return None
    return spark.read.parquet(path)


def stage_micro_batch(raw: DataFrame, feed: str, run_ts) -> DataFrame:
    """Conformed, filtered rows of one micro-batch of one feed, repeats included."""
    return filter_min_year(conform_feed(raw, FEEDS[feed]))


def append_new_staged_rows(
    spark: SparkSession, conformed: DataFrame, batch_tag: str, paths: StreamPaths, run_ts
) -> list[str]:
    """Write the micro-batch's distinct rows not staged before; return the months touched.

    ``batch_tag`` names the micro-batch (feed and batch id); its own earlier
    output, if a replay left any, is excluded from the comparison. Rows of
    the two feeds differ in ``service_id`` and never match each other, so only
    earlier micro-batches of the same feed are read.
    """
    conformed = conformed.withColumn(MONTH, F.date_format("pickup_datetime", "yyyy-MM"))
    months = [r[0] for r in conformed.select(MONTH).distinct().collect()]
    if not months:
        return []
    stored = _stored(spark, paths.staged)
    # As in staging, ranges of the pickup time serve the deduplication and the write by month.
    conformed = new = conformed.repartitionByRange("pickup_datetime").distinct()
    earlier = None
    if stored is not None:
        same_feed = F.col(BATCH).startswith(batch_tag.rsplit("-", 1)[0] + "-")
        earlier = stored.where(F.col(MONTH).isin(months) & same_feed & (F.col(BATCH) != F.lit(batch_tag)))
    if earlier is not None and not earlier.isEmpty():
        same = [conformed[c].eqNullSafe(earlier[c]) for c in CONFORMED]
        cond = same[0]
        for s in same[1:]:
            cond = cond & s
        new = conformed.join(earlier.select(*CONFORMED), cond, "left_anti")
        new = new.hint("rebalance", F.col(MONTH))
    staged = derive_trip_columns(new, run_ts).withColumn(MONTH, F.date_format("pickup_datetime", "yyyy-MM"))
    with open_partition_files(spark):
        (
            staged.withColumn(BATCH, F.lit(batch_tag))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .options(**PARQUET_OPTIONS)
            .partitionBy(MONTH, BATCH)
            .parquet(paths.staged)
        )
    return months


def update_monthly_counts(spark: SparkSession, months: list[str], paths: StreamPaths) -> None:
    """Recount staged trips of the touched months and upsert them by month."""
    if not months:
        return
    staged = spark.read.parquet(paths.staged).where(F.col(MONTH).isin(months))
    counts = staged.groupBy(
        "service_id",
        F.year("pickup_datetime").alias("year"),
        F.month("pickup_datetime").alias("month"),
        F.col(MONTH),
    ).agg(F.count(F.lit(1)).alias("trips"))
    store = TableStore(spark, paths.counts_store)
    store.upsert(counts, "streaming", "monthly_trip_counts", MONTH)


def staged_stream_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The staged rows written so far, in the batch staging's columns."""
    return spark.read.parquet(paths.staged).select(*STAGED_TRIP_COLUMNS)


def monthly_counts_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return (
        TableStore(spark, paths.counts_store)
        .read("streaming", "monthly_trip_counts")
        .select("service_id", F.col("year").cast("int"), F.col("month").cast("int"), "trips")
    )


def run_staging_stream(
    spark: SparkSession,
    sources: Mapping[str, str],
    paths: StreamPaths,
    counts: bool = False,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stage the trip files under ``sources`` ({'yellow': path, 'green': path}).

    One streaming query per feed, each with its own checkpoint, so a restart
    resumes every feed where it stopped. With ``available_now`` the queries
    process what has landed and stop, one feed after the other; otherwise
    they keep running side by side and the caller owns the returned queries.
    Feeds never share staged rows (their service ids differ), so side-by-side
    queries only contend for the small counts table: a clashing upsert stops
    its query, and restarting it from its checkpoint replays the micro-batch.
    """
    queries = []
    for feed, source in sources.items():
        stream = read_feed_stream(spark, source, max_files_per_trigger)

        def handle(batch: DataFrame, batch_id: int, feed: str = feed) -> None:
            session = batch.sparkSession
            run_ts = run_timestamp()
            tag = f"{feed}-{batch_id:012d}"
            months = append_new_staged_rows(session, stage_micro_batch(batch, feed, run_ts), tag, paths, run_ts)
            if counts:
                update_monthly_counts(session, months, paths)

        writer = stream.writeStream.foreachBatch(handle).option(
            "checkpointLocation", fs.join(paths.checkpoints, f"staging-{feed}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        q = writer.start()
        if available_now:
            # Feeds share the staged table, so they run one after the other.
            q.awaitTermination()
        queries.append(q)
    return queries


BRONZE_PICKUP = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}


def run_bronze_counts_stream(
    spark: SparkSession, sources: Mapping[str, str], checkpoint_root: str, table_root: str
) -> DataFrame:
    """Running raw row, NULL-vendor and NULL-pickup counts per feed.

    A stateful streaming aggregation whose state is three counters per feed;
    each micro-batch writes the complete, current counts as a new snapshot.
    Returns the counts after the available files are processed.
    """
    parts = []
    for feed, source in sources.items():
        raw = read_feed_stream(spark, source)
        parts.append(
            raw.select(
                F.lit(feed).alias("feed"),
                col_ci(raw, "vendorid").isNull().alias("null_vendor"),
                col_ci(raw, BRONZE_PICKUP[feed]).isNull().alias("null_pickup"),
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("null_vendor").alias("null_vendor_rows"),
        F.count_if("null_pickup").alias("null_pickup_rows"),
    )
    store = TableStore(spark, table_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.replace(batch, "streaming", "bronze_counts")

    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", fs.join(checkpoint_root, "bronze-counts"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return store.read("streaming", "bronze_counts")
