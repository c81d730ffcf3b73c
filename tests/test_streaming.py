"""Streaming staging: arrival in several files, restarts and replayed micro-batches."""

import os

import pyarrow.parquet as pq
from helpers import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F

from tripmart.plans.build import run_timestamp
from tripmart.plans.staging import stage_trips
from tripmart.streaming.staging_stream import (
    StreamPaths,
    append_new_staged_rows,
    monthly_counts_table,
    run_bronze_counts_stream,
    run_staging_stream,
    stage_micro_batch,
    staged_stream_table,
)


def _land(table, folder, parts):
    """Split a table, in stored order, into ``parts`` files; yield after each lands.

    The last file repeats some rows of the first, so repeats arrive in a later
    micro-batch than their first copy.
    """
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(parts):
        chunk = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        if i == parts - 1:
            import pyarrow as pa

            chunk = pa.concat_tables([chunk, table.slice(0, 25)])
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        yield


def _batch_staged(spark, folder_y, folder_g):
    return stage_trips(spark.read.parquet(folder_y), spark.read.parquet(folder_g), run_timestamp())


def test_stream_staging_equals_batch_staging_across_restarts(spark, sf0001, scratch):
    y = pq.read_table(os.path.join(sf0001, "yellow_trips.parquet"))
    g = pq.read_table(os.path.join(sf0001, "green_trips.parquet"))
    fy, fg = os.path.join(scratch, "yellow"), os.path.join(scratch, "green")
    paths = StreamPaths.under(os.path.join(scratch, "out"))
    for _ in zip(_land(y, fy, 3), _land(g, fg, 3)):
        # Each landing is followed by a run that stops once the files are consumed:
        # every later run is a restart from the checkpoints.
        run_staging_stream(spark, {"yellow": fy, "green": fg}, paths, counts=True, max_files_per_trigger=1)
    got = staged_stream_table(spark, paths).drop("loaded_at")
    want = _batch_staged(spark, fy, fg).drop("loaded_at")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))

    counts = monthly_counts_table(spark, paths)
    want_counts = want.groupBy(
        "service_id", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(F.count(F.lit(1)).alias("trips"))
    assert_same_rows(rows_of_spark(counts), rows_of_spark(want_counts))


def test_replayed_micro_batch_appends_nothing_twice(spark, sf0001, scratch):
    y = pq.read_table(os.path.join(sf0001, "yellow_trips.parquet"))
    fy = os.path.join(scratch, "yellow")
    paths = StreamPaths.under(os.path.join(scratch, "out"))
    for _ in _land(y, fy, 2):
        pass
    run_staging_stream(spark, {"yellow": fy}, paths, max_files_per_trigger=1)
    before = rows_of_spark(staged_stream_table(spark, paths).drop("loaded_at"))
    # Forget that the last micro-batch committed, as after a failure between
    # its write and its commit: the restart runs it again.
    commits = os.path.join(paths.checkpoints, "staging-yellow", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    run_staging_stream(spark, {"yellow": fy}, paths, max_files_per_trigger=1)
    after = rows_of_spark(staged_stream_table(spark, paths).drop("loaded_at"))
    assert_same_rows(after, before)


def test_bronze_counts_stream(spark, sf0001, scratch):
    y = pq.read_table(os.path.join(sf0001, "yellow_trips.parquet"))
    fy = os.path.join(scratch, "yellow")
    root = os.path.join(scratch, "out")
    counts = None
    for _ in _land(y, fy, 2):
        counts = run_bronze_counts_stream(spark, {"yellow": fy}, os.path.join(root, "_checkpoints"), root)
    raw = spark.read.parquet(fy)
    row = counts.first()
    assert row.rows == raw.count()
    assert row.null_vendor_rows == raw.where("VendorID IS NULL").count()
    assert row.null_pickup_rows == raw.where("tpep_pickup_datetime IS NULL").count()


def test_micro_batches_are_compared_within_their_feed(spark, scratch, sf0001):
    """Rows of two feeds never match, so earlier rows of another feed aren't read: here, the same rows count as new."""
    raw = spark.read.parquet(os.path.join(sf0001, "green_trips.parquet"))
    paths, ts = StreamPaths.under(scratch), run_timestamp()
    for tag in ("green-000000000000", "green-000000000001", "yellow-000000000000"):
        append_new_staged_rows(spark, stage_micro_batch(raw, "green", ts), tag, paths, ts)
    staged = {r.batch: r["count"] for r in spark.read.parquet(paths.staged).groupBy("batch").count().collect()}
    distinct = stage_micro_batch(raw, "green", ts).distinct().count()
    assert staged == {"green-000000000000": distinct, "yellow-000000000000": distinct}
