"""Bronze ingestion: from the listing page to stored, exported, checked raw tables.

For a trip feed: find the feed's file links on the listing page, keep the
files of the requested years (the year is read from the URL; rows are never
filtered), load them as one table, replace the bronze table, export it by
pickup month, profile it and run the four bronze checks, which never block.

The zone lookup is loaded only when its bronze table is absent, unless a
refresh is asked for.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.relational import preview
from tripmart.plans.quality import BRONZE_SPECS, bronze_checks, run_checks
from tripmart.sources import fs
from tripmart.sources.export import export_partitioned
from tripmart.sources.listing import FEED_SLUGS, discover_links_by_suffix, discover_links_by_title, select_files_by_year
from tripmart.sources.readers import col_ci, load_csv_lookup, load_parquet_files
from tripmart.sources.store import TableStore

# Bronze table name and pickup column of each raw table.
BRONZE_TABLES = {
    "yellow": ("raw_yellow_taxi_trip_records", "tpep_pickup_datetime"),
    "green": ("raw_green_taxi_trip_records", "lpep_pickup_datetime"),
    "zones": ("raw_taxi_zones", None),
}

log = logging.getLogger("tripmart.ingest")

# A failed load is tried again up to five times, waiting 15 s, then 30 s, 60 s, ...
LOAD_ATTEMPTS = 6
FIRST_RETRY_DELAY_S = 15.0


def with_retries(fn: Callable[[], DataFrame], attempts: int = LOAD_ATTEMPTS, delay: float = FIRST_RETRY_DELAY_S):
    """Call ``fn`` until it succeeds, at most ``attempts`` times, with exponential backoff."""
    for i in range(attempts):
        try:
            return fn()
        except Exception:
            if i == attempts - 1:
                raise
            time.sleep(delay * (2**i))
    raise AssertionError("unreachable")


def run_small(df: DataFrame) -> DataFrame:
    """Evaluate a small result (a profile, a preview) now and keep its rows."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def table_profile(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Schema (layer) name, table name, exact row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("schema_name"),
        F.lit(name).alias("table_name"),
        F.col("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


@dataclass
class Ingested:
    """A bronze load: the stored table and what the load reports about it."""

    table: DataFrame
    profile: DataFrame
    preview: DataFrame
    checks: DataFrame
    exports: DataFrame | None
    files: list[str]


def selected_feed_files(pages: DataFrame, feed: str, year_from: int = 2023, year_to: int = 2024) -> list[str]:
    """Distinct URLs of a feed's files for the years, in URL order.

    Only the list of file names reaches the driver, as any file read needs.
    """
    links = select_files_by_year(discover_links_by_title(pages, FEED_SLUGS[feed]), year_from, year_to)
    return [r.url for r in links.select("url").distinct().orderBy("url").collect()]


def ingest_trip_feed(
    store: TableStore,
    pages: DataFrame,
    feed: str,
    locate: Callable[[str], str],
    year_from: int = 2023,
    year_to: int = 2024,
    export_root: str | None = None,
) -> Ingested:
    """Load the selected files of one feed into its bronze table.

    ``locate`` maps a published file URL to a path Spark can read (a mirror
    of the publisher's files); the same located path is read once.
    """
    spark = store.spark
    table, pickup = BRONZE_TABLES[feed]
    files = selected_feed_files(pages, feed, year_from, year_to)
    if not files:
        raise ValueError(f"the listing pages link no {feed} files of {year_from} to {year_to}")
    paths = [locate(u) for u in files]

    def load() -> DataFrame:
        return store.replace(load_parquet_files(spark, paths), "bronze", table)

    bronze = with_retries(load)
    exports = None
    if export_root:
        exports = export_partitioned(bronze, fs.join(export_root, table), ts=col_ci(bronze, pickup), from_files=True)
    profile = run_small(table_profile(bronze, "bronze", table))
    log.info("loaded %s from %d files: %s", table, len(files), profile.first())
    return Ingested(
        table=bronze,
        profile=profile,
        preview=run_small(preview(bronze)),
        checks=run_checks(bronze_checks(bronze, BRONZE_SPECS[feed])),
        exports=exports,
        files=files,
    )


def read_lookup(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read a lookup delivery: headed CSV with inferred types, or Parquet."""
    if all(p.lower().endswith(".csv") for p in paths):
        return load_csv_lookup(spark, paths)
    return load_parquet_files(spark, paths)


def ingest_zone_lookup(
    store: TableStore,
    pages: DataFrame | None,
    locate: Callable[[str], str],
    refresh: bool = False,
    export_root: str | None = None,
    run_ts=None,
) -> Ingested:
    """Load the zone lookup linked from the listing page, once.

    When the bronze table exists and ``refresh`` is false the load changes
    nothing. Text is stored exactly as delivered. The export is partitioned by
    the load time's year and month.
    """
    spark = store.spark
    table, _ = BRONZE_TABLES["zones"]
    files = []
    if pages is not None:
        files = [r.url for r in discover_links_by_suffix(pages).select("url").distinct().orderBy("url").collect()]
    paths = [locate(u) for u in files] if files else [locate("")]

    def load() -> DataFrame:
        raw = read_lookup(spark, list(dict.fromkeys(paths)))
        if refresh:
            return store.replace(raw, "bronze", table)
        return store.create_if_absent(raw, "bronze", table)

    bronze = with_retries(load)
    exports = None
    if export_root:
        ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
        exports = export_partitioned(bronze, fs.join(export_root, table), ts=ts)
    profile = run_small(table_profile(bronze, "bronze", table))
    log.info("loaded %s from %d files: %s", table, len(files), profile.first())
    return Ingested(
        table=bronze,
        profile=profile,
        preview=run_small(preview(bronze)),
        checks=run_checks(bronze_checks(bronze, BRONZE_SPECS["zones"])),
        exports=exports,
        files=files,
    )
