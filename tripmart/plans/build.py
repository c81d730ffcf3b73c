"""Building and refreshing the stored star.

``build_star`` runs the model layer in dependency order:

1. stage trips and zones, storing each (staging is always replaced);
2. build the seven dimensions from the stored staging and store them;
3. run the dimension checks; when one fails the fact keeps its stored state;
4. build the fact from the stored staging and the stored dimensions;
5. optionally export every silver table partitioned by year and month.

A full build replaces every table. An incremental build upserts every silver
table by its key instead, so history outside the new batch stays. No write
leaves a table half done (see ``TableStore``), so a build stopped at any point
and started again ends in the same state as one uninterrupted build.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.quality import all_passed, run_checks, silver_suite, silver_table_checks
from tripmart.plans.staging import stage_trips, stage_zones
from tripmart.plans.star import (
    DIMENSION_NAMES,
    FACT_COLUMNS,
    FACT_PARTITION,
    SILVER_KEYS,
    Star,
    dimensions_of_values,
    fact_trips,
    observed_values,
    pickup_month,
)
from tripmart.sources import fs
from tripmart.sources.export import export_partitioned, export_set, record_export_set
from tripmart.sources.store import TableStore


def run_timestamp() -> _dt.datetime:
    """One audit time for a whole run."""
    return _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


@dataclass
class StarBuild:
    star: Star
    checks: DataFrame
    fact_rebuilt: bool
    exports: DataFrame | None = None


def _empty_fact(store: TableStore) -> DataFrame:
    spark = store.spark
    schema = (
        "fat_key string, vendor_key string, ratecode_key string, payment_key string, service_key string, "
        "pu_zone_key string, do_zone_key string, passenger_count bigint, trip_distance double, "
        "trip_distance_km double, fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, improvement_surcharge double, total_amount double, fee double, "
        "congestion_surcharge double, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
        "duration_trip bigint, created_at timestamp, loaded_at timestamp"
    )
    return spark.createDataFrame([], schema).select(*FACT_COLUMNS)


def store_silver(store: TableStore, df: DataFrame, name: str, incremental: bool, clustered: bool = False) -> DataFrame:
    """Replace a silver table, or upsert it by its key when incremental.

    The fact is stored in pickup-month partitions. Trip keys hash the pickup
    time, so every row of one key lies in one month, and an upsert reads and
    rewrites only the months the batch touches. A full write of a fact that is
    ``clustered`` by pickup time, as staged trips are, needs no shuffle.
    """
    if name != "fat_trips":
        return store.upsert(df, "silver", name, SILVER_KEYS[name]) if incremental else store.replace(df, "silver", name)
    df = df.withColumn(FACT_PARTITION, pickup_month())
    if not incremental:
        return store.replace(df, "silver", name, FACT_PARTITION, clustered)
    # The batch is stored once, so its joins are not recomputed for the touched months, the key set and the merge.
    store.replace(df, "staging", "fat_trips_batch")
    batch = store.read("staging", "fat_trips_batch")
    within = (F.col("service_key"), F.to_date("pickup_datetime"))  # the trip key hashes both
    return store.upsert(batch, "silver", name, SILVER_KEYS[name], FACT_PARTITION, within)


def _fact_to_export(star: Star, exported: DataFrame | None, touched: set[str] | None) -> DataFrame:
    """The fact's rows of the months touched, and of months not exported yet; all without ``touched``."""
    if touched is None or exported is None or star.fact_by_month is None:
        return star.fact
    there = {f"{r.year:04d}-{r.month:02d}" for r in exported.collect()}
    month = F.col(FACT_PARTITION)
    return star.fact_by_month.where(month.isin(list(touched)) | ~month.isin(list(there))).drop(FACT_PARTITION)


def export_silver(star: Star, root: str, touched: set[str] | None = None) -> DataFrame:
    """Export the eight silver tables; one row per written partition.

    The fact goes by pickup month, the calendar by its own year and month,
    the other dimensions by the month of their ``created_at``. Exports into
    the same folder may follow in another month, so each notes the partitions
    that hold the current rows; ``read_exported_table`` reads just those.
    After an incremental build, ``touched`` names the pickup months to export
    again; the files of other months stay as they are.
    """
    spark = star.fact.sparkSession
    kept = {"fat_trips": export_set(spark, root, "fat_trips") if touched is not None else None}
    written = {}
    for name, df in star.tables.items():
        path = fs.join(root, name)
        if name == "fat_trips":
            # The stored fact is read month folder by month folder: no shuffle.
            df = _fact_to_export(star, kept[name], touched)
            written[name] = export_partitioned(df, path, ts="pickup_datetime", clustered=star.fact_by_month is not None)
        else:
            written[name] = export_partitioned(df, path, ts=None if name == "dim_calendar" else "created_at")
    return record_export_set(spark, root, written, kept)


def row_counts(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row count of each table, all in one Spark job (one row per table returns)."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: r.n for r in union.collect()}


def _star(store: TableStore, dims: dict[str, DataFrame], dim_rows: dict[str, int]) -> Star:
    by_month = store.read("silver", "fat_trips", with_partition=True)
    return Star(fact=by_month.drop(FACT_PARTITION), dims=dims, dim_rows=dim_rows, fact_by_month=by_month)


def load_star(store: TableStore) -> Star:
    """The star as stored, with each dimension's row count for join planning."""
    dims = {name: store.read("silver", name) for name in DIMENSION_NAMES}
    return _star(store, dims, row_counts(dims))


def fact_of_feeds(
    store: TableStore, yellow: DataFrame | None, green: DataFrame | None, zones: DataFrame, run_ts: _dt.datetime
) -> DataFrame:
    """Fact rows of a batch of feeds, for a merge into a stored fact; stages the batch, but stores no silver table."""
    staged = store.replace(stage_trips(yellow, green, run_ts), "staging", "stg_taxi_trips")
    values = store.replace(observed_values(staged), "staging", "trip_values")
    dims = dimensions_of_values(values, stage_zones(zones, run_ts), run_ts)
    return fact_trips(staged, dims, run_ts, row_counts(dims))


def build_star(
    store: TableStore,
    yellow: DataFrame | None,
    green: DataFrame | None,
    zones: DataFrame,
    run_ts: _dt.datetime | None = None,
    incremental: bool = False,
    export_root: str | None = None,
    progress: Callable[[str], None] | None = None,
    fact_needs_checks: bool = True,
) -> StarBuild:
    """Stage, build the dimensions, check them, build the fact, export.

    ``progress`` is called with each table's name once it is stored, for
    logging or for stopping a run at a chosen point. When a dimension fails
    its checks the stored fact stays as it is, or starts empty on a first
    build, unless ``fact_needs_checks`` is off.
    """
    run_ts = run_ts or run_timestamp()
    done = progress or (lambda name: None)
    staged = store.replace(stage_trips(yellow, green, run_ts), "staging", "stg_taxi_trips")
    done("stg_taxi_trips")
    staged_zones = store.replace(stage_zones(zones, run_ts), "staging", "stg_taxi_zones")
    done("stg_taxi_zones")

    # One pass over the staged trips collects every value the dimensions need.
    values = store.replace(observed_values(staged), "staging", "trip_values")
    dims = {}
    for name, df in dimensions_of_values(values, staged_zones, run_ts).items():
        dims[name] = store_silver(store, df, name, incremental)
        done(name)
    dim_rows = row_counts(dims)

    dim_checks = run_checks(silver_suite(dims))
    rebuilt = not fact_needs_checks or all_passed(dim_checks)
    if rebuilt:
        store_silver(store, fact_trips(staged, dims, run_ts, dim_rows), "fat_trips", incremental, clustered=True)
        done("fat_trips")
    elif not store.exists("silver", "fat_trips"):
        store_silver(store, _empty_fact(store), "fat_trips", incremental=False)
    star = _star(store, dims, dim_rows)
    checks = run_checks(silver_table_checks("fat_trips", star.fact)).unionByName(dim_checks)
    exports = None
    if export_root:
        touched = {r[0] for r in staged.select(pickup_month()).distinct().collect()} if incremental else None
        exports = export_silver(star, export_root, touched)
    return StarBuild(star=star, checks=checks, fact_rebuilt=rebuilt, exports=exports)
