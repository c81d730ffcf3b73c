"""Runnable jobs over a folder of raw input tables.

Each job takes a ``SparkSession`` and the folder that holds the raw tables
(``yellow_trips``, ``green_trips``, ``yellow_trips_revised``, ``taxi_zones``,
``taxi_zones_update``, ``listing_pages``, ``yellow_deliveries`` and
``green_deliveries``, one Parquet dataset each) and returns a DataFrame. Jobs that store tables do so in a fresh store under the
session's shared work folder (``spark.checkpoint.dir``).

Reports read the star built from the folder's tables. The star is built once
per set of inputs (and version of this code) and then only read, as the
dashboard reads the star the scheduled job stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.relational import preview, union_feeds
from tripmart.plans import analysis, corrections, deliveries, history, reports
from tripmart.plans.build import StarBuild, build_star, fact_of_feeds, load_star, run_timestamp, store_silver
from tripmart.plans.ingest import BRONZE_TABLES, ingest_trip_feed, ingest_zone_lookup, table_profile
from tripmart.plans.quality import BRONZE_SPECS, bronze_checks, bronze_suite, silver_suite
from tripmart.plans.reports import ALL, Slice
from tripmart.plans.staging import stage_zones as stage_zones_of
from tripmart.plans.star import Star
from tripmart.plans.star import dim_pu_zones as dim_pu_zones_of
from tripmart.sources import fs
from tripmart.sources.export import export_partitioned, read_export
from tripmart.sources.listing import (
    FEED_SLUGS,
    discover_links_by_suffix,
    discover_links_by_title,
    first_listings,
    trip_file_links,
)
from tripmart.sources.readers import load_parquet_files
from tripmart.sources.store import TableStore, new_store, session_work_root
from tripmart.streaming.fact_stream import run_fact_upsert_stream
from tripmart.streaming.staging_stream import (
    StreamPaths,
    monthly_counts_table,
    run_bronze_counts_stream,
    run_staging_stream,
    staged_stream_table,
)

# Raw id columns held as bigint whatever type a delivery used.
TRIP_ID_CASTS = {
    "vendorid": "bigint",
    "passenger_count": "bigint",
    "ratecodeid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
}

YELLOW = "yellow_trips"
GREEN = "green_trips"
YELLOW_REVISED = "yellow_trips_revised"
ZONES = "taxi_zones"
ZONES_UPDATE = "taxi_zones_update"
LISTING = "listing_pages"


def table_path(data_dir: str, name: str) -> str:
    return fs.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


# --- the star, built once per input and then read ---------------------------------

# Version of the star's model; raise it whenever the same inputs give another star, or one stored in another way.
MODEL_VERSION = 5

_STARS: dict[tuple[str, str], str] = {}


def input_signature(spark: SparkSession, data_dir: str) -> str:
    """A short hash of the star's inputs (paths, sizes, modification times) and its model version."""
    parts = [fs.signature(spark, table_path(data_dir, t)) for t in (YELLOW, GREEN, ZONES)]
    parts.append(str(MODEL_VERSION))
    return hashlib.sha256("|".join(parts).encode("utf-8")).hexdigest()[:16]


def star_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store holding the star built from ``data_dir``, built on first use.

    Stars are stored under the session's work folder in a folder named by a
    signature of their input files, so any later session reading the same,
    unchanged inputs reads the stored star. The signature is taken on every
    call, so a changed input gets a new star at once. A store whose fact was
    never committed (a build that stopped) is not reused.
    """
    label = f"star-{input_signature(spark, data_dir)}"
    key = (spark.conf.get("spark.app.id", ""), label)
    root = _STARS.get(key)
    if root is not None:
        store = TableStore(spark, root)
        if store.exists("silver", "fat_trips"):
            return store
    base = fs.join(session_work_root(spark), "tripmart")
    for name in fs.list_dir_names(spark, base):
        if name.startswith(label + "-"):
            store = TableStore(spark, fs.join(base, name))
            if store.exists("silver", "fat_trips"):
                _STARS[key] = store.root
                return store
    store = new_store(spark, label)
    build_star(
        store,
        read_table(spark, data_dir, YELLOW),
        read_table(spark, data_dir, GREEN),
        read_table(spark, data_dir, ZONES),
        run_timestamp(),
    )
    _STARS[key] = store.root
    return store


_LOADED: dict[str, Star] = {}


def star(spark: SparkSession, data_dir: str) -> Star:
    """The stored star of ``data_dir``, loaded once per store."""
    store = star_store(spark, data_dir)
    loaded = _LOADED.get(store.root)
    if loaded is None:
        loaded = _LOADED[store.root] = load_star(store)
    return loaded


def fresh_build(spark: SparkSession, data_dir: str, export: bool = False) -> tuple[TableStore, StarBuild]:
    """A full build of the star into a new store."""
    store = new_store(spark, "build")
    built = build_star(
        store,
        read_table(spark, data_dir, YELLOW),
        read_table(spark, data_dir, GREEN),
        read_table(spark, data_dir, ZONES),
        run_timestamp(),
        export_root=fs.join(store.root, "export") if export else None,
    )
    return store, built


# --- reports -----------------------------------------------------------------------


def trip_totals(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trip_totals(star(spark, data_dir), sl)


def precompute_report_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline numbers of every filter choice of the dashboard."""
    return reports.slice_totals(star(spark, data_dir))


def trips_by_month(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_month(star(spark, data_dir), sl)


def trips_by_weekday(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_weekday(star(spark, data_dir), sl)


def trips_by_vendor(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_vendor(star(spark, data_dir), sl)


def extra_by_service(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.extra_by_service(star(spark, data_dir), sl)


def avg_duration_by_weekday(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.avg_duration_by_weekday(star(spark, data_dir), sl)


def avg_distance_by_quarter(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.avg_distance_by_quarter(star(spark, data_dir), sl)


def trips_by_payment(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_payment(star(spark, data_dir), sl)


def avg_amount_by_ratecode(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.avg_amount_by_ratecode(star(spark, data_dir), sl)


def amount_by_year(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.amount_by_year(star(spark, data_dir), sl)


def top_pickup_zones(spark: SparkSession, data_dir: str, sl: Slice = ALL, k: int = 5) -> DataFrame:
    return reports.top_pickup_zones(star(spark, data_dir), sl, k)


def top_dropoff_zones(spark: SparkSession, data_dir: str, sl: Slice = ALL, k: int = 5) -> DataFrame:
    return reports.top_dropoff_zones(star(spark, data_dir), sl, k)


def trips_by_service_month(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_service_month(star(spark, data_dir), sl)


def report_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_year_range(star(spark, data_dir))


def report_service_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_service_options(star(spark, data_dir))


def report_vendor_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_vendor_options(star(spark, data_dir))


def payment_share(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.payment_share(star(spark, data_dir), sl)


def revenue_share_by_year(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.revenue_share_by_year(star(spark, data_dir), sl)


def monthly_revenue_by_service_vendor(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.monthly_revenue_by_service_vendor(star(spark, data_dir), sl)


def zone_pair_trip_counts(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.zone_pair_trip_counts(star(spark, data_dir), sl)


def trips_by_pickup_borough(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_pickup_borough(star(spark, data_dir), sl)


def weekend_trips_by_month(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.weekend_trips_by_month(star(spark, data_dir), sl)


def avg_tip_by_payment(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.avg_tip_by_payment(star(spark, data_dir), sl)


def approx_duration_quantiles_by_weekday(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.approx_duration_quantiles_by_weekday(star(spark, data_dir), sl)


def approx_amount_quantiles_by_ratecode(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.approx_amount_quantiles_by_ratecode(star(spark, data_dir), sl)


def approx_distinct_zone_pairs_by_month(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.approx_distinct_zone_pairs_by_month(star(spark, data_dir), sl)


def approx_heavy_pickup_zones(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.heavy_pickup_zones(star(spark, data_dir), sl)


# --- staging and the star's tables ----------------------------------------------------


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips of both feeds, as stored by the star build."""
    return star_store(spark, data_dir).read("staging", "stg_taxi_trips")


def stage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return star_store(spark, data_dir).read("staging", "stg_taxi_zones")


def _silver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return star_store(spark, data_dir).read("silver", name)


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_vendors")


def dim_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_services")


def dim_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_payments")


def dim_ratecodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_ratecodes")


def dim_pu_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_pu_zones")


def dim_do_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_do_zones")


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "dim_calendar")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver(spark, data_dir, "fat_trips")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full build into a fresh store, exported; returns the stored fact."""
    _, built = fresh_build(spark, data_dir, export=True)
    return built.star.fact


def export_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the eight silver tables of a fresh build; one row per partition written."""
    _, built = fresh_build(spark, data_dir, export=True)
    return built.exports


def check_silver_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 silver checks on the built star."""
    return silver_suite(star(spark, data_dir).tables)


# --- bronze -------------------------------------------------------------------------


def feed_mirror(data_dir: str, table: str):
    """Locate published files in a folder that keeps each feed's selected files as one table."""
    path = table_path(data_dir, table)

    def locate(url: str) -> str:
        return path

    return locate


def _ingest_feed(spark: SparkSession, data_dir: str, feed: str, store: TableStore | None = None, export=True):
    store = store or new_store(spark, "bronze")
    table = YELLOW if feed == "yellow" else GREEN
    return ingest_trip_feed(
        store,
        read_table(spark, data_dir, LISTING),
        feed,
        feed_mirror(data_dir, table),
        export_root=fs.join(store.root, "export") if export else None,
    )


def _ingest_zones(spark: SparkSession, data_dir: str, store: TableStore, export=True, table: str = ZONES, refresh=False):
    return ingest_zone_lookup(
        store,
        read_table(spark, data_dir, LISTING),
        feed_mirror(data_dir, table),
        refresh=refresh,
        export_root=fs.join(store.root, "export") if export else None,
        run_ts=run_timestamp(),
    )


def ingest_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_feed(spark, data_dir, "yellow").table


def ingest_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_feed(spark, data_dir, "green").table


def ingest_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest_zones(spark, data_dir, new_store(spark, "bronze")).table


def profile_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, name, rows and columns of the three bronze tables.

    Bronze tables hold their input rows unchanged, so nothing is copied to count them.
    """
    tables = {"yellow": YELLOW, "green": GREEN, "zones": ZONES}
    profiles = [
        table_profile(read_table(spark, data_dir, raw), "bronze", BRONZE_TABLES[feed][0]) for feed, raw in tables.items()
    ]
    return union_feeds(*profiles)


def preview_table(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows of the yellow trips table."""
    return preview(read_table(spark, data_dir, YELLOW), n)


def check_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve bronze checks. Bronze tables hold their input rows unchanged,
    so the checks read the raw tables directly."""
    return bronze_suite(
        {
            "green": read_table(spark, data_dir, GREEN),
            "yellow": read_table(spark, data_dir, YELLOW),
            "zones": read_table(spark, data_dir, ZONES),
        }
    )


def check_zone_lookup_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze zone checks plus id uniqueness on the new lookup delivery."""
    return bronze_checks(read_table(spark, data_dir, ZONES_UPDATE), BRONZE_SPECS["zones"], unique=True)


def load_zone_lookup_once(spark: SparkSession, data_dir: str, refresh: bool = False) -> DataFrame:
    """Load the first lookup, then the update; the update lands only with ``refresh``."""
    store = new_store(spark, "bronze")
    ingest_zone_lookup(store, None, feed_mirror(data_dir, ZONES))
    return ingest_zone_lookup(store, None, feed_mirror(data_dir, ZONES_UPDATE), refresh=refresh).table


def load_drifting_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both yellow deliveries as one bronze table, drift in type and case resolved."""
    store = new_store(spark, "bronze")
    raw = load_parquet_files(
        spark,
        [table_path(data_dir, YELLOW), table_path(data_dir, YELLOW_REVISED)],
        casts=TRIP_ID_CASTS,
        lower_names=True,
    )
    return store.replace(raw, "bronze", "raw_yellow_taxi_trip_records")


def export_trips_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw yellow trips by pickup year and month; read every row back."""
    store = new_store(spark, "export")
    path = fs.join(store.root, "raw_yellow_taxi_trip_records")
    yellow = read_table(spark, data_dir, YELLOW)
    export_partitioned(yellow, path, ts="tpep_pickup_datetime", from_files=True)
    return read_export(spark, path)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.feed_schema_drift(
        spark, read_table(spark, data_dir, YELLOW), read_table(spark, data_dir, YELLOW_REVISED)
    )


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.repeated_rows(
        {
            "yellow_trips": read_table(spark, data_dir, YELLOW),
            "green_trips": read_table(spark, data_dir, GREEN),
            "yellow_trips_revised": read_table(spark, data_dir, YELLOW_REVISED),
        }
    )


def stray_pickup_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.stray_pickup_years(
        {
            "yellow": (read_table(spark, data_dir, YELLOW), "tpep_pickup_datetime"),
            "green": (read_table(spark, data_dir, GREEN), "lpep_pickup_datetime"),
        }
    )


def trip_anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.trip_anomaly_counts(stage_trips(spark, data_dir))


def fact_excluded_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.fact_excluded_trips(stage_trips(spark, data_dir), read_table(spark, data_dir, ZONES))


def reversal_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.reversal_key_groups(fact_trips(spark, data_dir))


# --- listing page --------------------------------------------------------------------


def discover_trip_file_links(spark: SparkSession, data_dir: str, slug: str = FEED_SLUGS["yellow"]) -> DataFrame:
    return discover_links_by_title(read_table(spark, data_dir, LISTING), slug)


def discover_zone_lookup_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return discover_links_by_suffix(read_table(spark, data_dir, LISTING))


def select_trip_files_by_year(
    spark: SparkSession, data_dir: str, year_from: int = 2023, year_to: int = 2024
) -> DataFrame:
    return trip_file_links(read_table(spark, data_dir, LISTING), year_from, year_to)


def find_new_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip files by the page snapshot that listed them first."""
    return first_listings(read_table(spark, data_dir, LISTING))


# --- deliveries ------------------------------------------------------------------------


def _deliveries(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_table(spark, data_dir, f"{feed}_deliveries") for feed in ("yellow", "green")}


def late_delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per feed and pickup month, and those delivered in a later month's file."""
    return deliveries.late_delivery_counts(_deliveries(spark, data_dir))


def refresh_month_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, replaced and written rows of each monthly refresh, per pickup month."""
    return deliveries.refresh_month_footprint(_deliveries(spark, data_dir), read_table(spark, data_dir, ZONES))


def reconcile_revised_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the republished yellow months change, before they are upserted."""
    return deliveries.reconcile_delivery(read_table(spark, data_dir, YELLOW), _revised_yellow(spark, data_dir))


def zone_update_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts and revenue that the zone lookup update would orphan, per changed zone."""
    zones, update = (read_table(spark, data_dir, name) for name in (ZONES, ZONES_UPDATE))
    return deliveries.zone_update_impact(fact_trips(spark, data_dir), zones, update)


def backfill_history(spark: SparkSession, data_dir: str, export: bool = True) -> tuple[TableStore, Star]:
    """A fresh store with the star, and its fact's history, after all monthly files of both feeds."""
    store = new_store(spark, "backfill")
    root = fs.join(store.root, "export") if export else None
    zones = read_table(spark, data_dir, ZONES)
    return store, history.backfill_star(store, _deliveries(spark, data_dir), zones, run_timestamp(), root)


def backfill_fact_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact after one refresh per monthly file, oldest first."""
    return backfill_history(spark, data_dir)[1].fact.drop(*AUDIT_COLUMNS)


def fact_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version that the monthly refreshes gave each fact row, with the months in which it was stored."""
    store, _ = backfill_history(spark, data_dir, export=False)
    return store.read("silver", history.HISTORY).drop(*AUDIT_COLUMNS)


def maintain_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums behind all dashboard reports, after all monthly files."""
    store, backfilled = backfill_history(spark, data_dir, export=False)
    return history.update_daily_rollup(store, backfilled)


# --- corrections of the stored fact ---------------------------------------------------


def apply_zone_lookup_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with the zone keys of the updated lookup, and with trips whose zones it makes known."""
    staged = star_store(spark, data_dir).read("staging", "stg_taxi_trips")
    zones, update = (read_table(spark, data_dir, name) for name in (ZONES, ZONES_UPDATE))
    store = new_store(spark, "zone-update")
    fact = corrections.apply_zone_update(store, star(spark, data_dir), staged, zones, update, run_timestamp())
    return fact.drop(*AUDIT_COLUMNS)


def replace_republished_months(
    spark: SparkSession, data_dir: str, month_from: str = "2024-01", month_to: str = "2024-03"
) -> DataFrame:
    """The fact with the republished yellow months in the place of those delivered first."""
    store = new_store(spark, "republished")
    store_silver(store, star(spark, data_dir).fact, "fat_trips", incremental=False, clustered=True)
    batch = fact_of_feeds(store, _revised_yellow(spark, data_dir), None, read_table(spark, data_dir, ZONES), run_timestamp())
    return corrections.replace_months(store, batch, month_from, month_to).drop(*AUDIT_COLUMNS)


def settle_reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact without charges that were reversed and without their reversals."""
    return corrections.settle_reversals(star(spark, data_dir).fact).drop(*AUDIT_COLUMNS)


# --- the scheduled job and its reruns -----------------------------------------------


def etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds and the zones, build the star on a fresh store, export
    everything, and return the 34 check results (bronze first)."""
    store = new_store(spark, "etl")
    yellow = _ingest_feed(spark, data_dir, "yellow", store)
    green = _ingest_feed(spark, data_dir, "green", store)
    zones = _ingest_zones(spark, data_dir, store)
    built = build_star(
        store, yellow.table, green.table, zones.table, run_timestamp(), export_root=fs.join(store.root, "export")
    )
    bronze = green.checks.unionByName(yellow.checks).unionByName(zones.checks)
    return bronze.unionByName(built.checks)


def _revised_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, YELLOW_REVISED)


def _two_runs(
    spark: SparkSession,
    data_dir: str,
    zones_second: str = ZONES,
    progress=None,
    store: TableStore | None = None,
    fact_needs_checks: bool = True,
) -> tuple[TableStore, StarBuild]:
    """Run 1: full build. Run 2: the revised yellow delivery with green,
    every silver table upserted by its key."""
    if store is None:
        store = new_store(spark, "refresh")
        build_star(
            store,
            read_table(spark, data_dir, YELLOW),
            read_table(spark, data_dir, GREEN),
            read_table(spark, data_dir, ZONES),
            run_timestamp(),
        )
    zones = read_table(spark, data_dir, zones_second)
    built = build_star(
        store,
        _revised_yellow(spark, data_dir),
        read_table(spark, data_dir, GREEN),
        zones,
        run_timestamp(),
        incremental=True,
        export_root=fs.join(store.root, "export"),
        progress=progress,
        fact_needs_checks=fact_needs_checks,
    )
    return store, built


def refresh_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact after a full build and an incremental rerun on the revised delivery."""
    _, built = _two_runs(spark, data_dir)
    return built.star.fact


class StopRun(Exception):
    """Raised to stop a build part way."""


def resume_etl_after_stop(spark: SparkSession, data_dir: str, stop_after: str = "dim_ratecodes") -> DataFrame:
    """Stop the incremental rerun after ``stop_after`` is stored, start it again,
    and return the fact once the restarted run completes."""
    store = new_store(spark, "resume")
    build_star(
        store,
        read_table(spark, data_dir, YELLOW),
        read_table(spark, data_dir, GREEN),
        read_table(spark, data_dir, ZONES),
        run_timestamp(),
    )

    def stop(name: str) -> None:
        if name == stop_after:
            raise StopRun(name)

    try:
        _two_runs(spark, data_dir, progress=stop, store=store)
    except StopRun:
        pass
    _, built = _two_runs(spark, data_dir, store=store)
    return built.star.fact


AUDIT_COLUMNS = ("created_at", "loaded_at")


def upsert_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fact of the revised delivery into the stored fact by trip key."""
    stored_store, _ = fresh_build(spark, data_dir)
    batch_store = new_store(spark, "batch")
    batch = build_star(
        batch_store, _revised_yellow(spark, data_dir), None, read_table(spark, data_dir, ZONES), run_timestamp()
    ).star.fact
    merged = store_silver(stored_store, batch, "fat_trips", incremental=True)
    return merged.drop(*AUDIT_COLUMNS)


def upsert_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pickup-zone dimension rebuilt from the updated lookup by location id."""
    store = star_store(spark, data_dir)
    staged = store.read("staging", "stg_taxi_trips")
    run_ts = run_timestamp()
    work = new_store(spark, "zones")
    work.replace(store.read("silver", "dim_pu_zones"), "silver", "dim_pu_zones")
    batch = dim_pu_zones_of(stage_zones_of(read_table(spark, data_dir, ZONES_UPDATE), run_ts), staged, run_ts)
    merged = work.upsert(batch, "silver", "dim_pu_zones", "pu_location_id")
    return merged.drop(*AUDIT_COLUMNS)


def orphan_zone_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose zone key left the zone dimension after a lookup update.

    The second run upserts the fact even if the new lookup fails its checks,
    as the orphans show what such an update would do.
    """
    _, built = _two_runs(spark, data_dir, zones_second=ZONES_UPDATE, fact_needs_checks=False)
    s = built.star
    return analysis.orphan_zone_facts(s.fact, s.dims["dim_pu_zones"], s.dims["dim_do_zones"])


def report_bundle(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    """All thirteen dashboard reports of the default slice, from one pass over the fact."""
    return reports.report_bundle(star(spark, data_dir), sl)


# --- streaming -------------------------------------------------------------------------


def _stream_sources(data_dir: str) -> dict[str, str]:
    return {"yellow": table_path(data_dir, YELLOW), "green": table_path(data_dir, GREEN)}


def stream_stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both feeds as streams; the staged rows once the files are consumed."""
    paths = StreamPaths.under(new_store(spark, "stream").root)
    run_staging_stream(spark, _stream_sources(data_dir), paths)
    return staged_stream_table(spark, paths)


def stream_monthly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running staged-trip counts per service and pickup month, kept by the stream."""
    paths = StreamPaths.under(new_store(spark, "stream").root)
    run_staging_stream(spark, _stream_sources(data_dir), paths, counts=True)
    return monthly_counts_table(spark, paths)


def stream_bronze_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw row, NULL-vendor and NULL-pickup counts per feed, kept by a stream."""
    root = new_store(spark, "stream").root
    counts = run_bronze_counts_stream(spark, _stream_sources(data_dir), fs.join(root, "_checkpoints"), root)
    return counts.select("feed", "rows", "null_vendor_rows", "null_pickup_rows")


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star, then upsert the revised yellow delivery into it as a stream."""
    store = new_store(spark, "stream")
    zones = read_table(spark, data_dir, ZONES)
    build_star(store, read_table(spark, data_dir, YELLOW), read_table(spark, data_dir, GREEN), zones, run_timestamp())
    return run_fact_upsert_stream(spark, table_path(data_dir, YELLOW_REVISED), store, zones)


def trips_by_pickup_hour(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.trips_by_pickup_hour(star(spark, data_dir), sl)


def airport_pickup_share_by_month(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.airport_pickup_share_by_month(star(spark, data_dir), sl)


def fare_per_km_by_ratecode(spark: SparkSession, data_dir: str, sl: Slice = ALL) -> DataFrame:
    return reports.fare_per_km_by_ratecode(star(spark, data_dir), sl)
