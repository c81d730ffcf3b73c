"""Staging: conform the trip feeds to one shape and key the zone lookup.

``stage_trips`` is the single place where raw trip rows become model rows.
Its steps, in plan order:

1. each feed is renamed to the common columns (ids as bigint), its pickup
   filter applied before the union so it reaches the Parquet scan;
2. the feeds are unioned, dealt out by pickup time and exact repeats removed;
3. duration, kilometres and the trip key are derived after deduplication, so
   the MD5 and the date arithmetic run once per distinct trip, not per copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import (
    miles_to_km,
    minutes_between,
    surrogate_key,
    timestamp_key_text,
    year_range_filter,
)
from tripmart.functions.labels import GREEN_SERVICE_ID, YELLOW_SERVICE_ID
from tripmart.operators.relational import union_feeds
from tripmart.sources.readers import col_ci

# Earliest pickup year that staging keeps; there is no upper bound.
MIN_PICKUP_YEAR = 2020

MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

STAGED_TRIP_COLUMNS = (
    "fat_key",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "duration_trip",
    "passenger_count",
    "trip_distance",
    "trip_distance_km",
    "ratecode_id",
    "pu_location_id",
    "do_location_id",
    "payment_id",
    "service_id",
    *MONEY_COLUMNS,
    "fee",
    "congestion_surcharge",
    "loaded_at",
)


@dataclass(frozen=True)
class FeedSpec:
    """Where one trip feed keeps the columns that differ between feeds."""

    name: str
    service_id: int
    pickup: str
    dropoff: str
    fee: str


YELLOW = FeedSpec("yellow", YELLOW_SERVICE_ID, "tpep_pickup_datetime", "tpep_dropoff_datetime", "airport_fee")
GREEN = FeedSpec("green", GREEN_SERVICE_ID, "lpep_pickup_datetime", "lpep_dropoff_datetime", "ehail_fee")


def conform_feed(raw: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rename a raw feed to the common trip columns and fill the defaults.

    NULL passengers become 1 (0 stays 0); NULL fee and congestion surcharge
    become 0; nothing else is filled. ``coalesce`` is used rather than
    ``fillna`` so a NaN is never replaced. Columns named in ``keep`` stay as they are.
    """
    def c(name: str) -> Column:
        return col_ci(raw, name)

    return raw.select(
        c("vendorid").cast("long").alias("vendor_id"),
        c(spec.pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        c(spec.dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.coalesce(c("passenger_count").cast("long"), F.lit(1).cast("long")).alias("passenger_count"),
        c("trip_distance").cast("double").alias("trip_distance"),
        c("ratecodeid").cast("long").alias("ratecode_id"),
        c("pulocationid").cast("long").alias("pu_location_id"),
        c("dolocationid").cast("long").alias("do_location_id"),
        c("payment_type").cast("long").alias("payment_id"),
        F.lit(spec.service_id).cast("long").alias("service_id"),
        *[c(m).cast("double").alias(m) for m in MONEY_COLUMNS],
        F.coalesce(c(spec.fee).cast("double"), F.lit(0.0)).alias("fee"),
        F.coalesce(c("congestion_surcharge").cast("double"), F.lit(0.0)).alias("congestion_surcharge"),
        *[c(name).alias(name) for name in keep],
    )


def filter_min_year(df: DataFrame, ts: str = "pickup_datetime", year: int = MIN_PICKUP_YEAR) -> DataFrame:
    """Keep rows whose ``ts`` is not NULL and falls in ``year`` or later."""
    return df.where(year_range_filter(F.col(ts), year, None))


def trip_key() -> Column:
    """The trip key: MD5 of vendor, payment, rate code, service, pickup,
    dropoff, pickup zone and dropoff zone. It hashes no measure, so a charge
    and its reversal share it."""
    return surrogate_key(
        "vendor_id",
        "payment_id",
        "ratecode_id",
        "service_id",
        timestamp_key_text("pickup_datetime"),
        timestamp_key_text("dropoff_datetime"),
        "pu_location_id",
        "do_location_id",
    )


def derive_trip_columns(conformed: DataFrame, run_ts, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add key, duration, kilometres and the load time; order the columns, those in ``keep`` last."""
    derived = {
        "fat_key": trip_key(),
        "duration_trip": minutes_between("pickup_datetime", "dropoff_datetime"),
        "trip_distance_km": miles_to_km("trip_distance"),
        "loaded_at": F.lit(run_ts).cast("timestamp"),
    }
    return conformed.select(*[derived.get(name, F.col(name)).alias(name) for name in STAGED_TRIP_COLUMNS], *keep)


def conform_trips(yellow: DataFrame | None, green: DataFrame | None, min_year: int = MIN_PICKUP_YEAR) -> DataFrame:
    """Both feeds in the common shape, early pickups dropped, repeats kept."""
    parts = []
    if yellow is not None:
        parts.append(filter_min_year(conform_feed(yellow, YELLOW), year=min_year))
    if green is not None:
        parts.append(filter_min_year(conform_feed(green, GREEN), year=min_year))
    if not parts:
        raise ValueError("no trip feed given")
    return union_feeds(*parts)


def stage_trips(
    yellow: DataFrame | None, green: DataFrame | None, run_ts, min_year: int = MIN_PICKUP_YEAR
) -> DataFrame:
    """Staged trips: conformed, filtered, unioned, deduplicated and keyed.

    Rows equal in every conformed column appear once (NULLs compare equal).
    The derived columns are functions of the conformed ones, so deduplicating
    before deriving gives the same rows for less work.

    Equal rows share their pickup time, so one shuffle into ranges of it serves
    the deduplication and also leaves each task with trips of few months: what
    is kept by month needs no further shuffle.
    """
    trips = conform_trips(yellow, green, min_year).repartitionByRange("pickup_datetime")
    return derive_trip_columns(trips.distinct(), run_ts)


STAGED_ZONE_COLUMNS = ("zone_key", "location_id", "borough", "zone", "service_zone", "loaded_at")


def stage_zones(raw_zones: DataFrame, run_ts) -> DataFrame:
    """Zone lookup renamed, keyed by MD5 of '<LocationID>-<Borough>'.

    No filter and no deduplication; text is copied exactly.
    """
    def c(name: str) -> Column:
        return col_ci(raw_zones, name)

    location_id = c("locationid").cast("long")
    return raw_zones.select(
        surrogate_key(location_id, c("borough")).alias("zone_key"),
        location_id.alias("location_id"),
        c("borough").cast("string").alias("borough"),
        c("zone").cast("string").alias("zone"),
        c("service_zone").cast("string").alias("service_zone"),
        F.lit(run_ts).cast("timestamp").alias("loaded_at"),
    )
