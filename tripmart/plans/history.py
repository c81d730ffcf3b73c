"""The star as a history of monthly files leaves it, with every version that a fact row had on the way.

A monthly refresh upserts one month's files by trip key: the stored rows of a
key go, and the file's rows of that key come. So a key's rows last until the
next file that holds the key. That is enough to tell from one pass over the
whole history what all its refreshes, run one after another, would store, and
when. Later files extend the stored history month by month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.relational import broadcast_if_small
from tripmart.plans.build import export_silver, load_star, row_counts, store_silver
from tripmart.plans.deliveries import FILE_MONTH, delivered_trips
from tripmart.plans.staging import derive_trip_columns, stage_zones
from tripmart.plans.star import (
    FACT_COLUMNS,
    FACT_PARTITION,
    Star,
    dimensions_of_values,
    fact_trips,
    observed_values,
    pickup_month,
)
from tripmart.sources.store import TableStore

HISTORY = "fat_trips_history"
ROLLUP = "daily_rollup"
AUDIT_COLUMNS = ("created_at", "loaded_at")
VALID = ("valid_from", "valid_to")


def row_versions(rows: DataFrame, key: str, month: str = FILE_MONTH) -> DataFrame:
    """Give each different row the spans of months in which refreshes keep it stored: ``valid_from``, ``valid_to``.

    ``rows`` holds the rows of every monthly batch with its month. A row is
    stored from a batch that brings it until the next batch that holds its key
    without it (``valid_to``, NULL if there is none). A row that comes back
    after that has two versions. Rows are the same if all columns are equal,
    NULLs included.
    """
    content = [c for c in rows.columns if c != month]
    # Copies in one file merge in their task, before any shuffle.
    own = rows.groupBy(*content).agg(F.collect_set(month).alias("own"))
    seen = F.flatten(F.collect_set("own").over(Window.partitionBy(key)))

    def stored(m: Column) -> Column:
        return F.array_contains("own", m)

    def before(m: Column) -> Column:
        return F.array_max(F.filter("seen", lambda s: s < m))

    first = F.filter("own", lambda m: before(m).isNull() | ~F.coalesce(stored(before(m)), F.lit(False)))
    ended = F.array_min(F.filter("seen", lambda s: (s > F.col("valid_from")) & ~stored(s)))
    spans = own.withColumn("seen", seen).withColumn("valid_from", F.explode(first))
    return spans.select(*content, "valid_from", ended.alias("valid_to"))


def backfill_star(
    store: TableStore, deliveries: Mapping[str, DataFrame], zones: DataFrame, run_ts, export_root: str | None = None
) -> Star:
    """Store the star that refreshes with every monthly file, oldest first, would leave.

    ``deliveries`` maps a feed to its files' rows with their ``file_month``.
    Stores the dimensions, the history of the fact (see ``fact_after``) and the
    fact, and optionally exports all silver tables.
    """
    trips = delivered_trips(deliveries)
    staged_zones = store.replace(stage_zones(zones, run_ts), "staging", "stg_taxi_zones")
    values = store.replace(observed_values(trips), "staging", "trip_values")
    dims = {name: store.replace(df, "silver", name) for name, df in dimensions_of_values(values, staged_zones, run_ts).items()}

    # Trips that no dimension row matches never reach the fact, so they replace nothing either.
    usable = trips.where("vendor_id is not null and payment_id is not null and ratecode_id is not null")
    for side in ("pu", "do"):
        ids = dims[f"dim_{side}_zones"].select(f"{side}_location_id").distinct()
        usable = usable.join(broadcast_if_small(ids), f"{side}_location_id", "left_semi")
    keyed = derive_trip_columns(usable, None, keep=(FILE_MONTH,)).drop("loaded_at")
    versions = row_versions(keyed, "fat_key").withColumn("loaded_at", F.lit(run_ts).cast("timestamp"))
    history = fact_trips(versions, dims, run_ts, row_counts(dims), keep=VALID)
    store.replace(history.withColumn(FACT_PARTITION, pickup_month()), "silver", HISTORY, FACT_PARTITION)
    store_silver(store, fact_after(store), "fat_trips", incremental=False)
    star = load_star(store)
    if export_root:
        export_silver(star, export_root)
    return star


def fact_after(store: TableStore, month=None) -> DataFrame:
    """The fact as it was after the refresh of ``month`` (a date), or after the last one."""
    history = store.read("silver", HISTORY)
    valid = F.col("valid_to").isNull()
    if month is not None:
        month = F.lit(month).cast("date")
        valid = (F.col("valid_from") <= month) & (valid | (F.col("valid_to") > month))
    return history.where(valid).drop(*VALID)


def extend_history(store: TableStore, batch: DataFrame, month) -> DataFrame:
    """Bring the stored history up to date with the fact rows of a newer month's files.

    Only the pickup months that the batch touches are read and rewritten. A
    batch that is applied again changes nothing.
    """
    month = F.lit(month).cast("date")
    batch = batch.select(*FACT_COLUMNS).withColumn(FACT_PARTITION, pickup_month())
    store.replace(batch, "staging", "history_batch")
    batch = store.read("staging", "history_batch")
    store.finish_insert("silver", HISTORY)
    stored = store.read("silver", HISTORY, with_partition=True)
    touched = [r[0] for r in batch.select(FACT_PARTITION).distinct().collect()]
    stored = stored.where(F.col(FACT_PARTITION).isin(touched))
    # As the history stood before this month's batch, should it have been applied already.
    stored = stored.where(F.col("valid_from") < month)
    stored = stored.withColumn("valid_to", F.when(F.col("valid_to") < month, F.col("valid_to")))

    content = [c for c in batch.columns if c not in AUDIT_COLUMNS]
    current = stored.where("valid_to is null").withColumn("new", F.lit(False))
    new = batch.select("*", month.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.lit(True).alias("new"))
    audit = [F.min_by(c, "valid_from").alias(c) for c in AUDIT_COLUMNS]
    rows = current.unionByName(new).groupBy(*content).agg(
        *audit, F.min("valid_from").alias("valid_from"), F.max("new").alias("brought")
    )
    replaced = F.max("brought").over(Window.partitionBy("fat_key")) & ~F.col("brought")
    rows = rows.withColumn("valid_to", F.when(replaced, month)).drop("brought")
    return store.replace_partitions(stored.where("valid_to is not null").unionByName(rows), "silver", HISTORY)


# --- daily rollup ------------------------------------------------------------------------

# Breakdown -> (fact key, dimension, its key, its label).
BREAKDOWNS = {
    "payment": ("payment_key", "dim_payments", "payment_key", "payment_desc"),
    "ratecode": ("ratecode_key", "dim_ratecodes", "ratecode_key", "ratecode_desc"),
    "pickup_zone": ("pu_zone_key", "dim_pu_zones", "pu_zone_key", "zone"),
    "dropoff_zone": ("do_zone_key", "dim_do_zones", "do_zone_key", "zone"),
}
# Output sum -> (fact column, count of its values).
ROLLUP_SUMS = {
    "total_amount": ("total_amount", "amount_rows"),
    "total_fare": ("fare_amount", "fare_rows"),
    "total_extra": ("extra", None),
    "total_passengers": ("passenger_count", None),
    "total_duration": ("duration_trip", "duration_rows"),
    "total_km": ("trip_distance_km", "km_rows"),
}


def daily_rollup(star: Star, fact: DataFrame | None = None) -> DataFrame:
    """Sums and counts per pickup date, service, vendor and label of each breakdown.

    Every measure of the dashboard reports can be derived from these rows;
    those of the breakdown 'all' hold each trip once. The fact passes one
    aggregation for all breakdowns, and only its result meets the labels.
    """
    fact = star.fact if fact is None else fact
    keys = [column for column, *_ in BREAKDOWNS.values()]
    fact = fact.withColumn("date", F.col("pickup_datetime").cast("date"))
    base = ["date", "service_key", "vendor_key"]
    sums = [F.sum(column).alias(name) for name, (column, _) in ROLLUP_SUMS.items()]
    counts = [F.count(column).alias(rows) for column, rows in ROLLUP_SUMS.values() if rows]
    sets = [[F.col(c) for c in base]] + [[F.col(c) for c in (*base, key)] for key in keys]
    grouped = fact.groupingSets(sets, *[F.col(c) for c in (*base, *keys)]).agg(
        *[F.grouping(key).alias(f"no_{key}") for key in keys], F.count(F.lit(1)).alias("total_trips"), *sums, *counts
    )
    label, breakdown = F.lit(None).cast("string"), F.lit("all")
    for name, (column, dim, key, text) in BREAKDOWNS.items():
        names = star.dim(dim, key, text, distinct=True).select(F.col(key).alias(column), F.col(text).alias(f"{name}_label"))
        grouped = grouped.join(names, column, "left")
        label = F.when(F.col(f"no_{column}") == 0, F.col(f"{name}_label")).otherwise(label)
        breakdown = F.when(F.col(f"no_{column}") == 0, F.lit(name)).otherwise(breakdown)
    for dim, key, text in (("dim_services", "service_key", "service_desc"), ("dim_vendors", "vendor_key", "vendor_desc")):
        grouped = grouped.join(star.dim(dim, key, text, distinct=True), key, "left")
    grouped = grouped.withColumns({"label": label, "breakdown": breakdown})
    measures = ["total_trips"]
    for name, (_, rows) in ROLLUP_SUMS.items():
        measures += [name, rows] if rows else [name]
    types = dict(grouped.dtypes)
    total = {c: F.round(F.sum(c), 4) if types[c] == "double" else F.sum(c) for c in measures}
    return grouped.groupBy("date", "service_desc", "vendor_desc", "breakdown", "label").agg(
        *[c.alias(name) for name, c in total.items()]
    )


def update_daily_rollup(store: TableStore, star: Star, months: list[str] | None = None) -> DataFrame:
    """Bring the stored rollup up to date for the pickup ``months`` ('yyyy-MM') that a refresh touched, or for all."""
    if months is None or not store.exists("silver", ROLLUP):
        rollup = daily_rollup(star).withColumn(FACT_PARTITION, pickup_month("date"))
        return store.replace(rollup, "silver", ROLLUP, FACT_PARTITION)
    store.finish_insert("silver", ROLLUP)
    touched = star.fact_by_month.where(F.col(FACT_PARTITION).isin(months)).drop(FACT_PARTITION)
    rollup = daily_rollup(star, touched).withColumn(FACT_PARTITION, pickup_month("date"))
    return store.replace_partitions(rollup, "silver", ROLLUP)
