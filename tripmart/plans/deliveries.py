"""What a new delivery of trips or zones does to the stored star, before or after it is applied.

Late and repeated trips, the months that each monthly refresh rewrites, the
corrections of a republished delivery, and the facts whose zone key a lookup
update would orphan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.relational import broadcast_if_small, union_feeds
from tripmart.plans.staging import GREEN, YELLOW, conform_feed, filter_min_year, stage_zones, trip_key

FEEDS = {"yellow": YELLOW, "green": GREEN}
FILE_MONTH = "file_month"


def _year_month(ts: str = "pickup_datetime") -> list[Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month")]


def delivered_trips(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Trips of a history of monthly files in the common shape, each with its ``file_month``; repeats kept."""
    return union_feeds(
        *[filter_min_year(conform_feed(raw, FEEDS[feed], keep=(FILE_MONTH,))) for feed, raw in deliveries.items()]
    )


def late_delivery_counts(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Trips per feed and pickup month, and those that first came in a later month's file.

    Exact repeats are one trip, which arrives with the earliest file that
    holds it. Repeats inside a task merge before the shuffle.
    """
    trips = delivered_trips(deliveries)
    first = trips.groupBy(*[c for c in trips.columns if c != FILE_MONTH]).agg(F.min(FILE_MONTH).alias("arrived"))
    late = F.trunc("arrived", "month") > F.trunc("pickup_datetime", "month")
    feed = F.when(F.col("service_id") == YELLOW.service_id, YELLOW.name).otherwise(GREEN.name)
    return first.groupBy(feed.alias("feed"), *_year_month()).agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late_trips")
    )


def refresh_month_footprint(deliveries: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per monthly refresh and pickup month: rows stored before, rows replaced, rows written.

    A refresh upserts one month's files by trip key, so a key's rows stay
    until the next file that holds it. Counting the rows per key and file once
    therefore tells what every refresh of the history does, without running
    any of them.
    """
    ids = stage_zones(zones, None).select("location_id", "zone_key").distinct()
    known = broadcast_if_small(ids.groupBy("location_id").agg(F.count(F.lit(1)).alias("keys")))
    trips = delivered_trips(deliveries).where("vendor_id is not null and payment_id is not null and ratecode_id is not null")
    for side in ("pu", "do"):
        keys = known.select(F.col("location_id").alias(f"{side}_location_id"), F.col("keys").alias(f"{side}_keys"))
        trips = trips.join(keys, f"{side}_location_id")
    per_key = (
        trips.distinct()
        .groupBy(trip_key().alias("fat_key"), FILE_MONTH, *_year_month())
        .agg(F.sum(F.col("pu_keys") * F.col("do_keys")).alias("rows"))
    )
    before = F.lag("rows", 1, 0).over(Window.partitionBy("fat_key").orderBy(FILE_MONTH))
    months = (
        per_key.withColumn("before", before)
        .groupBy(FILE_MONTH, "year", "month")
        .agg(F.sum("before").alias("replaced_rows"), F.sum("rows").alias("written_rows"))
    )
    earlier = Window.partitionBy("year", "month").orderBy(FILE_MONTH).rowsBetween(Window.unboundedPreceding, -1)
    stored = F.coalesce(F.sum(F.col("written_rows") - F.col("replaced_rows")).over(earlier), F.lit(0).cast("long"))
    return months.select(FILE_MONTH, "year", "month", stored.alias("stored_rows"), "replaced_rows", "written_rows")


def reconcile_delivery(old: DataFrame, new: DataFrame, feed: str = "yellow") -> DataFrame:
    """Per pickup month of a republished delivery: keys unchanged, corrected, withdrawn and added, and the revenue change.

    Both deliveries pass one aggregation that removes repeats and tells on
    which side a row occurs; rows then meet again only by trip key.
    """
    sides = [
        filter_min_year(conform_feed(raw, FEEDS[feed])).withColumn("new", F.lit(is_new))
        for raw, is_new in ((old, False), (new, True))
    ]
    both = union_feeds(*sides)
    rows = both.groupBy(*[c for c in both.columns if c != "new"]).agg(
        F.bool_or(~F.col("new")).alias("in_old"), F.bool_or("new").alias("in_new")
    )
    amount = F.coalesce("total_amount", F.lit(0.0))
    change = F.when(F.col("in_new") & ~F.col("in_old"), amount).when(~F.col("in_new"), -amount).otherwise(0.0)
    keys = rows.groupBy(trip_key().alias("fat_key"), *_year_month()).agg(
        F.bool_or("in_old").alias("old"),
        F.bool_or("in_new").alias("new"),
        F.bool_and(F.col("in_old") & F.col("in_new")).alias("same"),
        F.sum(change).alias("change"),
    )
    return (
        keys.groupBy("year", "month")
        .agg(
            F.count_if("same").alias("unchanged_keys"),
            F.count_if(F.col("old") & F.col("new") & ~F.col("same")).alias("corrected_keys"),
            F.count_if(~F.col("new")).alias("withdrawn_keys"),
            F.count_if(~F.col("old")).alias("added_keys"),
            F.round(F.sum("change"), 2).alias("amount_change"),
            F.bool_or("new").alias("delivered"),
        )
        .where("delivered")
        .drop("delivered")
    )


def zone_update_impact(fact: DataFrame, zones: DataFrame, update: DataFrame) -> DataFrame:
    """Per zone id that a lookup update changes: the facts and revenue whose zone key it would orphan.

    The fact is reduced to one row per pair of zone keys before it meets the
    zones. A trip inside one changed zone counts once.
    """
    columns = ["location_id", "borough", "zone", "service_zone"]
    stored, coming = (stage_zones(z, None).select("zone_key", *columns) for z in (zones, update))
    altered = stored.select(columns).subtract(coming.select(columns))
    changed = altered.select("location_id").distinct().join(coming.select("location_id").distinct(), "location_id", "left_semi")
    orphaned = stored.join(changed, "location_id", "left_semi").join(coming, "zone_key", "left_anti")
    orphaned = broadcast_if_small(orphaned.select("zone_key", "location_id").distinct())
    pairs = fact.groupBy("pu_zone_key", "do_zone_key").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(F.coalesce("total_amount", F.lit(0.0))).alias("amount")
    )
    for side in ("pu", "do"):
        keys = orphaned.select(F.col("zone_key").alias(f"{side}_zone_key"), F.col("location_id").alias(f"{side}_id"))
        pairs = pairs.join(keys, f"{side}_zone_key", "left")
    touched = F.explode(F.array_distinct(F.array_compact(F.array("pu_id", "do_id"))))
    losses = pairs.select(touched.alias("location_id"), "trips", "amount").groupBy("location_id")
    losses = losses.agg(F.sum("trips").alias("trips"), F.sum("amount").alias("amount"))
    return changed.join(losses, "location_id", "left").select(
        "location_id",
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
        F.round(F.coalesce("amount", F.lit(0.0)), 2).alias("total_amount"),
    )
