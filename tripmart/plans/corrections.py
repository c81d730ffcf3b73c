"""Corrections of the stored fact: a new zone lookup, republished months, and charges that were reversed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.columns import surrogate_key
from tripmart.functions.labels import YELLOW_SERVICE_ID
from tripmart.operators.relational import broadcast_if_small
from tripmart.plans.build import store_silver
from tripmart.plans.staging import MONEY_COLUMNS, stage_zones
from tripmart.plans.star import FACT_COLUMNS, FACT_PARTITION, Star, fact_trips, pickup_month, zone_dimension
from tripmart.sources.store import TableStore

ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")
QUARANTINE = "quarantined_zones"


def lookup_in_force(zones: DataFrame, update: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The zone lookup after an update, and the update's rows that contradict one another.

    Both are staged lookups. An id that the update lists gets the update's
    row, any other keeps its own. Where the update lists an id with differing
    rows, these are put aside and the id keeps what it had, if anything.
    """
    update = update.dropDuplicates(list(ZONE_COLUMNS))
    listings = Window.partitionBy("location_id")
    update = update.withColumn("listings", F.count(F.lit(1)).over(listings))
    clear = update.where("listings = 1").drop("listings")
    rest = zones.dropDuplicates(["location_id"]).join(clear.select("location_id"), "location_id", "left_anti")
    return clear.unionByName(rest), update.where("listings > 1").drop("listings")


def apply_zone_update(
    store: TableStore, star: Star, staged: DataFrame, zones: DataFrame, update: DataFrame, run_ts
) -> DataFrame:
    """Bring the fact in line with an updated zone lookup and store it; return the fact.

    Facts keep everything but the zone keys that the update changes. Staged
    trips whose zones become known are added. Both zone dimensions are
    upserted, and contradictory lookup rows are stored as ``quarantined_zones``.
    The fact itself is not shuffled: the changed keys are few and broadcast, and
    a fact read month by month is stored by month again as it comes.
    """
    old = stage_zones(zones, run_ts)
    current, aside = lookup_in_force(old, stage_zones(update, run_ts))
    current = store.replace(current, "staging", "zones_in_force")
    store.replace(aside, "staging", QUARANTINE)

    dims = dict(star.dims)
    for side in ("pu", "do"):
        name = f"dim_{side}_zones"
        if not store.exists("silver", name):
            store.replace(star.dims[name], "silver", name)
        dims[name] = store_silver(store, zone_dimension(current, staged, side, run_ts), name, incremental=True)

    keys = old.select("location_id", F.col("zone_key").alias("old_key")).join(current, "location_id")
    keys = keys.where("old_key <> zone_key").select("old_key", F.col("zone_key").alias("new_key")).distinct()
    fact = star.fact
    for side in ("pu", "do"):
        column = f"{side}_zone_key"
        fact = fact.join(broadcast_if_small(keys.withColumnRenamed("old_key", column)), column, "left")
        fact = fact.withColumn(column, F.coalesce("new_key", column)).drop("new_key")

    known = current.join(old, "location_id", "left_anti")
    missing = staged
    for side in ("pu", "do"):
        new = known.select(F.col("location_id").alias(f"{side}_location_id"), F.lit(True).alias(f"{side}_new"))
        missing = missing.join(broadcast_if_small(new), f"{side}_location_id", "left")
    missing = missing.where("pu_new or do_new").drop("pu_new", "do_new")
    added = fact_trips(missing, dims, run_ts, star.dim_rows)
    fact = fact.select(*FACT_COLUMNS).unionByName(added)
    return store_silver(store, fact, "fat_trips", incremental=False, clustered=star.fact_by_month is not None)


def replace_months(store: TableStore, batch: DataFrame, month_from: str, month_to: str, service_id: int = YELLOW_SERVICE_ID) -> DataFrame:
    """Put a feed's republished months in the place of its stored ones; return the fact.

    ``batch`` holds the fact rows of the republished files, ``month_from`` and
    ``month_to`` ('yyyy-MM') the pickup months they cover. In each of these
    months that has rows in the batch, all stored rows of the feed go, also
    trips that the new files withdraw or give another key. Months without a
    row in the batch, other months and other feeds stay as they are.
    """
    store.finish_insert("silver", "fat_trips")
    batch = batch.select(*FACT_COLUMNS).withColumn(FACT_PARTITION, pickup_month())
    covered = F.col(FACT_PARTITION).between(month_from, month_to)
    batch = batch.where(covered & (F.col("service_key") == surrogate_key(F.lit(service_id))))
    store.replace(batch, "staging", "republished")
    batch = store.read("staging", "republished")
    months = [r[0] for r in batch.select(FACT_PARTITION).distinct().collect()]
    stored = store.read("silver", "fat_trips", with_partition=True).where(F.col(FACT_PARTITION).isin(months))
    others = stored.where(F.col("service_key") != surrogate_key(F.lit(service_id)))
    return store.replace_partitions(others.unionByName(batch), "silver", "fat_trips")


AMOUNTS = (*MONEY_COLUMNS, "fee", "congestion_surcharge")

# Most marks (one long each) of forms with charges and reversals that are broadcast.
MAX_MARKS = 5_000_000


def settle_reversals(fact: DataFrame) -> DataFrame:
    """Fact rows that remain once charges and their reversals cancel each other.

    Two rows cancel if every amount of one is the negative of the other's and
    they agree in all else but trip key, payment and load times. Each row
    cancels at most one other. Pairs with the same payment go first; the rest
    pair off in the order of their payment keys. Rows without any amount, and
    reversals whose charge is missing, stay.

    Both rows of a pair share one form: the amounts times the sign of the first
    that isn't zero. Hashes of the forms tell which ones hold charges as well as
    reversals. Only their rows are shuffled whole; all others stay where they are.
    """
    amounts = {c: F.col(c) + F.lit(0.0) for c in AMOUNTS}  # -0.0 becomes 0.0
    sign = F.coalesce(*[F.when(c != 0, F.signum(c)) for c in amounts.values()], F.lit(0.0))
    other = [c for c in FACT_COLUMNS if c not in (*AMOUNTS, "fat_key", "payment_key", "created_at", "loaded_at")]
    form = {f"form_{c}": v * F.col("side") + F.lit(0.0) for c, v in amounts.items()}
    rows = fact.withColumn("side", sign)
    rows = rows.withColumn("mark", F.when(F.col("side") != 0, F.xxhash64(*other, *form.values())))
    sides = [F.bool_or(F.col("side") == side).alias(name) for side, name in ((1, "charged"), (-1, "reversed"))]
    both = rows.where("mark is not null").groupBy("mark").agg(*sides).where("charged and reversed").select("mark")
    both = broadcast_if_small(both, MAX_MARKS)
    group = [*other, *form]
    open_rows = rows.join(both, "mark", "left_semi").withColumns(form).repartition(*group)

    def count(side: int, by: list[str], where: Column = F.lit(True)) -> Column:
        return F.count_if((F.col("side") == side) & where).over(Window.partitionBy(*by))

    same = [*group, "payment_key"]
    place = F.row_number().over(Window.partitionBy(*same, "side").orderBy("fat_key"))
    left = F.col("place") > F.col("paired")
    order = Window.partitionBy(*group, "side").orderBy("payment_key", "place").rowsBetween(Window.unboundedPreceding, 0)
    settled = (
        open_rows.withColumns({"place": place, "paired": F.least(count(1, same), count(-1, same))})
        .withColumn("place_left", F.count_if(left).over(order))
        .withColumn("pairs_left", F.least(count(1, group, left), count(-1, group, left)))
        .where(left & (F.col("place_left") > F.col("pairs_left")))
    )
    return settled.select(*fact.columns).unionByName(rows.join(both, "mark", "left_anti").select(*fact.columns))
