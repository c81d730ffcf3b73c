"""Corrections of the stored fact against plain versions."""

import collections
import os

import pytest
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import corrections
from tripmart.plans.build import run_timestamp, store_silver
from tripmart.plans.staging import stage_zones
from tripmart.plans.star import FACT_COLUMNS, Star
from tripmart.plans.star_sql import FACT_TRIPS_WITHOUT_AUDIT
from tripmart.sources import store as store_module

AUDIT = ("created_at", "loaded_at")
IN_FORCE = """
CREATE TABLE in_force AS
WITH clear AS (
    SELECT * FROM (SELECT DISTINCT * FROM taxi_zones_update)
    WHERE LocationID IN (SELECT LocationID FROM (SELECT DISTINCT * FROM taxi_zones_update) GROUP BY 1 HAVING count(*) = 1)
)
SELECT * FROM clear UNION ALL SELECT * FROM taxi_zones WHERE LocationID NOT IN (SELECT LocationID FROM clear)
"""


def test_fact_after_a_zone_update_equals_a_rebuild(spark, sf001):
    con = duck(sf001)
    con.execute(IN_FORCE)
    con.execute("DROP VIEW taxi_zones")
    con.execute("CREATE VIEW taxi_zones AS SELECT * FROM in_force")
    want = rows_of_duck(con, FACT_TRIPS_WITHOUT_AUDIT)
    assert_same_rows(rows_of_spark(jobs.apply_zone_lookup_update(spark, sf001)), want)


@pytest.mark.parametrize("job", ["apply_zone_lookup_update", "replace_republished_months"])
def test_corrections_store_the_fact_without_shuffling_it(spark, sf0001, monkeypatch, job):
    jobs.star(spark, sf0001)
    write, shuffled = store_module._write, []

    def watched(df, folder, partition_by, clustered=False):
        if "/silver/fat_trips/" in folder:
            shuffled.append(not clustered)
        write(df, folder, partition_by, clustered)

    monkeypatch.setattr(store_module, "_write", watched)
    getattr(jobs, job)(spark, sf0001)
    assert shuffled == [False]


def test_zone_update_applied_twice_changes_nothing(spark, sf0001):
    star = jobs.star(spark, sf0001)
    staged = jobs.star_store(spark, sf0001).read("staging", "stg_taxi_trips")
    zones, update = (jobs.read_table(spark, sf0001, name) for name in (jobs.ZONES, jobs.ZONES_UPDATE))
    store = jobs.new_store(spark, "zones-twice")
    once = corrections.apply_zone_update(store, star, staged, zones, update, run_timestamp())
    rows = rows_of_spark(once.drop(*AUDIT))
    dims = {**star.dims, **{name: store.read("silver", name) for name in ("dim_pu_zones", "dim_do_zones")}}
    in_force = store.read("staging", "zones_in_force").select(
        F.col("location_id").alias("LocationID"), F.col("borough").alias("Borough"), F.col("zone").alias("Zone"), "service_zone"
    )
    after = Star(fact=once, dims=dims)
    twice = corrections.apply_zone_update(store, after, staged, in_force, update, run_timestamp())
    assert_same_rows(rows_of_spark(twice.drop(*AUDIT)), rows)
    for side in ("pu", "do"):
        known = store.read("silver", f"dim_{side}_zones")
        assert twice.join(known, f"{side}_zone_key", "left_anti").count() == 0


def test_contradictory_lookup_rows_are_put_aside(spark):
    # Made-up lookups: id 1 is contradicted, id 2 moves, id 4 is contradicted and new, id 5 is new and listed twice.
    schema = "LocationID long, Borough string, Zone string, service_zone string"
    old = spark.createDataFrame([(1, "North", "a", None), (2, "South", "b", None), (3, None, "c", None)], schema)
    new = [(1, "North", "a", None), (1, "north", "a", None), (2, "East", "b", None), (4, "x", "d", None), (4, "y", "d", None)]
    new = spark.createDataFrame(new + [(5, "West", None, None)] * 2, schema)
    current, aside = corrections.lookup_in_force(stage_zones(old, None), stage_zones(new, None))
    got = {(r.location_id, r.borough) for r in current.collect()}
    assert got == {(1, "North"), (2, "East"), (3, None), (5, "West")} and current.count() == 4
    assert sorted((r.location_id, r.borough) for r in aside.collect()) == [(1, "North"), (1, "north"), (4, "x"), (4, "y")]


def test_republished_months_hold_only_the_new_rows(spark, sf001):
    con = duck(sf001)
    stored = rows_of_duck(con, FACT_TRIPS_WITHOUT_AUDIT)
    con.execute("DROP VIEW yellow_trips; DROP VIEW green_trips")
    con.execute("CREATE VIEW yellow_trips AS SELECT * FROM yellow_trips_revised")
    green = os.path.join(sf001, "green_trips.parquet")
    con.execute(f"CREATE VIEW green_trips AS SELECT * FROM read_parquet('{green}') WHERE false")
    batch = rows_of_duck(con, FACT_TRIPS_WITHOUT_AUDIT)
    service, pickup = FACT_COLUMNS.index("service_key"), FACT_COLUMNS.index("pickup_datetime")
    yellow = batch[0][service]

    def month(row):
        return row[pickup].strftime("%Y-%m")

    for first, last in (("2024-01", "2024-03"), ("2024-03", "2024-09")):
        new = [r for r in batch if first <= month(r) <= last]
        months = {month(r) for r in new}
        want = [r for r in stored if r[service] != yellow or month(r) not in months] + new
        assert_same_rows(rows_of_spark(jobs.replace_republished_months(spark, sf001, first, last)), want)


def settled(rows):
    """Pair off charges and reversals one by one."""
    amounts = [FACT_COLUMNS.index(c) for c in corrections.AMOUNTS]
    payment, key = FACT_COLUMNS.index("payment_key"), FACT_COLUMNS.index("fat_key")
    rest = [k for k in range(len(FACT_COLUMNS) - 2) if k not in (*amounts, payment, key)]
    groups = collections.defaultdict(list)
    for n, row in enumerate(rows):
        groups[tuple(row[k] for k in rest), tuple(row[k] for k in amounts)].append(n)
    gone = set()
    for (other, values), members in groups.items():
        if not any(values):
            continue
        against = groups.get((other, tuple(None if v is None else -v for v in values)), [])
        left, right = (sorted((n for n in side if n not in gone), key=lambda n: rows[n][payment]) for side in (members, against))
        for a in list(left):
            b = next((b for b in right if rows[b][payment] == rows[a][payment]), None)
            if b is not None:
                gone |= {a, b}
                left.remove(a)
                right.remove(b)
        gone |= {n for pair in zip(left, right) for n in pair}
    return [row for n, row in enumerate(rows) if n not in gone]


def test_reversals_cancel_their_charges(spark, sf001, odd):
    for folder in (sf001, odd):
        fact = rows_of_spark(jobs.fact_trips(spark, folder).drop(*AUDIT))
        want = settled(fact)
        assert len(want) < len(fact)
        assert_same_rows(rows_of_spark(jobs.settle_reversed_trips(spark, folder)), want)


def test_same_payment_cancels_first(spark, sf0001):
    # One trip, made up: charges paid by b, c and d, reversals by a, c and e, a partial refund, and rows without amounts.
    row = jobs.fact_trips(spark, sf0001).where("total_amount > 1").first().asDict()
    zero = {c: 0.0 for c in corrections.AMOUNTS} | {"tip_amount": None}

    def trip(payment, total, **more):
        return {**row, **zero, "fat_key": f"{payment}{total}", "payment_key": payment, "total_amount": total, **more}

    rows = [trip(p, 5.0) for p in "bcd"] + [trip(p, -5.0) for p in "ace"] + [trip("f", -2.0), trip("g", 0.0), trip("h", -0.0)]
    rows.append(trip("b", -5.0, passenger_count=99))
    schema = jobs.fact_trips(spark, sf0001).schema
    fact = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    left = corrections.settle_reversals(fact).collect()
    assert sorted((r.payment_key, r.passenger_count == 99) for r in left) == [("b", True), ("f", False), ("g", False), ("h", False)]
    four = fact.where("passenger_count <> 99 and payment_key in ('a', 'b', 'c', 'd')")
    assert [r.payment_key for r in corrections.settle_reversals(four).collect()] == ["d"]


def test_rows_without_a_reversal_are_not_shuffled(spark, sf0001):
    fact = jobs.fact_trips(spark, sf0001).where("fare_amount > 0").repartition(5, "fat_key")

    def tasks(df):
        return {tuple(r.keys) for r in df.groupBy(F.spark_partition_id()).agg(F.sort_array(F.collect_list("fat_key")).alias("keys")).collect()}

    assert len(tasks(fact)) == 5
    assert tasks(corrections.settle_reversals(fact)) == tasks(fact)


def test_corrected_fact_can_be_stored_again(spark, sf0001):
    store = jobs.new_store(spark, "settled")
    settled_fact = corrections.settle_reversals(jobs.fact_trips(spark, sf0001))
    assert store_silver(store, settled_fact, "fat_trips", incremental=False).count() == settled_fact.count()
