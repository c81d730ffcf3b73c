"""Incremental refresh: whole-key upserts, idempotent reruns and resuming after a stop."""

from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans.build import build_star, run_timestamp, store_silver
from tripmart.sources.store import new_store

AUDIT = ("created_at", "loaded_at")


def _rows(df):
    return sorted(tuple(r) for r in df.drop(*[c for c in AUDIT if c in df.columns]).collect())


def _fresh_fact(spark, data_dir, yellow, green):
    store = new_store(spark, "check")
    g = jobs.read_table(spark, data_dir, green) if green else None
    return build_star(
        store, jobs.read_table(spark, data_dir, yellow), g, jobs.read_table(spark, data_dir, jobs.ZONES), run_timestamp()
    ).star.fact


def test_incremental_refresh_equals_brute_force_merge(spark, sf0001):
    got = jobs.refresh_star_incremental(spark, sf0001)
    first = _fresh_fact(spark, sf0001, jobs.YELLOW, jobs.GREEN)
    batch = _fresh_fact(spark, sf0001, jobs.YELLOW_REVISED, jobs.GREEN)
    batch_keys = {r.fat_key for r in batch.select("fat_key").collect()}
    want = sorted(
        [r for r in _rows(first) if r[0] not in batch_keys] + _rows(batch)
    )
    assert _rows(got) == want


def test_resume_after_stop_equals_uninterrupted_run(spark, sf0001):
    uninterrupted = jobs.refresh_star_incremental(spark, sf0001)
    for stop_after in ("dim_ratecodes", "fat_trips"):
        resumed = jobs.resume_etl_after_stop(spark, sf0001, stop_after=stop_after)
        assert _rows(resumed) == _rows(uninterrupted)


def test_fact_upsert_is_idempotent(spark, sf0001):
    once = jobs.upsert_fact_trips(spark, sf0001)
    stored = new_store(spark, "again")
    no_time = F.lit(None).cast("timestamp")
    store_silver(stored, once.withColumn("created_at", no_time).withColumn("loaded_at", no_time), "fat_trips", False)
    batch = _fresh_fact(spark, sf0001, jobs.YELLOW_REVISED, None)
    twice = store_silver(stored, batch, "fat_trips", incremental=True)
    assert _rows(twice) == _rows(once)


def test_zone_dimension_upsert_takes_new_boroughs(spark, sf001):
    merged = jobs.upsert_zone_dimension(spark, sf001)
    update = jobs.read_table(spark, sf001, jobs.ZONES_UPDATE)
    ids = merged.groupBy("pu_location_id").count()
    # The id listed twice in the update gives two identical rows.
    repeated = update.groupBy("LocationID").count().where("count > 1").count()
    assert ids.where("count > 1").count() == repeated


def test_orphans_appear_only_after_a_lookup_change(spark, sf001):
    orphans = jobs.orphan_zone_facts(spark, sf001)
    assert orphans.count() > 0
    assert set(r.side for r in orphans.collect()) <= {"pickup", "dropoff"}


def test_orphan_zone_facts_equal_brute_force(spark, sf0001):
    got = {(r.side, r.zone_key): r.trips for r in jobs.orphan_zone_facts(spark, sf0001).collect()}
    _, built = jobs._two_runs(spark, sf0001, zones_second=jobs.ZONES_UPDATE)
    s = built.star
    fact = s.fact.select("pu_zone_key", "do_zone_key").collect()
    pu = {r.pu_zone_key for r in s.dims["dim_pu_zones"].collect()}
    do = {r.do_zone_key for r in s.dims["dim_do_zones"].collect()}
    want = {}
    for r in fact:
        if r.pu_zone_key not in pu:
            want[("pickup", r.pu_zone_key)] = want.get(("pickup", r.pu_zone_key), 0) + 1
        if r.do_zone_key not in do:
            want[("dropoff", r.do_zone_key)] = want.get(("dropoff", r.do_zone_key), 0) + 1
    assert got == want and got


def test_zone_dimension_upsert_equals_brute_force(spark, sf001):
    from tripmart.plans.staging import stage_zones
    from tripmart.plans.star import dim_pu_zones

    merged = sorted(tuple(r) for r in jobs.upsert_zone_dimension(spark, sf001).collect())
    store = jobs.star_store(spark, sf001)
    stored = [tuple(r) for r in store.read("silver", "dim_pu_zones").drop("loaded_at", "created_at").collect()]
    staged = store.read("staging", "stg_taxi_trips")
    batch = [
        tuple(r)
        for r in dim_pu_zones(stage_zones(jobs.read_table(spark, sf001, jobs.ZONES_UPDATE), None), staged, None)
        .drop("loaded_at", "created_at")
        .collect()
    ]
    batch_ids = {r[1] for r in batch}
    assert merged == sorted([r for r in stored if r[1] not in batch_ids] + batch)
