"""What happens on a second run: changed inputs, another micro-batch, a failed check, another time zone."""

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows_of_spark
from tripmart import jobs
from tripmart.functions.columns import surrogate_key, timestamp_key_text
from tripmart.plans.build import build_star, load_star, run_timestamp
from tripmart.plans.ingest import with_retries
from tripmart.sources.export import read_exported_table
from tripmart.sources.store import new_store
from tripmart.streaming.fact_stream import run_fact_upsert_stream

STAMPS = ("created_at", "loaded_at")


def _read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_streamed_upsert_does_not_depend_on_micro_batches(spark, sf0001, scratch):
    revised = pq.read_table(os.path.join(sf0001, "yellow_trips_revised.parquet"))
    facts = []
    for files in (1, 2):
        source = os.path.join(scratch, f"delivery-{files}")
        os.makedirs(source)
        for k in range(files):
            # Every other row, so that a trip and its copy or reversal part.
            pq.write_table(revised.take(list(range(k, len(revised), files))), os.path.join(source, f"{k}.parquet"))
        store = new_store(spark, "stream-test")
        zones = _read(spark, sf0001, "taxi_zones")
        build_star(store, _read(spark, sf0001, "yellow_trips"), _read(spark, sf0001, "green_trips"), zones, run_timestamp())
        fact = run_fact_upsert_stream(spark, source, store, zones, max_files_per_trigger=1)
        facts.append(rows_of_spark(fact.drop(*STAMPS)))
    assert_same_rows(facts[1], facts[0])


def test_reports_follow_a_changed_input(spark, sf0001, scratch):
    for name in ("yellow_trips", "green_trips", "taxi_zones"):
        pq.write_table(pq.read_table(os.path.join(sf0001, f"{name}.parquet")), os.path.join(scratch, f"{name}.parquet"))
    before = jobs.trip_totals(spark, scratch).first()
    yellow = os.path.join(scratch, "yellow_trips.parquet")
    pq.write_table(pq.read_table(yellow).slice(0, 1000), yellow)
    spark.catalog.refreshByPath(yellow)
    assert jobs.trip_totals(spark, scratch).first()[0] < before[0]


def test_failed_dimension_check_leaves_an_empty_fact(spark, sf0001):
    zones = _read(spark, sf0001, "taxi_zones")
    used = _read(spark, sf0001, "yellow_trips").groupBy("PULocationID").count().orderBy(F.desc("count")).first()[0]
    twice = zones.unionByName(zones.where(F.col("LocationID") == used))
    store = new_store(spark, "failed-check")
    built = build_star(store, _read(spark, sf0001, "yellow_trips"), None, twice, run_timestamp())
    assert not built.fact_rebuilt and built.checks.count() == 22
    assert load_star(store).fact.count() == 0


def test_trip_key_text_ignores_the_session_zone(spark):
    skipped = spark.createDataFrame([(dt.datetime(2023, 3, 12, 2, 30),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = skipped.select(timestamp_key_text("t"), surrogate_key(timestamp_key_text("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2023-03-12 02:30:00"


def test_a_failing_load_is_retried_five_times():
    calls = []

    def load():
        calls.append(1)
        if len(calls) < 6:
            raise OSError("not there yet")
        return "rows"

    assert with_retries(load, delay=0) == "rows" and len(calls) == 6


def _export_files(root):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


def test_a_later_build_exports_only_what_it_changes(spark, sf0001, scratch):
    store = new_store(spark, "later-month")
    yellow, zones = _read(spark, sf0001, "yellow_trips"), _read(spark, sf0001, "taxi_zones")
    build_star(store, yellow, None, zones, dt.datetime(2024, 5, 31, tzinfo=dt.timezone.utc), export_root=scratch)
    before = _export_files(os.path.join(scratch, "fat_trips"))
    pickup = F.col("tpep_pickup_datetime")
    batch = yellow.where((F.year(pickup) == 2023) & (F.month(pickup) == 3))
    june = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    star = build_star(store, batch, None, zones, june, incremental=True, export_root=scratch).star
    after = _export_files(os.path.join(scratch, "fat_trips"))
    month = os.path.join("year=2023", "month=3", "")
    assert {f: t for f, t in before.items() if month not in f} == {f: t for f, t in after.items() if month not in f}
    assert set(before) != set(after)
    for name, table in star.tables.items():
        back = read_exported_table(spark, scratch, name).select(*table.columns)
        assert_same_rows(rows_of_spark(back), rows_of_spark(table))
