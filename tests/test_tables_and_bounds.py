"""Staged and dimension tables against cross-check SQL; approximate views against exact answers."""

import os

import pytest
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import reports
from tripmart.plans.star_sql import STAR_CTES

AUDIT = ("created_at", "loaded_at")

TABLES = {
    "stage_trips": "stg",
    "dim_vendors": "dim_vendors",
    "dim_services": "dim_services",
    "dim_payments": "dim_payments",
    "dim_ratecodes": "dim_ratecodes",
    "dim_pu_zones": "dim_pu_zones",
    "dim_do_zones": "dim_do_zones",
    "dim_calendar": "dim_calendar",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TABLES))
def test_star_tables_match_cross_check_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    got = getattr(jobs, name)(spark, data_dir)
    got = got.drop(*[c for c in AUDIT if c in got.columns])
    want = rows_of_duck(duck(data_dir), STAR_CTES + f"SELECT * FROM {TABLES[name]}")
    assert_same_rows(rows_of_spark(got), want)


def test_stage_zones_copies_the_lookup(spark, odd):
    got = jobs.stage_zones(spark, odd).drop("loaded_at")
    want = rows_of_duck(duck(odd), STAR_CTES + "SELECT * FROM zones")
    assert_same_rows(rows_of_spark(got), want)


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q - slack) * n and above >= (1 - q - slack) * n


def test_duration_quantiles_within_rank_error(spark, sf001):
    s = jobs.star(spark, sf001)
    got = {r.day_of_week: r for r in reports.approx_duration_quantiles_by_weekday(s).collect()}
    rows = s.fact.select(
        ((F.dayofweek(F.col("pickup_datetime").cast("date")) - 1)).alias("d"), "duration_trip"
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.d, []).append(r.duration_trip)
    assert set(got) == set(groups)
    for d, values in groups.items():
        assert _rank_ok(values, got[d].p50_duration, 0.5)
        assert _rank_ok(values, got[d].p90_duration, 0.9)


def test_amount_quantiles_within_rank_error(spark, sf001):
    s = jobs.star(spark, sf001)
    got = {r.ratecode_desc: r for r in reports.approx_amount_quantiles_by_ratecode(s).collect()}
    names = s.dims["dim_ratecodes"].select("ratecode_key", "ratecode_desc")
    rows = s.fact.where("total_amount IS NOT NULL").join(names, "ratecode_key", "left").collect()
    groups = {}
    for r in rows:
        groups.setdefault(r.ratecode_desc, []).append(r.total_amount)
    assert set(got) == set(groups)
    for label, values in groups.items():
        assert _rank_ok(values, got[label].p50_amount, 0.5)
        assert _rank_ok(values, got[label].p95_amount, 0.95)


def test_distinct_pairs_within_five_percent(spark, sf001):
    s = jobs.star(spark, sf001)
    got = {(r.year, r.month): r.distinct_pairs for r in reports.approx_distinct_zone_pairs_by_month(s).collect()}
    exact = {
        (r.y, r.m): r.n
        for r in s.fact.groupBy(F.year("pickup_datetime").alias("y"), F.month("pickup_datetime").alias("m"))
        .agg(F.count_distinct("pu_zone_key", "do_zone_key").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_heavy_pickup_zones_bounds(spark, sf001):
    s = jobs.star(spark, sf001)
    got = {r.pickup_zone: r.est_trips for r in reports.heavy_pickup_zones(s).collect()}
    names = s.dims["dim_pu_zones"].select("pu_zone_key", "zone").distinct()
    exact = {r.zone: r.n for r in s.fact.join(names, "pu_zone_key", "left").groupBy("zone").agg(F.count("*").alias("n")).collect()}
    total = sum(exact.values())
    for zone, n in exact.items():
        if n >= 0.02 * total:
            assert zone in got
        if n < 0.01 * total:
            assert zone not in got
    for zone, est in got.items():
        assert abs(est - exact[zone]) <= 0.005 * total


def test_report_counts_add_up(spark, sf001):
    s = jobs.star(spark, sf001)
    total = reports.trip_totals(s).first().total_trips
    assert total == s.fact.count()
    for df, col in [
        (reports.trips_by_month(s), "total_trips"),
        (reports.trips_by_weekday(s), "total_trips"),
        (reports.trips_by_vendor(s), "total_trips"),
        (reports.trips_by_payment(s), "total_trips"),
        (reports.trips_by_service_month(s), "total_trip"),
        (reports.weekend_trips_by_month(s), "total_trips"),
        (reports.trips_by_pickup_borough(s), "total_trips"),
    ]:
        assert df.agg(F.sum(col)).first()[0] == total
    assert abs(reports.payment_share(s).agg(F.sum("share_pct")).first()[0] - 100.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001):
    s = jobs.star(spark, sf001)
    base = sorted(map(tuple, reports.trips_by_service_month(s).collect()))
    spread = type(s)(fact=s.fact.repartition(37), dims=s.dims, dim_rows=s.dim_rows)
    assert sorted(map(tuple, reports.trips_by_service_month(spread).collect())) == base


def test_preview_rows_come_from_the_input(spark, sf001):
    rows = jobs.preview_table(spark, sf001)
    assert rows.count() == 10
    raw = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))
    assert rows.exceptAll(raw).count() == 0


def test_profile_counts_every_row(spark, sf001):
    got = {r.table_name: (r.schema_name, r.row_count, r.column_count) for r in jobs.profile_loaded_tables(spark, sf001).collect()}
    y = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet")).count()
    g = spark.read.parquet(os.path.join(sf001, "green_trips.parquet")).count()
    assert got == {
        "raw_yellow_taxi_trip_records": ("bronze", y, 19),
        "raw_green_taxi_trip_records": ("bronze", g, 20),
        "raw_taxi_zones": ("bronze", 265, 4),
    }


def test_feed_schema_drift(spark, sf001):
    got = {r.column_key: r for r in jobs.feed_schema_drift(spark, sf001).collect()}
    assert len(got) == 19
    assert (got["passenger_count"].type_first, got["passenger_count"].type_second) == ("bigint", "double")
    assert (got["airport_fee"].name_first, got["airport_fee"].name_second) == ("Airport_fee", "airport_fee")
    assert not got["airport_fee"].same and got["vendorid"].same
