"""Physical plans: broadcast dimension joins, pushed filters, no Python UDFs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import reports
from tripmart.plans.staging import stage_trips
from tripmart.plans.star import fact_trips


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staging_deals_trips_by_pickup_time(spark, sf0001):
    """One shuffle removes repeats and leaves each task with a time range of its own."""
    staged = stage_trips(jobs.read_table(spark, sf0001, jobs.YELLOW), jobs.read_table(spark, sf0001, jobs.GREEN), None)
    assert len(re.findall(r"^\(\d+\) Exchange", plan(staged), re.M)) == 1
    task = F.spark_partition_id().alias("task")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = staged.groupBy(task).agg(F.min("pickup_datetime").alias("a"), F.max("pickup_datetime").alias("b")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    ranges = sorted((r.a, r.b) for r in ranges)
    assert len(ranges) > 1
    assert all(earlier[1] < later[0] for earlier, later in zip(ranges, ranges[1:]))


REPORTS = [
    "trip_totals", "trips_by_month", "trips_by_weekday", "trips_by_vendor", "extra_by_service",
    "avg_duration_by_weekday", "avg_distance_by_quarter", "trips_by_payment", "avg_amount_by_ratecode",
    "amount_by_year", "top_pickup_zones", "top_dropoff_zones", "trips_by_service_month", "zone_pair_trip_counts",
    "monthly_revenue_by_service_vendor",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_join_no_fact_row_and_use_no_python(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    assert "SortMergeJoin" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_year_slice_reaches_the_parquet_scan(spark, sf001):
    s = jobs.star(spark, sf001)
    p = plan(reports.trips_by_month(s, reports.Slice(year_from=2023, year_to=2023)))
    assert "PushedFilters: [IsNotNull(pickup_datetime), GreaterThanOrEqual(pickup_datetime" in p


def test_year_slice_opens_only_its_month_folders(spark, sf001):
    s = jobs.star(spark, sf001)
    p = plan(reports.trip_totals(s, reports.Slice(year_from=2023, year_to=2023)))
    scan = [line for line in p.splitlines() if "Location: InMemoryFileIndex" in line][0]
    assert "pickup_month=2023-01" in scan and "... 11 entries]" in scan
    got = reports.trip_totals(s, reports.Slice(year_from=2023, year_to=2023)).first().total_trips
    want = s.fact.where("year(pickup_datetime) = 2023").count()
    assert got == want


def test_staging_filter_reaches_the_parquet_scan(spark, sf001):
    y = jobs.read_table(spark, sf001, jobs.YELLOW)
    g = jobs.read_table(spark, sf001, jobs.GREEN)
    p = plan(stage_trips(y, g, None))
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in p
    assert "GreaterThanOrEqual(lpep_pickup_datetime" in p


def test_fact_build_broadcasts_every_dimension(spark, sf001):
    store = jobs.star_store(spark, sf001)
    s = jobs.star(spark, sf001)
    staged = store.read("staging", "stg_taxi_trips")
    tree = plan(fact_trips(staged, s.dims, None, s.dim_rows)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in tree
    # The fact itself is never shuffled; only the two zone sides are reduced
    # to distinct (id, key) pairs.
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) == 2


def test_report_scans_read_only_needed_columns(spark, sf001):
    p = plan(jobs.trips_by_vendor(spark, sf001))
    scan = [line for line in p.splitlines() if "ReadSchema" in line and "vendor_key" in line][0]
    assert "total_amount" not in scan and "fat_key" not in scan
