"""Spark jobs against the DuckDB cross-check SQL, on the sf0.01 and odd tables."""

import pytest
from helpers import assert_same_rows, duck, rows_of_duck, rows_of_spark

from tripmart import jobs
from tripmart.plans import raw_sql, reports_sql, star_sql

CASES = {
    "trip_totals": reports_sql.TRIP_TOTALS,
    "precompute_report_slices": reports_sql.SLICE_TOTALS,
    "trips_by_month": reports_sql.TRIPS_BY_MONTH,
    "trips_by_weekday": reports_sql.TRIPS_BY_WEEKDAY,
    "trips_by_vendor": reports_sql.TRIPS_BY_VENDOR,
    "extra_by_service": reports_sql.EXTRA_BY_SERVICE,
    "avg_duration_by_weekday": reports_sql.AVG_DURATION_BY_WEEKDAY,
    "avg_distance_by_quarter": reports_sql.AVG_DISTANCE_BY_QUARTER,
    "trips_by_payment": reports_sql.TRIPS_BY_PAYMENT,
    "avg_amount_by_ratecode": reports_sql.AVG_AMOUNT_BY_RATECODE,
    "amount_by_year": reports_sql.AMOUNT_BY_YEAR,
    "top_pickup_zones": reports_sql.TOP_PICKUP_ZONES,
    "top_dropoff_zones": reports_sql.TOP_DROPOFF_ZONES,
    "trips_by_service_month": reports_sql.TRIPS_BY_SERVICE_MONTH,
    "report_year_range": reports_sql.REPORT_YEAR_RANGE,
    "report_service_options": reports_sql.REPORT_SERVICE_OPTIONS,
    "report_vendor_options": reports_sql.REPORT_VENDOR_OPTIONS,
    "payment_share": reports_sql.PAYMENT_SHARE,
    "revenue_share_by_year": reports_sql.REVENUE_SHARE_BY_YEAR,
    "monthly_revenue_by_service_vendor": reports_sql.MONTHLY_REVENUE_BY_SERVICE_VENDOR,
    "zone_pair_trip_counts": reports_sql.ZONE_PAIR_TRIP_COUNTS,
    "trips_by_pickup_borough": reports_sql.TRIPS_BY_PICKUP_BOROUGH,
    "weekend_trips_by_month": reports_sql.WEEKEND_TRIPS_BY_MONTH,
    "avg_tip_by_payment": reports_sql.AVG_TIP_BY_PAYMENT,
    "trips_by_pickup_hour": reports_sql.TRIPS_BY_PICKUP_HOUR,
    "airport_pickup_share_by_month": reports_sql.AIRPORT_PICKUP_SHARE_BY_MONTH,
    "fare_per_km_by_ratecode": reports_sql.FARE_PER_KM_BY_RATECODE,
    "reversal_key_groups": star_sql.REVERSAL_KEY_GROUPS,
    "check_silver_star": star_sql.CHECK_SILVER_STAR,
    "fact_excluded_trips": star_sql.FACT_EXCLUDED_TRIPS,
    "trip_anomaly_counts": star_sql.TRIP_ANOMALY_COUNTS,
    "check_bronze_tables": raw_sql.CHECK_BRONZE_TABLES,
    "check_zone_lookup_update": raw_sql.CHECK_ZONE_LOOKUP_UPDATE,
    "repeated_raw_rows": raw_sql.REPEATED_RAW_ROWS,
    "stray_pickup_years": raw_sql.STRAY_PICKUP_YEARS,
}

ORDERED = {"trips_by_month", "trips_by_weekday", "avg_duration_by_weekday", "avg_distance_by_quarter",
           "amount_by_year", "top_pickup_zones", "top_dropoff_zones", "report_year_range", "revenue_share_by_year",
           "weekend_trips_by_month", "monthly_revenue_by_service_vendor", "trips_by_pickup_hour",
           "airport_pickup_share_by_month"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_cross_check_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(jobs, name)(spark, data_dir))
    want = rows_of_duck(duck(data_dir), CASES[name])
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_fact_matches_cross_check_sql(spark, sf001):
    fact = jobs.fact_trips(spark, sf001).drop("created_at", "loaded_at")
    assert_same_rows(rows_of_spark(fact), rows_of_duck(duck(sf001), star_sql.FACT_TRIPS_WITHOUT_AUDIT))


def test_fact_on_odd_tables_matches_cross_check_sql(spark, odd):
    fact = jobs.fact_trips(spark, odd).drop("created_at", "loaded_at")
    assert_same_rows(rows_of_spark(fact), rows_of_duck(duck(odd), star_sql.FACT_TRIPS_WITHOUT_AUDIT))
