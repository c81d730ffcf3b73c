"""Reports on deliveries, on trips and zones made up for these tests."""

import datetime as dt

from tripmart.plans import deliveries
from tripmart.plans.staging import stage_zones

SCHEMA = (
    "file_month date, VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count long, trip_distance double, RatecodeID long, PULocationID int, DOLocationID int, payment_type long, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)
ZONES = "LocationID long, Borough string, Zone string, service_zone string"


def _trip(pickup, file_month=(2024, 1), total=10.0, pu=1, vendor=1):
    start = dt.datetime(*pickup, 8)
    end = start + dt.timedelta(minutes=9)
    return (dt.date(*file_month, 1), vendor, start, end, 1, 2.0, 1, pu, 2, 1, 8.0, 0.0, 0.5, 0.0, 0.0, 1.0, total, 0.0, 0.0)


def _files(spark):
    rows = [
        _trip((2024, 1, 5)),
        _trip((2024, 1, 5), (2024, 2)),  # sent again
        _trip((2024, 1, 6), (2024, 2)),  # late
        _trip((2024, 2, 1), (2024, 2)),
        _trip((2024, 2, 1), (2024, 3), total=12.0),  # corrected
        _trip((2019, 2, 1), (2024, 3)),  # before the first year kept
    ]
    return {"yellow": spark.createDataFrame(rows, SCHEMA)}


def _zones(spark, *rows):
    return spark.createDataFrame([(i, b, z, "Boro Zone") for i, b, z in rows], ZONES)


def test_late_trips_count_by_their_first_file(spark):
    got = sorted(tuple(r) for r in deliveries.late_delivery_counts(_files(spark)).collect())
    assert got == [("yellow", 2024, 1, 2, 1), ("yellow", 2024, 2, 2, 1)]


def test_footprint_of_each_refresh(spark):
    zones = _zones(spark, (1, "North", "a"), (2, "South", "b"))
    got = sorted(tuple(r) for r in deliveries.refresh_month_footprint(_files(spark), zones).collect())
    assert got == [
        (dt.date(2024, 1, 1), 2024, 1, 0, 0, 1),
        (dt.date(2024, 2, 1), 2024, 1, 1, 1, 2),
        (dt.date(2024, 2, 1), 2024, 2, 0, 0, 1),
        (dt.date(2024, 3, 1), 2024, 2, 1, 1, 1),
    ]


def test_corrected_withdrawn_and_added_trips(spark):
    kept, fixed, gone = _trip((2024, 1, 1)), _trip((2024, 1, 2)), _trip((2024, 1, 3), total=7.0)
    old = spark.createDataFrame([kept, kept, fixed, gone, _trip((2023, 12, 1))], SCHEMA)
    new = spark.createDataFrame([kept, _trip((2024, 1, 2), total=15.5), _trip((2024, 1, 4), total=None)], SCHEMA)
    got = [tuple(r) for r in deliveries.reconcile_delivery(old, new).collect()]
    assert got == [(2024, 1, 1, 1, 1, 1, -1.5)]


def test_facts_orphaned_by_a_zone_update(spark):
    zones = _zones(spark, (1, "North", "a"), (2, "South", "b"), (3, None, "c"), (5, "East", "e"))
    update = _zones(spark, (1, "north", "a"), (2, "South", "renamed"), (3, None, "c"), (4, "West", "d"))
    key = {r.location_id: r.zone_key for r in stage_zones(zones, None).collect()}
    fact = spark.createDataFrame(
        [(key[1], key[1], 5.0), (key[1], key[3], None), (key[2], key[3], 4.0), (key[5], key[5], 1.0)],
        "pu_zone_key string, do_zone_key string, total_amount double",
    )
    got = sorted(tuple(r) for r in deliveries.zone_update_impact(fact, zones, update).collect())
    assert got == [(1, 2, 5.0), (2, 0, 0.0)]
