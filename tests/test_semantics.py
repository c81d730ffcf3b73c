"""Hand-built cases for the rules that are easy to get wrong.

Every input here is a small made-up trip built by the test; expectations are
literal values worked out from the rules, not output of the code.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart.functions.columns import round_measure, surrogate_key
from tripmart.operators.relational import upsert_by_key
from tripmart.plans import reports
from tripmart.plans.build import build_star, load_star
from tripmart.plans.quality import BRONZE_SPECS, bronze_checks, check_accepted_values, check_unique
from tripmart.plans.staging import stage_trips, stage_zones
from tripmart.sources.store import new_store

YELLOW_SCHEMA = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, "
    "trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID int, DOLocationID int, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)
GREEN_SCHEMA = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID bigint, PULocationID int, DOLocationID int, passenger_count bigint, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double"
)
ZONE_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"
RUN = dt.datetime(2024, 5, 1, 12, 0, 0)

BASE = dict(
    VendorID=1,
    pickup=dt.datetime(2023, 1, 2, 10, 0, 0),
    dropoff=dt.datetime(2023, 1, 2, 10, 10, 0),
    passenger_count=2,
    trip_distance=1.0,
    RatecodeID=1,
    store_and_fwd_flag="N",
    PULocationID=1,
    DOLocationID=2,
    payment_type=1,
    fare_amount=10.0,
    extra=1.0,
    mta_tax=0.5,
    tip_amount=2.0,
    tolls_amount=0.0,
    improvement_surcharge=1.0,
    total_amount=15.0,
    congestion_surcharge=0.5,
    fee=0.0,
)


def trip(**changes):
    t = dict(BASE)
    t.update(changes)
    return t


def yellow(spark, trips):
    rows = [
        (
            t["VendorID"], t["pickup"], t["dropoff"], t["passenger_count"], t["trip_distance"], t["RatecodeID"],
            t["store_and_fwd_flag"], t["PULocationID"], t["DOLocationID"], t["payment_type"], t["fare_amount"],
            t["extra"], t["mta_tax"], t["tip_amount"], t["tolls_amount"], t["improvement_surcharge"],
            t["total_amount"], t["congestion_surcharge"], t["fee"],
        )
        for t in trips
    ]
    return spark.createDataFrame(rows, YELLOW_SCHEMA)


def green(spark, trips):
    rows = [
        (
            t["VendorID"], t["pickup"], t["dropoff"], t["store_and_fwd_flag"], t["RatecodeID"], t["PULocationID"],
            t["DOLocationID"], t["passenger_count"], t["trip_distance"], t["fare_amount"], t["extra"], t["mta_tax"],
            t["tip_amount"], t["tolls_amount"], t["fee"], t["improvement_surcharge"], t["total_amount"],
            t["payment_type"], 1, t["congestion_surcharge"],
        )
        for t in trips
    ]
    return spark.createDataFrame(rows, GREEN_SCHEMA)


def zones(spark, rows=None):
    rows = rows or [(1, "EWR", "Airport", "EWR"), (2, "Queens", "Astoria", "Boro Zone")]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def staged(spark, trips, green_trips=()):
    g = green(spark, list(green_trips)) if green_trips else None
    return stage_trips(yellow(spark, trips), g, RUN)


def star_of(spark, trips, zone_rows=None):
    store = new_store(spark, "test")
    build_star(store, yellow(spark, trips), None, zones(spark, zone_rows), RUN)
    return load_star(store)


def test_base_trip_staging(spark):
    row = staged(spark, [BASE]).first()
    assert row.duration_trip == 10
    assert row.trip_distance_km == 1.61
    assert row.fat_key == "44542ef9eea61b7d554c91dee587458b"
    assert row.service_id == 1


def test_zone_key(spark):
    row = stage_zones(zones(spark), RUN).where("location_id = 1").first()
    assert row.zone_key == "17b54cfb19d702c2090342caa4cd1efa"


def test_key_of_null_middle_value(spark):
    df = spark.createDataFrame([(1, None, 2)], "a bigint, b bigint, c bigint")
    assert df.select(surrogate_key("a", "b", "c")).first()[0] == "79939e56848a440d9ae7a038ca9a17e3"


def test_double_rate_code_gives_same_key(spark):
    raw = yellow(spark, [BASE]).withColumn("RatecodeID", F.col("RatecodeID").cast("double"))
    assert stage_trips(raw, None, RUN).first().fat_key == "44542ef9eea61b7d554c91dee587458b"


def test_distance_in_km(spark):
    rows = staged(spark, [trip(trip_distance=d, tip_amount=float(i)) for i, d in enumerate([10.0, -10.0, 0.0, None])])
    km = {r.tip_amount: r.trip_distance_km for r in rows.collect()}
    assert km == {0.0: 16.09, 1.0: -1.61, 2.0: None, 3.0: None}


def test_duration_counts_minute_boundaries(spark):
    d = dt.datetime
    cases = [
        (d(2023, 1, 2, 10, 0, 59), d(2023, 1, 2, 10, 1, 0), 1),
        (d(2023, 1, 2, 10, 0, 0), d(2023, 1, 2, 10, 0, 59), 0),
        (d(2023, 1, 2, 10, 1, 0), d(2023, 1, 2, 10, 0, 59), -1),
    ]
    rows = staged(spark, [trip(pickup=p, dropoff=q, tip_amount=float(i)) for i, (p, q, _) in enumerate(cases)])
    got = {r.tip_amount: r.duration_trip for r in rows.collect()}
    assert got == {float(i): want for i, (_, _, want) in enumerate(cases)}


def test_duration_ignores_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = staged(
            spark, [trip(pickup=dt.datetime(2023, 3, 12, 2, 30), dropoff=dt.datetime(2023, 3, 12, 3, 10))]
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.duration_trip == 40


def test_weekend_is_saturday_only(spark):
    s = star_of(
        spark,
        [trip(pickup=dt.datetime(2023, 1, 7, 9), dropoff=dt.datetime(2023, 1, 7, 10)),
         trip(pickup=dt.datetime(2023, 1, 8, 9), dropoff=dt.datetime(2023, 1, 8, 10))],
    )
    cal = {r.day: (r.day_of_week, r.day_of_week_name, r.is_weekend, r.is_weekday) for r in s.dims["dim_calendar"].collect()}
    assert cal[7] == (6, "Saturday", True, False)
    assert cal[8] == (0, "Sunday", False, True)


def test_passenger_defaults(spark):
    rows = staged(spark, [trip(passenger_count=None, tip_amount=1.0), trip(passenger_count=0, tip_amount=2.0)])
    got = {r.tip_amount: (r.passenger_count, r.fee, r.congestion_surcharge) for r in rows.collect()}
    assert got[1.0][0] == 1 and got[2.0][0] == 0


def test_fee_and_congestion_default_to_zero(spark):
    row = staged(spark, [trip(fee=None, congestion_surcharge=None)]).first()
    assert (row.fee, row.congestion_surcharge) == (0.0, 0.0)


def test_year_floor(spark):
    d = dt.datetime
    cases = [d(2019, 12, 31, 23, 59, 59), None, d(2020, 1, 1, 0, 0, 0), d(2088, 1, 1)]
    rows = staged(spark, [trip(pickup=p, tip_amount=float(i)) for i, p in enumerate(cases)])
    assert sorted(r.tip_amount for r in rows.collect()) == [2.0, 3.0]


def test_exact_repeats_staged_once(spark):
    assert staged(spark, [BASE, BASE]).count() == 1


def test_same_trip_in_both_feeds_gives_two_keys(spark):
    rows = staged(spark, [BASE], [BASE]).collect()
    assert len(rows) == 2 and rows[0].fat_key != rows[1].fat_key


def test_reversal_shares_the_key(spark):
    reversal = trip(
        fare_amount=-10.0, extra=-1.0, mta_tax=-0.5, tip_amount=-2.0, improvement_surcharge=-1.0,
        total_amount=-15.0, congestion_surcharge=-0.5,
    )
    fact = star_of(spark, [BASE, reversal]).fact.collect()
    assert len(fact) == 2 and fact[0].fat_key == fact[1].fat_key


def test_unresolved_trips_are_staged_but_not_in_fact(spark):
    bad = [
        trip(VendorID=None, tip_amount=1.0, pickup=dt.datetime(2023, 2, 1, 9)),
        trip(payment_type=None, tip_amount=2.0),
        trip(RatecodeID=None, tip_amount=3.0),
        trip(PULocationID=999, tip_amount=4.0),
    ]
    s = star_of(spark, [BASE, *bad])
    assert s.fact.count() == 1
    assert dt.date(2023, 2, 1) in {r.date for r in s.dims["dim_calendar"].collect()}


def test_unknown_codes_keep_fallback_labels(spark):
    s = star_of(spark, [trip(payment_type=0, RatecodeID=99, VendorID=6)])
    assert s.fact.count() == 1
    assert s.dims["dim_payments"].first().payment_desc == "N/D"
    assert s.dims["dim_ratecodes"].first().ratecode_desc == "UNKNOW"
    assert s.dims["dim_vendors"].first().vendor_desc == "UNKNOW"


def test_rounding_acts_on_the_binary_value(spark):
    df = spark.createDataFrame([(201.0 / 200.0,), (1.005,), (2.675,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(round_measure("x")).collect()]
    assert got == [1.0, 1.0, 2.68, -1.0]


def test_empty_lists_mean_all(spark):
    s = star_of(spark, [BASE, trip(VendorID=2, tip_amount=3.0)])
    everything = reports.trip_totals(s).first()
    listed = reports.trip_totals(s, reports.Slice(services=(), vendors=())).first()
    assert everything == listed and everything.total_trips == 2
    one = reports.trip_totals(s, reports.Slice(vendors=("VERIFONE INC",))).first()
    assert one.total_trips == 1


def test_year_range_without_trips(spark):
    s = star_of(spark, [BASE])
    empty = reports.Slice(year_from=2030, year_to=2031)
    row = reports.trip_totals(s, empty).first()
    assert row.total_trips == 0 and row.total_amount is None and row.avg_fare is None
    assert reports.trips_by_month(s, empty).count() == 0
    assert reports.payment_share(s, empty).count() == 0


def test_top_zones_break_ties_by_name(spark):
    names = ["F", "E", "D", "C", "B", "A"]
    zone_rows = [(i + 1, "Queens", n, "Boro Zone") for i, n in enumerate(names)] + [(7, "Queens", "Z", "Boro Zone")]
    trips = [trip(PULocationID=i + 1, DOLocationID=7, tip_amount=float(i)) for i in range(6)]
    s = star_of(spark, trips, zone_rows)
    got = [r.pickup_zone for r in reports.top_pickup_zones(s).collect()]
    assert got == ["A", "B", "C", "D", "E"]


def test_zone_ids_sharing_a_name_merge(spark):
    zone_rows = [(1, "Queens", "Same", "Boro Zone"), (2, "Bronx", "Same", "Boro Zone")]
    s = star_of(spark, [trip(PULocationID=1), trip(PULocationID=2, tip_amount=7.0)], zone_rows)
    assert [(r.total_trips, r.pickup_zone) for r in reports.top_pickup_zones(s).collect()] == [(2, "Same")]


def test_orphan_zone_key_is_a_null_group(spark):
    s = star_of(spark, [BASE])
    s.fact = s.fact.withColumn("pu_zone_key", F.lit("not-a-key"))
    assert [(r.total_trips, r.pickup_zone) for r in reports.top_pickup_zones(s).collect()] == [(1, None)]


def test_upsert_replaces_whole_key_groups(spark):
    stored = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    batch = spark.createDataFrame([("b", 20), ("c", 30), ("c", 31)], "k string, v int")
    once = upsert_by_key(stored, batch, "k")
    twice = upsert_by_key(once, batch, "k")
    want = [("a", 1), ("b", 20), ("c", 30), ("c", 31)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_volume_check(spark):
    spec = BRONZE_SPECS["zones"]
    for n, observed, passed in [(0, 0, False), (265, 265, True), (266, 0, False)]:
        df = spark.range(n).select(F.col("id").alias("LocationID"), F.lit("b").alias("Borough"),
                                   F.lit("z").alias("Zone"), F.lit("s").alias("service_zone"))
        row = bronze_checks(df, spec).where("check_name = 'check_volume_data'").first()
        assert (row.observed, row.passed) == (observed, passed)


def test_unique_check(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "x bigint")
    row = check_unique(df, "t", "x").first()
    assert (row.observed, row.passed) == (1, False)


def test_accepted_values_check(spark):
    df = spark.createDataFrame([("GREEN",), ("BLUE",), (None,)], "service_desc string")
    row = check_accepted_values(df, "dim_services", "service_desc", ["GREEN", "YELLOW"]).first()
    assert (row.observed, row.passed) == (1, False)


@pytest.mark.parametrize("weekend,saturday,sunday", [((6, 7), True, False), ((0, 6), True, True)])
def test_weekend_parameter(spark, weekend, saturday, sunday):
    from tripmart.plans.star import dim_calendar

    trips = staged(
        spark,
        [trip(pickup=dt.datetime(2023, 1, 7, 9), dropoff=dt.datetime(2023, 1, 7, 10)),
         trip(pickup=dt.datetime(2023, 1, 8, 9), dropoff=dt.datetime(2023, 1, 8, 10))],
    )
    cal = {r.day: r.is_weekend for r in dim_calendar(trips, RUN, weekend).collect()}
    assert cal == {7: saturday, 8: sunday}
