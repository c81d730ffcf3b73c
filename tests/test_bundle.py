"""The one-pass report bundle agrees with every report run on its own."""

import math

from tripmart import jobs
from tripmart.plans import reports


def _bundle(spark, data_dir):
    rows = jobs.report_bundle(spark, data_dir).collect()
    out = {}
    for r in rows:
        out.setdefault(r.report, {})[(r.year, r.quarter, r.month, r.day_of_week, r.label, r.measure)] = r.value
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_bundle_matches_single_reports(spark, sf001):
    b = _bundle(spark, sf001)
    s = jobs.star(spark, sf001)
    t = reports.trip_totals(s).first().asDict()
    for m, v in t.items():
        assert _same(b["trip_totals"][(None, None, None, None, None, m)], v)
    for r in reports.trips_by_month(s).collect():
        assert b["trips_by_month"][(r.year, None, r.month, None, r.year_month, "total_trips")] == r.total_trips
    for r in reports.avg_duration_by_weekday(s).collect():
        key = (None, None, None, r.day_of_week, r.day_of_week_name, "avg_trip_duration")
        assert _same(b["avg_duration_by_weekday"][key], r.avg_trip_duration_min)
    for r in reports.avg_distance_by_quarter(s).collect():
        key = (r.year, r.quarter, None, None, None, "avg_trip_distance")
        assert _same(b["avg_distance_by_quarter"][key], r.avg_trip_distance_km)
    for r in reports.trips_by_payment(s).collect():
        assert b["trips_by_payment"][(None, None, None, None, r.payment_desc, "total_trips")] == r.total_trips
    for r in reports.avg_amount_by_ratecode(s).collect():
        key = (None, None, None, None, r.ratecode_desc, "avg_total_amount")
        assert _same(b["avg_amount_by_ratecode"][key], r.avg_total_amount)
    for r in reports.amount_by_year(s).collect():
        assert _same(b["amount_by_year"][(r.year, None, None, None, None, "total_amount")], r.total_amount)
    for r in reports.extra_by_service(s).collect():
        assert _same(b["extra_by_service"][(None, None, None, None, r.service_desc, "total_extra")], r.total_extra)
    top = [(r.pickup_zone, r.total_trips) for r in reports.top_pickup_zones(s).collect()]
    assert sorted(top) == sorted((k[4], v) for k, v in b["top_pickup_zones"].items())
    vendors = {(r.vendor_desc, r.total_trips) for r in reports.trips_by_vendor(s).collect()}
    assert vendors == {(k[4], v) for k, v in b["trips_by_vendor"].items()}
    assert sum(b["trips_by_service_month"].values()) == t["total_trips"]
