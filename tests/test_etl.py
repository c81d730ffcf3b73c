"""The scheduled job and its ingests, from the listing pages to the check results."""

from tripmart import jobs


def _same(got, want):
    assert got.columns == want.columns
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingested_trips_equal_the_files(spark, sf0001):
    _same(jobs.ingest_yellow_trips(spark, sf0001), jobs.read_table(spark, sf0001, jobs.YELLOW))
    _same(jobs.ingest_green_trips(spark, sf0001), jobs.read_table(spark, sf0001, jobs.GREEN))


def test_job_reports_every_check(spark, sf0001):
    checks = {(r.table_name, r.check_name, r.column_name): r for r in jobs.etl_job(spark, sf0001).collect()}
    assert len(checks) == 34
    yellow = jobs.read_table(spark, sf0001, jobs.YELLOW)
    null_vendors = [r for (t, _, c), r in checks.items() if "yellow" in t and c and c.lower() == "vendorid"]
    assert [r.observed for r in null_vendors] == [yellow.where("VendorID is null").count()]
    silver = [r for (t, _, _), r in checks.items() if t.startswith(("dim_", "fat_"))]
    assert len(silver) == 22 and all(r.passed and r.observed == 0 for r in silver)


def test_selected_files_lie_in_the_years(spark, sf0001):
    every = {r.url for r in jobs.select_trip_files_by_year(spark, sf0001, 2000, 2100).collect()}
    some = {r.url for r in jobs.select_trip_files_by_year(spark, sf0001, 2023, 2023).collect()}
    assert some and some == {u for u in every if "_2023-" in u} and some != every
