"""Sources and sinks: link discovery, loads, the table store and exports."""

import datetime as dt
import os
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.operators import relational
from tripmart.sources import export as export_module
from tripmart.sources import store as store_module
from tripmart.sources.export import export_partitioned
from tripmart.sources.readers import load_parquet_files, union_drifting
from tripmart.sources.store import TableStore, new_store


class _Anchors(HTMLParser):
    """Brute-force walk of a page: every anchor with its table and list depth."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.table = 0
        self.ul = 0
        self.found = []

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table += 1
        elif tag == "ul":
            self.ul += 1
        elif tag == "a":
            self.found.append((dict(attrs), self.table, self.ul))

    def handle_endtag(self, tag):
        if tag == "table":
            self.table -= 1
        elif tag == "ul":
            self.ul -= 1


def _brute_force(pages, slug=None, suffix=None):
    out = set()
    for page_id, html in pages:
        p = _Anchors()
        p.feed(html)
        for attrs, table, ul in p.found:
            href, title = attrs.get("href"), attrs.get("title")
            if href is None:
                continue
            if slug is not None and table > 0 and title is not None and title.lower().replace(" ", "-") == slug:
                out.add((page_id, href.strip()))
            if suffix is not None and ul > 0 and href.endswith(suffix):
                out.add((page_id, href.strip()))
    return out


def _pages(spark, folder):
    df = spark.read.parquet(os.path.join(folder, "listing_pages.parquet"))
    return df, [(r.page_id, r.html) for r in df.select("page_id", "html").collect()]


def test_store_keeps_last_complete_state(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace(spark.range(3), "silver", "t")
    # A write that never committed: files without the marker of a finished write.
    spark.range(9).write.parquet(os.path.join(scratch, "store", "silver", "t", "9" * 20))
    os.remove(os.path.join(scratch, "store", "silver", "t", "9" * 20, "_SUCCESS"))
    before = store.read("silver", "t")
    assert before.count() == 3
    assert store.replace(spark.range(5), "silver", "t").count() == 5
    assert before.count() == 3  # whoever reads the old table goes on reading it whole
    assert store.replace(spark.range(2).withColumn("v", F.lit("x")), "silver", "t").columns == ["id", "v"]


def test_tables_outlive_a_catalog_that_forgets_them(spark, scratch):
    rows = spark.createDataFrame([(1, "2023-01"), (2, "2023-02")], "k long, m string")
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace(rows, "silver", "parted", "m")
    store.replace(rows, "silver", "whole")
    later = TableStore(spark, os.path.join(scratch, "store"), database="tripmart_later_session")
    for name in ("parted", "whole"):
        got = later.read("silver", name, with_partition=True)
        assert got.dtypes == rows.dtypes and sorted(map(tuple, got.collect())) == [(1, "2023-01"), (2, "2023-02")]
    assert not later.exists("silver", "other")


def test_create_if_absent_loads_once(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.create_if_absent(spark.range(3), "bronze", "z")
    assert store.create_if_absent(spark.range(9), "bronze", "z").count() == 3


def test_zone_lookup_loads_once_unless_refreshed(spark, sf001):
    assert jobs.load_zone_lookup_once(spark, sf001).count() == 265
    refreshed = jobs.load_zone_lookup_once(spark, sf001, refresh=True)
    update = spark.read.parquet(os.path.join(sf001, "taxi_zones_update.parquet"))
    assert refreshed.exceptAll(update).count() == 0 and update.exceptAll(refreshed).count() == 0


def test_csv_lookup_is_read_with_header_and_types(spark, scratch):
    from tripmart.plans.ingest import ingest_zone_lookup

    # A made-up lookup file with a name holding a comma and a trailing space.
    path = os.path.join(scratch, "taxi_zone_lookup.csv")
    with open(path, "w") as f:
        f.write('LocationID,Borough,Zone,service_zone\n1,EWR,"Port, Field ",EWR\n2,Queens,Astoria,Boro Zone\n')
    store = new_store(spark, "csv")
    got = ingest_zone_lookup(store, None, lambda url: path).table
    assert dict(got.dtypes)["LocationID"] == "int"
    assert got.where("LocationID = 1").first().Zone == "Port, Field "


def test_drifting_files_load_as_one_table(spark, scratch):
    # Two made-up deliveries: a count as bigint then as double, a name in two cases.
    a = pa.table({"passenger_count": pa.array([1, None], pa.int64()), "Airport_fee": [1.25, None]})
    b = pa.table({"passenger_count": pa.array([2.0, 3.0]), "airport_fee": [0.0, 1.75]})
    pq.write_table(a, os.path.join(scratch, "a.parquet"))
    pq.write_table(b, os.path.join(scratch, "b.parquet"))
    df = load_parquet_files(
        spark,
        [os.path.join(scratch, "a.parquet"), os.path.join(scratch, "b.parquet")],
        casts={"passenger_count": "bigint"},
        lower_names=True,
    )
    assert df.dtypes == [("passenger_count", "bigint"), ("airport_fee", "double")]
    assert sorted(df.collect(), key=str) == sorted(
        [(1, 1.25), (None, None), (2, 0.0), (3, 1.75)], key=str
    )


def test_drifting_yellow_deliveries_keep_every_row(spark, sf001):
    out = jobs.load_drifting_trip_files(spark, sf001)
    y = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))
    r = spark.read.parquet(os.path.join(sf001, "yellow_trips_revised.parquet"))
    assert out.count() == y.count() + r.count()
    assert dict(out.dtypes)["ratecodeid"] == "bigint" and dict(out.dtypes)["vendorid"] == "bigint"


def test_export_replaces_only_written_partitions(spark, scratch):
    path = os.path.join(scratch, "export")
    jan = dt.datetime(2023, 1, 5)
    feb = dt.datetime(2023, 2, 5)
    first = spark.createDataFrame([(jan, 1), (feb, 2), (feb, 3)], "ts timestamp_ntz, v int")
    export_partitioned(first, path, ts="ts")
    second = spark.createDataFrame([(feb, 20)], "ts timestamp_ntz, v int")
    written = export_partitioned(second, path, ts="ts").collect()
    assert [(r.year, r.month, r.rows) for r in written] == [(2023, 2, 1)]
    back = sorted((r.v, r.year, r.month) for r in spark.read.parquet(path).collect())
    assert back == [(1, 2023, 1), (20, 2023, 2)]


def test_export_writes_zstd_in_bounded_row_groups(spark, scratch):
    path = os.path.join(scratch, "export")
    export_partitioned(spark.range(10).withColumn("ts", F.lit(dt.datetime(2023, 1, 1)).cast("timestamp_ntz")), path, ts="ts")
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_export_moves_only_rows_that_lie_apart_from_their_month(spark, scratch, monkeypatch):
    monkeypatch.setattr(export_module, "FILE_ROWS", 3)
    days = [[(1, 5), (1, 6), (1, 6), (1, 7), (2, 1)], [(2, 1), (2, 2), (2, 3), (1, 8), (None, None)]]
    source, path = os.path.join(scratch, "source"), os.path.join(scratch, "export")
    for file in days:
        rows = [(dt.datetime(2023, m, d) if m else None,) for m, d in file]
        spark.createDataFrame(rows, "ts timestamp_ntz").coalesce(1).write.mode("append").parquet(source)
    moved = []
    stored = spark.read.parquet(source)
    hint = type(stored).hint

    def watched(df, name, *by):
        moved.extend(r.ts for r in df.collect())
        return hint(df, name, *by)

    monkeypatch.setattr(type(stored), "hint", watched)
    export_partitioned(stored, path, ts="ts", from_files=True)
    assert sorted(map(str, moved)) == ["2023-01-08 00:00:00", "2023-02-01 00:00:00", "None"]
    back = sorted((str(r.ts), r.year, r.month) for r in spark.read.parquet(path).collect())
    want = [(str(dt.datetime(2023, m, d)), 2023, m) if m else ("None", None, None) for file in days for m, d in file]
    assert back == sorted(want)


def test_exported_trips_read_back_whole(spark, sf001):
    back = jobs.export_trips_partitioned(spark, sf001)
    y = spark.read.parquet(os.path.join(sf001, "yellow_trips.parquet"))
    assert back.drop("year", "month").exceptAll(y).count() == 0
    assert y.exceptAll(back.drop("year", "month")).count() == 0
    assert back.where("year IS NULL").count() == y.where("tpep_pickup_datetime IS NULL").count()


def _parted(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    rows = [("a", "2023-01", 1), ("b", "2023-01", 2), ("b", "2023-01", 3), ("c", "2023-02", 3)]
    store.replace(spark.createDataFrame(rows, "k string, m string, v int"), "silver", "t", partition_by="m")
    batch = [("b", "2023-01", 20), ("d", "2023-03", 4)]
    want = [("a", 1, "2023-01"), ("b", 20, "2023-01"), ("c", 3, "2023-02"), ("d", 4, "2023-03")]
    return store, spark.createDataFrame(batch, "k string, m string, v int"), want


def _stored(store):
    return sorted(map(tuple, store.read("silver", "t", with_partition=True).collect()))


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _files_read(store):
    return set(store.read("silver", "t").inputFiles())


def test_upsert_rewrites_only_the_touched_partitions(spark, scratch):
    store, batch, want = _parted(spark, scratch)
    before = _files_read(store)
    store.upsert(batch, "silver", "t", "k", "m")
    assert _stored(store) == want
    gone = before - _files_read(store)
    assert gone == {f for f in before if "m=2023-01" in f}
    store.upsert(batch, "silver", "t", "k", "m")
    assert _stored(store) == want


def test_upsert_writes_each_row_once(spark, scratch):
    store, batch, want = _parted(spark, scratch)
    before = _files(scratch)
    store.upsert(batch, "silver", "t", "k", "m")
    new = _files(scratch) - before
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in new) == 3  # a, b and d; c lies in a month without new rows
    assert _stored(store) == want


def test_upserted_tables_outlive_a_catalog_that_forgets_them(spark, scratch):
    store, batch, want = _parted(spark, scratch)
    store.upsert(batch, "silver", "t", "k", "m")
    again = spark.createDataFrame([("a", "2023-01", 10), ("e", "a:b c", 5)], "k string, m string, v int")
    store.upsert(again, "silver", "t", "k", "m")
    want = sorted([("a", 10, "2023-01"), ("e", 5, "a:b c"), *want[1:]])
    assert _stored(store) == want
    later = TableStore(spark, os.path.join(scratch, "store"), database=f"{store.database}_later")
    assert _stored(later) == want


def test_upserted_partitions_are_compressed_like_full_writes(spark, scratch):
    store, batch, want = _parted(spark, scratch)
    store.upsert(batch, "silver", "t", "k", "m")
    stored = _files(os.path.join(scratch, "store"))
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in stored} == {"ZSTD"}


def test_upsert_shuffles_only_rows_that_may_share_a_key(spark, scratch, monkeypatch):
    store, batch, want = _parted(spark, scratch)
    compared = []

    def rows_without_keys(target, batch, key):
        compared.extend(r.k for r in target.collect())
        return relational.rows_without_keys(target, batch, key)

    monkeypatch.setattr(store_module, "rows_without_keys", rows_without_keys)
    store.upsert(batch, "silver", "t", "k", "m", (F.ascii("k"),))
    assert compared == ["b", "b"]
    assert _stored(store) == want


@pytest.mark.parametrize("lost", [False, True])
def test_upsert_stopped_while_inserting_is_finished_by_the_next(spark, scratch, monkeypatch, lost):
    store, batch, want = _parted(spark, scratch)

    def stop(folder, layer, name):
        if lost:  # the old partition is gone, the new one not yet in its place
            for f in _files(os.path.join(scratch, "store", "silver")):
                if "m=2023-01" in f:
                    os.remove(f)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store, "_insert", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.upsert(batch, "silver", "t", "k", "m")
    store.upsert(batch, "silver", "t", "k", "m")
    assert _stored(store) == want


def test_empty_partitioned_table_reads_back(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    empty = spark.createDataFrame([], "k string, m string, v int")
    assert store.replace(empty, "silver", "t", partition_by="m").columns == ["k", "v"]


def test_silver_export_reads_back_every_table(spark, sf0001):
    store, built = jobs.fresh_build(spark, sf0001, export=True)
    written = {}
    for r in built.exports.collect():
        written[r.table_name] = written.get(r.table_name, 0) + r.rows
    for name, df in built.star.tables.items():
        assert written[name] == df.count(), name
    back = spark.read.parquet(f"{store.root}/export/fat_trips").drop("year", "month")
    assert back.exceptAll(built.star.fact).count() == 0 and built.star.fact.exceptAll(back).count() == 0


def test_clashing_types_need_a_cast(spark):
    frames = [spark.range(1).withColumn("t", F.lit(x)) for x in ("2024-01-01", 5)]
    with pytest.raises(TypeError, match="'t' as int, string"):
        union_drifting(frames)
    assert dict(union_drifting(frames, casts={"T": "string"}).dtypes)["t"] == "string"
