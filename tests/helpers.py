"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math
import os

import duckdb

from tripmart.plans.star_sql import FACT_TRIPS_WITHOUT_AUDIT

TABLES = ("yellow_trips", "green_trips", "yellow_trips_revised", "taxi_zones", "taxi_zones_update", "listing_pages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def facts_of_batches(data_dir: str) -> dict:
    """Fact rows of each monthly file of both feeds on its own, by file month, from the cross-check SQL."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW taxi_zones AS SELECT * FROM read_parquet('{data_dir}/taxi_zones.parquet')")
    files = {feed: f"read_parquet('{data_dir}/{feed}_deliveries.parquet')" for feed in ("yellow", "green")}
    months = con.execute(" UNION ".join(f"SELECT file_month FROM {f}" for f in files.values()) + " ORDER BY 1").fetchall()
    out = {}
    for (month,) in months:
        for feed, source in files.items():
            query = f"SELECT * EXCLUDE file_month FROM {source} WHERE file_month = DATE '{month}'"
            con.execute(f"CREATE OR REPLACE TEMP VIEW {feed}_trips AS {query}")
        out[month] = rows_of_duck(con, FACT_TRIPS_WITHOUT_AUDIT)
    return out


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    def part(v):
        if isinstance(v, float):
            v = round(v, 6)
        return (v is None, str(type(v)), v if v is not None else 0)

    return tuple(part(v) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, ordered=False):
    assert len(got) == len(want), f"{len(got)} rows, want {len(want)}"
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        assert all(close(x, y) for x, y in zip(g, w)), f"{g} != {w}"
