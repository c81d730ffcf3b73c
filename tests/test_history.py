"""The backfilled star against refreshes run one after another."""

import collections
import datetime as dt
import os

import pytest
from helpers import assert_same_rows, facts_of_batches, rows_of_spark
from pyspark.sql import functions as F

from tripmart import jobs
from tripmart.plans import history
from tripmart.plans.build import fact_of_feeds, run_timestamp
from tripmart.plans.star import FACT_COLUMNS

AUDIT = history.AUDIT_COLUMNS


def refreshes(batches):
    """Run one upsert per month; return the stored rows after each and every row's spans."""
    stored, open_since, versions, states = {}, {}, [], {}
    for month, rows in batches.items():
        coming = collections.defaultdict(set)
        for row in rows:
            coming[row[0]].add(row)
        for key, new in coming.items():
            old = stored.get(key, set())
            versions += [(*row, open_since.pop(row), month) for row in old - new]
            open_since.update({row: month for row in new - old})
            stored[key] = new
        states[month] = [row for group in stored.values() for row in group]
    return states, versions + [(*row, since, None) for row, since in open_since.items()]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def backfilled(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, *jobs.backfill_history(spark, folder), *refreshes(facts_of_batches(folder))


def test_backfill_equals_one_refresh_per_file(backfilled):
    _, store, star, states, versions = backfilled
    assert_same_rows(rows_of_spark(star.fact.drop(*AUDIT)), list(states.values())[-1])
    assert_same_rows(rows_of_spark(store.read("silver", history.HISTORY).drop(*AUDIT)), versions)
    assert any(v[-1] for v in versions)
    month = list(states)[len(states) // 2]
    assert_same_rows(rows_of_spark(history.fact_after(store, month).drop(*AUDIT)), states[month])


def test_rollup_adds_up_the_fact(backfilled):
    _, store, star, _, _ = backfilled
    names = {
        name: {r[key]: r[text] for r in star.dims[dim].collect()} for name, (_, dim, key, text) in history.BREAKDOWNS.items()
    }
    service = {r.service_key: r.service_desc for r in star.dims["dim_services"].collect()}
    vendor = {r.vendor_key: r.vendor_desc for r in star.dims["dim_vendors"].collect()}
    groups = collections.defaultdict(list)
    for row in star.fact.collect():
        base = (row.pickup_datetime.date(), service[row.service_key], vendor[row.vendor_key])
        groups[(*base, "all", None)].append(row)
        for name, (column, *_) in history.BREAKDOWNS.items():
            groups[(*base, name, names[name][row[column]])].append(row)
    want = []
    for key, rows in groups.items():
        out = [*key, len(rows)]
        for column, count in history.ROLLUP_SUMS.values():
            values = [r[column] for r in rows if r[column] is not None]
            out.append(sum(values) if values else None)
            if count:
                out.append(len(values))
        want.append(tuple(round(x, 4) if isinstance(x, float) else x for x in out))
    got = history.update_daily_rollup(store, star)
    assert_same_rows(rows_of_spark(got), want)
    again = history.update_daily_rollup(store, star, months=["2023-05", "2024-02"])
    assert_same_rows(rows_of_spark(again), want)


def test_later_files_extend_the_history(spark, sf0001):
    """Two months backfilled, two more added one by one, the last one twice."""
    files = {feed: spark.read.parquet(os.path.join(sf0001, f"{feed}_deliveries.parquet")) for feed in ("yellow", "green")}
    zones = jobs.read_table(spark, sf0001, jobs.ZONES)
    first = [dt.date(2022, m, 1) for m in (1, 2, 3, 4)]
    store = jobs.new_store(spark, "extended")
    history.backfill_star(store, {f: d.where(F.col("file_month").isin(first[:2])) for f, d in files.items()}, zones, run_timestamp())
    for month in (first[2], first[3], first[3]):
        batch = {f: d.where(F.col("file_month") == month).drop("file_month") for f, d in files.items()}
        fact = fact_of_feeds(jobs.new_store(spark, "batch"), batch["yellow"], batch["green"], zones, run_timestamp())
        history.extend_history(store, fact, month)
    batches = {month: rows for month, rows in facts_of_batches(sf0001).items() if month in first}
    got = store.read("silver", history.HISTORY)
    assert got.columns[: len(FACT_COLUMNS)] == list(FACT_COLUMNS)
    assert_same_rows(rows_of_spark(got.drop(*AUDIT)), refreshes(batches)[1])
