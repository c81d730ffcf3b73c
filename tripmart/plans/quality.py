"""Data-quality checks on bronze and silver tables.

Every check yields rows of ``(table_name, check_name, column_name, observed,
passed)``. Checks on one table share a single aggregate pass where they can;
the uniqueness checks need a grouping of their own. Results are a handful of
rows per table, so callers may collect them to decide what runs next.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import ACCEPTED_SERVICE_LABELS
from tripmart.sources.readers import col_ci

RESULT_COLUMNS = ("table_name", "check_name", "column_name", "observed", "passed")

log = logging.getLogger("tripmart.quality")


def _result(table: str, check: str, column: str | None, observed: Column, passed: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"),
        observed.cast("long").alias("observed"),
        passed.alias("passed"),
    )


def _rows(agg: DataFrame, results: Sequence[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*results)))


# --- bronze -----------------------------------------------------------------


@dataclass(frozen=True)
class BronzeSpec:
    """What the four bronze checks expect of one raw table."""

    table_name: str
    not_null_column: str
    column_count: int
    max_rows: int


# The three raw tables with their checked column, expected width and most rows.
BRONZE_SPECS = {
    "green": BronzeSpec("raw_green_taxi_trip_records", "vendorid", 20, 1_100_000),
    "yellow": BronzeSpec("raw_yellow_taxi_trip_records", "vendorid", 19, 60_000_000),
    "zones": BronzeSpec("raw_taxi_zones", "locationid", 4, 265),
}


def bronze_checks(df: DataFrame, spec: BronzeSpec, unique: bool = False) -> DataFrame:
    """Not-NULL, non-empty, column count and volume checks of one raw table.

    The volume check reports the row count when it lies in 1 to the limit and
    0 otherwise. With ``unique``, a fifth row counts ids that occur more than
    once (for a new lookup delivery).
    """
    col = col_ci(df, spec.not_null_column)
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(col.isNull()).alias("nulls"),
    )
    n, nulls = F.col("n"), F.col("nulls")
    volume = F.when((n >= 1) & (n <= F.lit(spec.max_rows)), n).otherwise(F.lit(0))
    width = F.lit(len(df.columns))
    out = _rows(
        agg,
        [
            _result(spec.table_name, "check_non_nulls", spec.not_null_column, nulls, nulls == 0),
            _result(spec.table_name, "check_non_empty", None, n, n > 0),
            _result(spec.table_name, "check_num_cols", None, width, width == F.lit(spec.column_count)),
            _result(spec.table_name, "check_volume_data", None, volume, volume > 0),
        ],
    )
    if unique:
        out = out.unionByName(check_unique(df, spec.table_name, spec.not_null_column))
    return out


def bronze_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The twelve bronze results for the raw green, yellow and zone tables."""
    parts = [bronze_checks(df, BRONZE_SPECS[name]) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- silver -----------------------------------------------------------------


def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column in one pass; passes at 0."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return _rows(
        agg,
        [_result(table, "not_null", c, F.col(f"n{i}"), F.col(f"n{i}") == 0) for i, c in enumerate(columns)],
    )


def check_unique(df: DataFrame, table: str, column: str, check_name: str = "unique") -> DataFrame:
    """Number of distinct non-NULL values that occur more than once."""
    col = col_ci(df, column)
    dupes = (
        df.where(col.isNotNull())
        .groupBy(col.alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .where(F.col("c") > 1)
        .agg(F.count(F.lit(1)).alias("d"))
    )
    return _rows(dupes, [_result(table, check_name, column, F.col("d"), F.col("d") == 0)])


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence[str]) -> DataFrame:
    """Number of distinct non-NULL values outside ``values``."""
    col = F.col(column)
    agg = df.agg(F.count_distinct(F.when(~col.isin(list(values)), col)).alias("d"))
    return _rows(agg, [_result(table, "accepted_values", column, F.col("d"), F.col("d") == 0)])


# Silver checks per table: not-NULL columns and the uniquely held column.
SILVER_NOT_NULL = {
    "fat_trips": ("fat_key", "vendor_key", "ratecode_key", "payment_key", "service_key", "pu_zone_key", "do_zone_key"),
    "dim_payments": ("payment_desc",),
    "dim_ratecodes": ("ratecode_desc",),
    "dim_services": ("service_desc",),
    "dim_vendors": ("vendor_desc",),
    "dim_pu_zones": ("pu_location_id",),
    "dim_do_zones": ("do_location_id",),
    "dim_calendar": ("date",),
}
SILVER_UNIQUE = {
    "dim_payments": "payment_id",
    "dim_ratecodes": "ratecode_id",
    "dim_services": "service_id",
    "dim_vendors": "vendor_id",
    "dim_pu_zones": "pu_zone_key",
    "dim_do_zones": "do_zone_key",
    "dim_calendar": "date_key",
}


def silver_table_checks(name: str, df: DataFrame) -> DataFrame:
    """Every configured silver check of one table."""
    out = check_not_null(df, name, SILVER_NOT_NULL[name])
    if name in SILVER_UNIQUE:
        out = out.unionByName(check_unique(df, name, SILVER_UNIQUE[name]))
    if name == "dim_services":
        out = out.unionByName(check_accepted_values(df, name, "service_desc", ACCEPTED_SERVICE_LABELS))
    return out


def silver_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Silver check rows of the given tables (22 for the whole star)."""
    parts = [silver_table_checks(name, df) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(results: DataFrame) -> DataFrame:
    """Evaluate check results now and keep them as a small in-memory table.

    Failures are logged as warnings; whether they block anything is up to
    the caller. Results are a few rows per table, so they are collected.
    """
    rows = results.collect()
    for r in rows:
        if not r.passed:
            log.warning("check failed: %s %s %s observed %s", r.table_name, r.check_name, r.column_name, r.observed)
    return results.sparkSession.createDataFrame(rows, results.schema)


def all_passed(results: DataFrame) -> bool:
    """True when no result row failed (results are a few rows)."""
    return results.where(~F.col("passed")).limit(1).count() == 0
