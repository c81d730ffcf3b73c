"""The trip star: seven dimensions and one fact, built from staged tables.

Dimensions are small by construction (code domains, the zone lookup, one row
per calendar date), so the fact resolves its keys through broadcast hash
joins after a row-count check, and no fact row is shuffled to build it.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import date_parts, decode_label, surrogate_key, weekend_flags
from tripmart.operators.relational import broadcast_if_small, observed_members
from tripmart.plans.staging import MONEY_COLUMNS

FACT_COLUMNS = (
    "fat_key",
    "vendor_key",
    "ratecode_key",
    "payment_key",
    "service_key",
    "pu_zone_key",
    "do_zone_key",
    "passenger_count",
    "trip_distance",
    "trip_distance_km",
    *MONEY_COLUMNS,
    "fee",
    "congestion_surcharge",
    "pickup_datetime",
    "dropoff_datetime",
    "duration_trip",
    "created_at",
    "loaded_at",
)

# Dimension name -> (id column, key column, label domain) for coded dimensions.
CODED_DIMENSIONS = {
    "dim_vendors": ("vendor_id", "vendor_key", "vendor"),
    "dim_services": ("service_id", "service_key", "service"),
    "dim_payments": ("payment_id", "payment_key", "payment"),
    "dim_ratecodes": ("ratecode_id", "ratecode_key", "ratecode"),
}

# Upsert key of every silver table.
SILVER_KEYS = {
    "fat_trips": "fat_key",
    "dim_vendors": "vendor_id",
    "dim_services": "service_id",
    "dim_payments": "payment_id",
    "dim_ratecodes": "ratecode_id",
    "dim_pu_zones": "pu_location_id",
    "dim_do_zones": "do_location_id",
    "dim_calendar": "date_key",
}

# Storage partition column of the fact.
FACT_PARTITION = "pickup_month"

DIMENSION_NAMES = (
    "dim_vendors",
    "dim_services",
    "dim_payments",
    "dim_ratecodes",
    "dim_pu_zones",
    "dim_do_zones",
    "dim_calendar",
)


def _with_vendor(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("vendor_id").isNotNull())


# Columns whose observed values the dimensions are built from.
_VALUE_COLUMNS = ("vendor_id", "service_id", "payment_id", "ratecode_id", "pu_location_id", "do_location_id")
_VALUE_GROUPING = ("has_vendor", *_VALUE_COLUMNS, "date")


def observed_values(trips: DataFrame) -> DataFrame:
    """Every value the dimensions need, from one pass over the staged trips.

    A grouping-sets aggregate yields, in one scan, the distinct ids of each
    code and location column (flagged by whether the trip has a vendor) and
    the distinct pickup dates. Each task reduces its rows to these few values
    before the shuffle, so the result is small whatever the trip volume.
    """
    t = trips.select(
        F.col("vendor_id").isNotNull().alias("has_vendor"),
        *_VALUE_COLUMNS,
        F.col("pickup_datetime").cast("date").alias("date"),
    )
    sets = [[F.col("has_vendor"), F.col(c)] for c in _VALUE_COLUMNS] + [[F.col("date")]]
    return t.groupingSets(sets, *[F.col(c) for c in _VALUE_GROUPING]).agg(F.grouping_id().alias("gid"))


def _grouping_id(*present: str) -> int:
    n = len(_VALUE_GROUPING)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_VALUE_GROUPING) if c not in present)


def values_with_vendor(values: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` on trips with a vendor."""
    return values.where(
        (F.col("gid") == _grouping_id("has_vendor", column)) & F.col("has_vendor") & F.col(column).isNotNull()
    ).select(column)


def pickup_dates(values: DataFrame) -> DataFrame:
    """Distinct pickup dates of all staged trips."""
    return values.where(F.col("gid") == _grouping_id("date")).select("date")


def coded_dimension(trips: DataFrame, name: str, run_ts) -> DataFrame:
    """Observed non-NULL codes of trips with a vendor, keyed and labelled.

    The distinct runs as a partial aggregate in every task, so only a few
    codes per task cross the network whatever the trip volume.
    """
    id_col = CODED_DIMENSIONS[name][0]
    ids = _with_vendor(trips).where(F.col(id_col).isNotNull()).select(id_col).distinct()
    return coded_dimension_of_ids(ids, name, run_ts)


def coded_dimension_of_ids(ids: DataFrame, name: str, run_ts) -> DataFrame:
    """Keys and labels for distinct ids of one coded dimension."""
    id_col, key_col, domain = CODED_DIMENSIONS[name]
    return ids.select(
        surrogate_key(id_col).alias(key_col),
        F.col(id_col),
        decode_label(id_col, domain).alias(f"{domain}_desc"),
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def dim_vendors(trips: DataFrame, run_ts) -> DataFrame:
    return coded_dimension(trips, "dim_vendors", run_ts)


def dim_services(trips: DataFrame, run_ts) -> DataFrame:
    return coded_dimension(trips, "dim_services", run_ts)


def dim_payments(trips: DataFrame, run_ts) -> DataFrame:
    return coded_dimension(trips, "dim_payments", run_ts)


def dim_ratecodes(trips: DataFrame, run_ts) -> DataFrame:
    return coded_dimension(trips, "dim_ratecodes", run_ts)


def zone_dimension(zones: DataFrame, trips: DataFrame, side: str, run_ts) -> DataFrame:
    """Staged zone rows used on ``side`` ('pu' or 'do') by a trip with a vendor.

    A semi join against the distinct ids, so each lookup row appears at most
    once however many trips use it (and twice if the lookup lists it twice).
    """
    used = _with_vendor(trips).select(F.col(f"{side}_location_id").alias("location_id"))
    return zone_dimension_of_ids(zones, used, side, run_ts)


def zone_dimension_of_ids(zones: DataFrame, used: DataFrame, side: str, run_ts) -> DataFrame:
    """Staged zone rows whose ``location_id`` is among the ``used`` ids."""
    members = observed_members(zones, used, "location_id")
    return members.select(
        F.col("zone_key").alias(f"{side}_zone_key"),
        F.col("location_id").alias(f"{side}_location_id"),
        "borough",
        "zone",
        "service_zone",
        "loaded_at",
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def dim_pu_zones(zones: DataFrame, trips: DataFrame, run_ts) -> DataFrame:
    return zone_dimension(zones, trips, "pu", run_ts)


def dim_do_zones(zones: DataFrame, trips: DataFrame, run_ts) -> DataFrame:
    return zone_dimension(zones, trips, "do", run_ts)


def dim_calendar(trips: DataFrame, run_ts, weekend=None) -> DataFrame:
    """One row per observed pickup date (all staged trips), with date parts."""
    dates = trips.select(F.col("pickup_datetime").cast("date").alias("date")).distinct()
    return calendar_of_dates(dates, run_ts, weekend)


def calendar_of_dates(dates: DataFrame, run_ts, weekend=None) -> DataFrame:
    """Calendar rows for distinct dates: key, date parts and weekend flags."""
    parts = date_parts("date")
    flags = weekend_flags(parts["day_of_week"]) if weekend is None else weekend_flags(parts["day_of_week"], weekend)
    return dates.select(
        surrogate_key("date").alias("date_key"),
        "date",
        *[c.alias(n) for n, c in parts.items()],
        *[c.alias(n) for n, c in flags.items()],
        F.lit(run_ts).cast("timestamp").alias("created_at"),
    )


def dimensions_of_values(values: DataFrame, zones: DataFrame, run_ts) -> dict[str, DataFrame]:
    """The seven dimensions from the table of ``observed_values`` and staged zones."""
    dims = {
        name: coded_dimension_of_ids(values_with_vendor(values, spec[0]), name, run_ts)
        for name, spec in CODED_DIMENSIONS.items()
    }
    for side in ("pu", "do"):
        used = values_with_vendor(values, f"{side}_location_id").select(
            F.col(f"{side}_location_id").alias("location_id")
        )
        dims[f"dim_{side}_zones"] = zone_dimension_of_ids(zones, used, side, run_ts)
    dims["dim_calendar"] = calendar_of_dates(pickup_dates(values), run_ts)
    return dims


def fact_trips(
    trips: DataFrame,
    dims: Mapping[str, DataFrame],
    run_ts,
    dim_rows: Mapping[str, int] | None = None,
    staged_distinct: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Staged trips resolved to all six dimensions by inner joins.

    A trip with a NULL vendor, payment or rate code, or a location missing
    from the zone dimensions, finds no partner and vanishes.

    The result must hold one row per distinct combination of its columns.
    Staged trips are already distinct, every dimension key is a one-to-one
    function of its id, and the zone sides are reduced to distinct
    (id, key) pairs, so no join can produce two equal rows and no shuffle of
    the fact is needed; pass ``staged_distinct=False`` for input that may
    hold repeats. Staged columns named in ``keep`` come last.
    """
    dim_rows = dim_rows or {}

    def side(name: str, cols: tuple[str, ...], distinct: bool = False) -> DataFrame:
        d = dims[name].select(*cols)
        if distinct:
            d = d.distinct()
        return broadcast_if_small(d, known_rows=dim_rows.get(name))

    t = trips.where(
        F.col("vendor_id").isNotNull() & F.col("payment_id").isNotNull() & F.col("ratecode_id").isNotNull()
    )
    joined = (
        t.join(side("dim_payments", ("payment_id", "payment_key")), "payment_id")
        .join(side("dim_ratecodes", ("ratecode_id", "ratecode_key")), "ratecode_id")
        .join(side("dim_services", ("service_id", "service_key")), "service_id")
        .join(side("dim_vendors", ("vendor_id", "vendor_key")), "vendor_id")
        .join(side("dim_pu_zones", ("pu_location_id", "pu_zone_key"), True), "pu_location_id")
        .join(side("dim_do_zones", ("do_location_id", "do_zone_key"), True), "do_location_id")
    )
    created = {"created_at": F.lit(run_ts).cast("timestamp")}
    out = joined.select(*[created.get(c, F.col(c)).alias(c) for c in FACT_COLUMNS], *keep)
    return out if staged_distinct else out.distinct()


def pickup_month(ts: str = "pickup_datetime") -> Column:
    """Storage partition of a fact row: its pickup month as 'yyyy-MM'."""
    return F.date_format(F.col(ts), "yyyy-MM")


@dataclass
class Star:
    """The stored star: fact, dimensions and the dimensions' row counts.

    ``fact_by_month`` is the stored fact with its ``pickup_month``, by which
    it is kept in partitions; a year slice then opens only those of its months.
    """

    fact: DataFrame
    dims: dict[str, DataFrame]
    dim_rows: dict[str, int] = field(default_factory=dict)
    fact_by_month: DataFrame | None = None

    def fact_for_years(self, year_from: int | None, year_to: int | None) -> DataFrame:
        """Fact rows of pickup months within the years (all rows of a fact without partitions)."""
        rows = self.fact_by_month
        if rows is None:
            return self.fact
        if year_from is not None:
            rows = rows.where(F.col(FACT_PARTITION) >= f"{year_from:04d}-01")
        if year_to is not None:
            rows = rows.where(F.col(FACT_PARTITION) <= f"{year_to:04d}-12")
        return rows.drop(FACT_PARTITION)

    def dim(self, name: str, *cols: str, distinct: bool = False) -> DataFrame:
        """A dimension (optionally projected), broadcast when its size allows."""
        d = self.dims[name]
        if cols:
            d = d.select(*cols)
        if distinct:
            d = d.distinct()
        return broadcast_if_small(d, known_rows=self.dim_rows.get(name))

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {"fat_trips": self.fact, **self.dims}
