"""Dashboard reports over the stored star.

Every report runs on a *slice* of the fact: a year range, a list of service
labels and a list of vendor labels, where an empty list means all.

Plan shape. Fact rows never pass through a join: each report first
aggregates the fact by the key it needs (pickup date, or a dimension key)
with partial aggregation in every task, then joins that small result to the
broadcast dimension for calendar attributes or labels, and finally regroups
by those attributes, so ids that share a label merge. Counts and sums add up
across the two levels; means are carried as (sum, count) pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.columns import day_of_week, round_measure, year_month_label, year_range_filter
from tripmart.operators.relational import aggregate_total, share_of_total, top_k
from tripmart.plans.star import Star
from tripmart.sources.store import session_work_root


@dataclass(frozen=True)
class Slice:
    """The report filter. ``None`` years and empty lists select everything."""

    year_from: int | None = None
    year_to: int | None = None
    services: tuple[str, ...] = ()
    vendors: tuple[str, ...] = ()


ALL = Slice()


def slice_trips(star: Star, sl: Slice = ALL) -> DataFrame:
    """Fact rows inside the slice.

    The calendar year of a pickup is the year of its timestamp, so the year
    range selects the fact's pickup-month folders and adds a range predicate
    on ``pickup_datetime`` that Parquet can use to skip row groups. Label lists become broadcast semi joins against the
    filtered dimension; an empty list adds no predicate at all (``isin([])``
    would match nothing).
    """
    fact = star.fact
    cond = year_range_filter("pickup_datetime", sl.year_from, sl.year_to)
    if cond is not None:
        # Only the month folders of the range are opened; the predicate then
        # keeps the rows exact.
        fact = star.fact_for_years(sl.year_from, sl.year_to).where(cond)
    if sl.services:
        keys = star.dim("dim_services", "service_key", "service_desc").where(
            F.col("service_desc").isin(list(sl.services))
        )
        fact = fact.join(keys.select("service_key"), "service_key", "left_semi")
    if sl.vendors:
        keys = star.dim("dim_vendors", "vendor_key", "vendor_desc").where(F.col("vendor_desc").isin(list(sl.vendors)))
        fact = fact.join(keys.select("vendor_key"), "vendor_key", "left_semi")
    return fact


# --- two-level aggregation ---------------------------------------------------


@dataclass(frozen=True)
class Measure:
    """An output measure: 'count' of rows, or 'sum' / 'avg' of a column."""

    name: str
    kind: str
    column: str | None = None


def _partial(measures: Sequence[Measure]) -> list[Column]:
    out = []
    for m in measures:
        if m.kind == "count":
            out.append(F.count(F.lit(1)).alias(f"{m.name}__n"))
        elif m.kind == "sum":
            out.append(F.sum(m.column).alias(f"{m.name}__s"))
        else:
            out.append(F.sum(F.col(m.column).cast("double")).alias(f"{m.name}__s"))
            out.append(F.count(m.column).alias(f"{m.name}__n"))
    return out


def _final(measures: Sequence[Measure]) -> list[Column]:
    """Combine the partial columns of ``_partial`` into the measures."""
    out = []
    for m in measures:
        if m.kind == "count":
            out.append(F.sum(f"{m.name}__n").cast("long").alias(m.name))
        elif m.kind == "sum":
            out.append(F.sum(f"{m.name}__s").alias(m.name))
        else:
            out.append(F.try_divide(F.sum(f"{m.name}__s"), F.sum(f"{m.name}__n").cast("double")).alias(m.name))
    return out


def by_calendar(
    star: Star,
    sliced: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Measures per calendar attributes.

    The fact is first reduced to one row per pickup date; the calendar
    dimension then supplies year, month, weekday and the rest.
    """
    per_date = sliced.groupBy(F.col("pickup_datetime").cast("date").alias("date")).agg(*_partial(measures))
    cal = star.dim("dim_calendar", "date", *keys)
    return per_date.join(cal, "date").groupBy(*keys).agg(*_final(measures))


def by_label(
    star: Star,
    sliced: DataFrame,
    dim: str,
    key: str,
    labels: Sequence[str],
    measures: Sequence[Measure],
    how: str = "left",
) -> DataFrame:
    """Measures per label of a dimension, looked up by the fact's key.

    With ``how='left'`` a key missing from the dimension forms a NULL group;
    with ``'inner'`` it drops out. Key and label pairs are made distinct so a
    dimension that lists a row twice cannot double a count.
    """
    per_key = sliced.groupBy(key).agg(*_partial(measures))
    names = star.dim(dim, key, *labels, distinct=True)
    return per_key.join(names, key, how).groupBy(*labels).agg(*_final(measures))


COUNT = Measure("total_trips", "count")


# --- the dashboard reports -----------------------------------------------------


def trip_totals(star: Star, sl: Slice = ALL) -> DataFrame:
    """Headline numbers: count, revenue, passengers and four means."""
    return aggregate_total(
        slice_trips(star, sl),
        {
            "total_trips": F.count(F.lit(1)),
            "total_amount": F.sum("total_amount"),
            "total_passenger": F.sum("passenger_count").cast("long"),
            "avg_trip_duration": F.avg("duration_trip"),
            "avg_fare": F.avg("fare_amount"),
            "avg_total_passenger": F.avg("passenger_count"),
            "avg_trip_distance": F.avg("trip_distance_km"),
        },
    )


def slice_totals(star: Star) -> DataFrame:
    """The headline numbers of every slice that the report filter offers, also of empty ones.

    One row per range of calendar years, service label or NULL for all, and
    vendor label or NULL for all. The fact is read once, down to one row per
    pickup date, service and vendor; each of the few rows per year that this
    leaves is then added to all slices that hold it.
    """
    parts = [F.count(F.lit(1)).alias("total_trips")]
    sums = {"total_amount": "total_amount", "total_passenger": "passenger_count", "duration": "duration_trip"}
    sums |= {"fare": "fare_amount", "km": "trip_distance_km"}
    parts += [F.sum(c).alias(name) for name, c in sums.items()] + [F.count(c).alias(f"{name}_n") for name, c in sums.items()]
    date = F.col("pickup_datetime").cast("date").alias("date")
    cells = star.fact.groupBy(date, "service_key", "vendor_key").agg(*parts)
    services = star.dim("dim_services", "service_key", "service_desc", distinct=True)
    vendors = star.dim("dim_vendors", "vendor_key", "vendor_desc", distinct=True)
    cells = cells.join(star.dim("dim_calendar", "date", "year"), "date").join(services, "service_key").join(vendors, "vendor_key")
    measures = [c for c in cells.columns if c.startswith("total_") or c in sums or c.endswith("_n")]
    cells = cells.groupBy("year", "service_desc", "vendor_desc").agg(*[F.sum(c).alias(c) for c in measures])

    years = star.dims["dim_calendar"].agg(F.array_sort(F.collect_set(F.col("year").cast("long"))).alias("years"))
    choices = years.select(F.explode("years").alias("year_from"), "years")
    choices = choices.select("year_from", F.explode(F.filter("years", lambda y: y >= F.col("year_from"))).alias("year_to"))
    for dim, label in (("dim_services", "service_desc"), ("dim_vendors", "vendor_desc")):
        labels = star.dims[dim].agg(F.collect_set(label).alias("labels")).scalar()
        every = F.array(F.lit(None).cast("string"))
        choices = choices.withColumn(label, F.explode(F.concat(every, labels)))

    within = F.col("year").between(F.col("year_from"), F.col("year_to"))
    for label in ("service_desc", "vendor_desc"):
        within &= F.col(f"s.{label}").isNull() | (F.col(f"s.{label}") == F.col(f"c.{label}"))
    slices = ["year_from", "year_to", "s.service_desc", "s.vendor_desc"]

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(name).cast("double"), F.sum(f"{name}_n").cast("double"))

    return (
        choices.alias("s")
        .join(F.broadcast(cells.alias("c")), within, "left")
        .groupBy(*slices)
        .agg(
            F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("total_passenger").cast("long").alias("total_passenger"),
            mean("duration").alias("avg_trip_duration"),
            mean("fare").alias("avg_fare"),
            mean("total_passenger").alias("avg_total_passenger"),
            mean("km").alias("avg_trip_distance"),
        )
    )


def trips_by_month(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per (year, month) of pickup, listed in calendar order."""
    agg = by_calendar(star, slice_trips(star, sl), ["year", "month", "month_name"], [COUNT])
    return agg.select(
        "total_trips", year_month_label("year", "month_name").alias("year_month"), "month", "year"
    ).orderBy("year", "month")


def trips_by_weekday(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per weekday of pickup, Sunday (0) first."""
    agg = by_calendar(star, slice_trips(star, sl), ["day_of_week_name", "day_of_week"], [COUNT])
    return agg.select("total_trips", "day_of_week_name", "day_of_week").orderBy("day_of_week")


def trips_by_vendor(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per vendor label; ids sharing a label merge."""
    agg = by_label(star, slice_trips(star, sl), "dim_vendors", "vendor_key", ["vendor_desc"], [COUNT], how="inner")
    return agg.select("total_trips", "vendor_desc")


def extra_by_service(star: Star, sl: Slice = ALL) -> DataFrame:
    """Sum of the extra charge per service label."""
    agg = by_label(
        star,
        slice_trips(star, sl),
        "dim_services",
        "service_key",
        ["service_desc"],
        [Measure("total_extra", "sum", "extra")],
        how="inner",
    )
    return agg.select("total_extra", "service_desc")


def avg_duration_by_weekday(star: Star, sl: Slice = ALL) -> DataFrame:
    """Mean duration in minutes per weekday, rounded to two places."""
    agg = by_calendar(
        star,
        slice_trips(star, sl),
        ["day_of_week_name", "day_of_week"],
        [Measure("avg", "avg", "duration_trip")],
    )
    return agg.select(
        round_measure("avg").alias("avg_trip_duration_min"), "day_of_week_name", "day_of_week"
    ).orderBy("day_of_week")


def avg_distance_by_quarter(star: Star, sl: Slice = ALL) -> DataFrame:
    """Mean kilometres per (year, quarter), rounded to two places."""
    agg = by_calendar(star, slice_trips(star, sl), ["year", "quarter"], [Measure("avg", "avg", "trip_distance_km")])
    return agg.select(round_measure("avg").alias("avg_trip_distance_km"), "quarter", "year").orderBy(
        "year", "quarter"
    )


def trips_by_payment(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per payment label; a key missing from the dimension is a NULL group."""
    agg = by_label(star, slice_trips(star, sl), "dim_payments", "payment_key", ["payment_desc"], [COUNT])
    return agg.select("total_trips", "payment_desc")


def avg_amount_by_ratecode(star: Star, sl: Slice = ALL) -> DataFrame:
    """Unrounded mean total amount per rate code label."""
    agg = by_label(
        star,
        slice_trips(star, sl),
        "dim_ratecodes",
        "ratecode_key",
        ["ratecode_desc"],
        [Measure("avg_total_amount", "avg", "total_amount")],
    )
    return agg.select("avg_total_amount", "ratecode_desc")


def amount_by_year(star: Star, sl: Slice = ALL) -> DataFrame:
    """Total amount per calendar year of pickup."""
    agg = by_calendar(star, slice_trips(star, sl), ["year"], [Measure("total_amount", "sum", "total_amount")])
    return agg.select("total_amount", "year").orderBy("year")


def _top_zones(star: Star, sl: Slice, side: str, k: int) -> DataFrame:
    name = "pickup_zone" if side == "pu" else "dropoff_zone"
    agg = by_label(star, slice_trips(star, sl), f"dim_{side}_zones", f"{side}_zone_key", ["zone"], [COUNT])
    return top_k(agg.select("total_trips", F.col("zone").alias(name)), "total_trips", name, k)


def top_pickup_zones(star: Star, sl: Slice = ALL, k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with most trips, ties by name."""
    return _top_zones(star, sl, "pu", k)


def top_dropoff_zones(star: Star, sl: Slice = ALL, k: int = 5) -> DataFrame:
    """The ``k`` dropoff zone names with most trips, ties by name."""
    return _top_zones(star, sl, "do", k)


def trips_by_service_month(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per service label and pickup month, the lead monthly chart."""
    measures = [Measure("total_trip", "count")]
    per_day = slice_trips(star, sl).groupBy(
        F.col("pickup_datetime").cast("date").alias("date"), "service_key"
    ).agg(*_partial(measures))
    labelled = per_day.join(star.dim("dim_calendar", "date", "year", "month", "month_name"), "date").join(
        star.dim("dim_services", "service_key", "service_desc", distinct=True), "service_key"
    )
    out = labelled.groupBy("service_desc", "year", "month", "month_name").agg(*_final(measures))
    return out.select(
        "total_trip", "service_desc", year_month_label("year", "month_name").alias("year_month"), "month", "year"
    ).orderBy("year", "month", "service_desc")


# --- filter options --------------------------------------------------------------


def report_year_range(star: Star) -> DataFrame:
    """Every calendar year; the least and greatest are the default range."""
    return star.dims["dim_calendar"].select("year").distinct().orderBy("year")


def report_service_options(star: Star) -> DataFrame:
    return star.dims["dim_services"].select("service_desc").distinct()


def report_vendor_options(star: Star) -> DataFrame:
    return star.dims["dim_vendors"].select("vendor_desc").distinct()


# --- further views of the same star ----------------------------------------------


def payment_share(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per payment label with each label's percentage of all trips."""
    return share_of_total(trips_by_payment(star, sl), "total_trips")


def revenue_share_by_year(star: Star, sl: Slice = ALL) -> DataFrame:
    """Total amount per year with each year's percentage of the slice total."""
    return share_of_total(amount_by_year(star, sl), "total_amount").orderBy("year")


def monthly_revenue_by_service_vendor(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips, revenue and mean fare per month, service label and vendor label."""
    measures = [COUNT, Measure("total_amount", "sum", "total_amount"), Measure("avg_fare", "avg", "fare_amount")]
    per_day = slice_trips(star, sl).groupBy(
        F.col("pickup_datetime").cast("date").alias("date"), "service_key", "vendor_key"
    ).agg(*_partial(measures))
    labelled = (
        per_day.join(star.dim("dim_calendar", "date", "year", "month"), "date")
        .join(star.dim("dim_services", "service_key", "service_desc", distinct=True), "service_key")
        .join(star.dim("dim_vendors", "vendor_key", "vendor_desc", distinct=True), "vendor_key")
    )
    out = labelled.groupBy("year", "month", "service_desc", "vendor_desc").agg(*_final(measures))
    return out.select(
        "year", "month", "service_desc", "vendor_desc", "total_trips", "total_amount", "avg_fare"
    ).orderBy("year", "month", "service_desc", "vendor_desc")


def zone_pair_trip_counts(star: Star, sl: Slice = ALL) -> DataFrame:
    """Origin-destination matrix of zone names: trips and mean duration."""
    measures = [COUNT, Measure("avg_trip_duration", "avg", "duration_trip")]
    per_pair = slice_trips(star, sl).groupBy("pu_zone_key", "do_zone_key").agg(*_partial(measures))
    pu = star.dim("dim_pu_zones", "pu_zone_key", "zone", distinct=True).withColumnRenamed("zone", "pickup_zone")
    do = star.dim("dim_do_zones", "do_zone_key", "zone", distinct=True).withColumnRenamed("zone", "dropoff_zone")
    named = per_pair.join(pu, "pu_zone_key", "left").join(do, "do_zone_key", "left")
    return named.groupBy("pickup_zone", "dropoff_zone").agg(*_final(measures))


def trips_by_pickup_borough(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips and revenue per pickup borough; missing key or borough is NULL."""
    agg = by_label(
        star,
        slice_trips(star, sl),
        "dim_pu_zones",
        "pu_zone_key",
        ["borough"],
        [COUNT, Measure("total_amount", "sum", "total_amount")],
    )
    return agg.select("borough", "total_trips", "total_amount")


def weekend_trips_by_month(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips per (year, month) split by the calendar's weekend flag."""
    agg = by_calendar(star, slice_trips(star, sl), ["year", "month", "is_weekend"], [COUNT])
    return agg.select("year", "month", "is_weekend", "total_trips").orderBy("year", "month", "is_weekend")


def avg_tip_by_payment(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips, tip total and mean tip per payment label."""
    agg = by_label(
        star,
        slice_trips(star, sl),
        "dim_payments",
        "payment_key",
        ["payment_desc"],
        [COUNT, Measure("total_tip", "sum", "tip_amount"), Measure("avg_tip", "avg", "tip_amount")],
    )
    return agg.select("payment_desc", "total_trips", "total_tip", "avg_tip")


# --- approximate views -----------------------------------------------------------

# Relative rank error of the percentile sketches: 1 / accuracy.
PERCENTILE_ACCURACY = 10_000
# Size of the distinct-count sketch: 2^14 registers, a relative standard
# error of about 0.8 %.
DISTINCT_SKETCH_LG_K = 14


def approx_duration_quantiles_by_weekday(star: Star, sl: Slice = ALL) -> DataFrame:
    """Approximate median and 90th percentile of duration per weekday.

    The percentile sketch merges partial states, so each task sketches its
    own rows and only sketches are shuffled.
    """
    q = F.percentile_approx("duration_trip", [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = (
        slice_trips(star, sl)
        .where(F.col("duration_trip").isNotNull())
        .groupBy(day_of_week(F.col("pickup_datetime").cast("date")).alias("day_of_week"))
        .agg(q.alias("q"))
    )
    return agg.select(
        "day_of_week", F.col("q")[0].cast("long").alias("p50_duration"), F.col("q")[1].cast("long").alias("p90_duration")
    ).orderBy("day_of_week")


def approx_amount_quantiles_by_ratecode(star: Star, sl: Slice = ALL) -> DataFrame:
    """Approximate median and 95th percentile of total amount per rate code label.

    Labels can merge several codes and quantiles cannot be combined after the
    fact, so each row carries its label (a broadcast lookup) before sketching.
    """
    names = star.dim("dim_ratecodes", "ratecode_key", "ratecode_desc", distinct=True)
    q = F.percentile_approx("total_amount", [0.5, 0.95], PERCENTILE_ACCURACY)
    agg = (
        slice_trips(star, sl)
        .where(F.col("total_amount").isNotNull())
        .join(names, "ratecode_key", "left")
        .groupBy("ratecode_desc")
        .agg(q.alias("q"))
    )
    return agg.select("ratecode_desc", F.col("q")[0].alias("p50_amount"), F.col("q")[1].alias("p95_amount"))


def approx_distinct_zone_pairs_by_month(star: Star, sl: Slice = ALL) -> DataFrame:
    """Approximate distinct (pickup, dropoff) zone-key pairs per pickup month.

    Each task builds one HyperLogLog sketch per month; only the compact
    sketches are shuffled and merged.
    """
    # A 64-bit hash of the key pair feeds the sketch; collisions among a few
    # tens of thousands of pairs are negligible next to the sketch's error.
    pair = F.xxhash64("pu_zone_key", "do_zone_key")
    agg = (
        slice_trips(star, sl)
        .groupBy(
            F.year("pickup_datetime").cast("long").alias("year"), F.month("pickup_datetime").cast("long").alias("month")
        )
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(pair, DISTINCT_SKETCH_LG_K)).alias("distinct_pairs"))
    )
    return agg.select("year", "month", F.col("distinct_pairs").cast("long")).orderBy("year", "month")


def heavy_pickup_zones(star: Star, sl: Slice = ALL, min_share: float = 0.02) -> DataFrame:
    """Pickup zone names holding at least ``min_share`` of the slice's trips.

    Counts per zone key are reduced in every task before the shuffle and
    zone names are few, so exact counts cost no more than a sketch would;
    ``est_trips`` is therefore exact.
    """
    per_name = by_label(star, slice_trips(star, sl), "dim_pu_zones", "pu_zone_key", ["zone"], [COUNT])
    total = per_name.agg(F.sum("total_trips")).scalar()
    return per_name.where(F.col("total_trips") >= total * F.lit(min_share)).select(
        F.col("zone").alias("pickup_zone"), F.col("total_trips").alias("est_trips")
    )


# --- all dashboard reports in one pass ---------------------------------------------

_BUNDLE_MEASURES = [
    COUNT,
    Measure("total_amount", "sum", "total_amount"),
    Measure("total_extra", "sum", "extra"),
    Measure("total_passenger", "sum", "passenger_count"),
    Measure("avg_trip_duration", "avg", "duration_trip"),
    Measure("avg_fare", "avg", "fare_amount"),
    Measure("avg_total_passenger", "avg", "passenger_count"),
    Measure("avg_trip_distance", "avg", "trip_distance_km"),
    Measure("avg_total_amount", "avg", "total_amount"),
]

# Grouping sets of the bundle: every dashboard report regroups one of them.
_BUNDLE_SETS = {
    "date_service": ("date", "service_key"),
    "vendor": ("vendor_key",),
    "payment": ("payment_key",),
    "ratecode": ("ratecode_key",),
    "pu_zone": ("pu_zone_key",),
    "do_zone": ("do_zone_key",),
    "all": (),
}

BUNDLE_COLUMNS = ("report", "year", "quarter", "month", "day_of_week", "label", "measure", "value")


def report_bundle(star: Star, sl: Slice = ALL, k: int = 5) -> DataFrame:
    """The thirteen dashboard reports from a single scan of the fact.

    One grouping-sets aggregate reduces the fact to per-date-and-service,
    per-key and total partial measures; that small result is checkpointed to
    the session's checkpoint folder and every report is derived from it.
    Output is long: one row per report, group and measure.
    """
    cols = ["date", "service_key", "vendor_key", "payment_key", "ratecode_key", "pu_zone_key", "do_zone_key"]
    fact = slice_trips(star, sl).withColumn("date", F.col("pickup_datetime").cast("date"))
    sets = [[F.col(c) for c in s] for s in _BUNDLE_SETS.values()]
    agg = fact.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        *_partial(_BUNDLE_MEASURES), F.grouping_id().alias("gid")
    )
    gids = {}
    for name, s in _BUNDLE_SETS.items():
        gids[name] = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
    session_work_root(fact.sparkSession)
    agg = agg.checkpoint()

    def part(name: str) -> DataFrame:
        return agg.where(F.col("gid") == gids[name])

    cal = star.dim("dim_calendar", "date", "year", "quarter", "month", "month_name", "day_of_week", "day_of_week_name")
    by_date = part("date_service").join(cal, "date")
    services = star.dim("dim_services", "service_key", "service_desc", distinct=True)

    def regroup(df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]) -> DataFrame:
        return df.groupBy(*keys).agg(*_final(measures))

    def labelled(name: str, dim: str, key: str, label: str, how: str = "left") -> DataFrame:
        return part(name).join(star.dim(dim, key, label, distinct=True), key, how).withColumnRenamed(label, "label")

    def emit(report: str, df: DataFrame, measures: Sequence[str], **keys: Column) -> DataFrame:
        key_cols = {c: keys.get(c, F.lit(None)) for c in ("year", "quarter", "month", "day_of_week", "label")}
        pairs = F.array(
            *[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]
        )
        return df.select(
            F.lit(report).alias("report"),
            key_cols["year"].cast("long").alias("year"),
            key_cols["quarter"].cast("long").alias("quarter"),
            key_cols["month"].cast("long").alias("month"),
            key_cols["day_of_week"].cast("long").alias("day_of_week"),
            key_cols["label"].cast("string").alias("label"),
            F.inline(pairs),
        )

    totals = regroup(part("all"), [], _BUNDLE_MEASURES)
    by_month = regroup(by_date, ["year", "month", "month_name"], [COUNT])
    by_weekday = regroup(by_date, ["day_of_week", "day_of_week_name"], [COUNT, Measure("avg_trip_duration", "avg", None)])
    by_quarter = regroup(by_date, ["year", "quarter"], [Measure("avg_trip_distance", "avg", None)])
    by_year = regroup(by_date, ["year"], [Measure("total_amount", "sum", None)])
    by_service_month = regroup(
        by_date.join(services, "service_key"), ["service_desc", "year", "month", "month_name"], [COUNT]
    )
    by_vendor = regroup(labelled("vendor", "dim_vendors", "vendor_key", "vendor_desc", "inner"), ["label"], [COUNT])
    by_service = regroup(
        part("date_service").join(services, "service_key").withColumnRenamed("service_desc", "label"),
        ["label"],
        [Measure("total_extra", "sum", None)],
    )
    by_payment = regroup(labelled("payment", "dim_payments", "payment_key", "payment_desc"), ["label"], [COUNT])
    by_ratecode = regroup(
        labelled("ratecode", "dim_ratecodes", "ratecode_key", "ratecode_desc"),
        ["label"],
        [Measure("avg_total_amount", "avg", None)],
    )
    top_pu = top_k(regroup(labelled("pu_zone", "dim_pu_zones", "pu_zone_key", "zone"), ["label"], [COUNT]),
                   "total_trips", "label", k)
    top_do = top_k(regroup(labelled("do_zone", "dim_do_zones", "do_zone_key", "zone"), ["label"], [COUNT]),
                   "total_trips", "label", k)
    ym = year_month_label("year", "month_name")
    parts = [
        emit("trip_totals", totals, [m.name for m in _BUNDLE_MEASURES if m.name not in ("total_extra", "avg_total_amount")]),
        emit("trips_by_month", by_month, ["total_trips"], year=F.col("year"), month=F.col("month"), label=ym),
        emit("trips_by_weekday", by_weekday, ["total_trips"], day_of_week=F.col("day_of_week"),
             label=F.col("day_of_week_name")),
        emit("trips_by_vendor", by_vendor, ["total_trips"], label=F.col("label")),
        emit("extra_by_service", by_service, ["total_extra"], label=F.col("label")),
        emit("avg_duration_by_weekday", by_weekday.withColumn("avg_trip_duration", round_measure("avg_trip_duration")),
             ["avg_trip_duration"], day_of_week=F.col("day_of_week"), label=F.col("day_of_week_name")),
        emit("avg_distance_by_quarter", by_quarter.withColumn("avg_trip_distance", round_measure("avg_trip_distance")),
             ["avg_trip_distance"], year=F.col("year"), quarter=F.col("quarter")),
        emit("trips_by_payment", by_payment, ["total_trips"], label=F.col("label")),
        emit("avg_amount_by_ratecode", by_ratecode, ["avg_total_amount"], label=F.col("label")),
        emit("amount_by_year", by_year, ["total_amount"], year=F.col("year")),
        emit("top_pickup_zones", top_pu, ["total_trips"], label=F.col("label")),
        emit("top_dropoff_zones", top_do, ["total_trips"], label=F.col("label")),
        emit("trips_by_service_month", by_service_month, ["total_trips"], year=F.col("year"), month=F.col("month"),
             label=F.concat_ws(" ", F.col("service_desc"), ym)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- further views added beyond the dashboard --------------------------------------


def trips_by_pickup_hour(star: Star, sl: Slice = ALL) -> DataFrame:
    """Trips and mean duration per weekday and hour of pickup, for staffing views.

    The fact is reduced to one row per (date, hour) before the calendar
    supplies the weekday.
    """
    measures = [COUNT, Measure("avg_trip_duration", "avg", "duration_trip")]
    per_hour = slice_trips(star, sl).groupBy(
        F.col("pickup_datetime").cast("date").alias("date"), F.hour("pickup_datetime").cast("long").alias("hour")
    ).agg(*_partial(measures))
    cal = star.dim("dim_calendar", "date", "day_of_week", "day_of_week_name")
    out = per_hour.join(cal, "date").groupBy("day_of_week", "day_of_week_name", "hour").agg(*_final(measures))
    return out.select("day_of_week", "day_of_week_name", "hour", "total_trips", "avg_trip_duration").orderBy(
        "day_of_week", "hour"
    )


# Service zone of the pickup-zone dimension that marks airports.
AIRPORT_SERVICE_ZONE = "Airports"


def airport_pickup_share_by_month(star: Star, sl: Slice = ALL) -> DataFrame:
    """Per pickup month: all trips, trips picked up in an airport zone, and their share.

    Trips are counted per (date, pickup zone key) first; the zone dimension
    then tells which keys are airports.
    """
    per_zone = slice_trips(star, sl).groupBy(
        F.col("pickup_datetime").cast("date").alias("date"), "pu_zone_key"
    ).agg(F.count(F.lit(1)).alias("n"))
    airports = (
        star.dim("dim_pu_zones", "pu_zone_key", "service_zone", distinct=True)
        .where(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
        .select("pu_zone_key", F.lit(True).alias("airport"))
        .distinct()
    )
    cal = star.dim("dim_calendar", "date", "year", "month")
    out = (
        per_zone.join(airports, "pu_zone_key", "left")
        .join(cal, "date")
        .groupBy("year", "month")
        .agg(
            F.sum("n").cast("long").alias("total_trips"),
            F.coalesce(F.sum(F.when(F.col("airport"), F.col("n"))), F.lit(0)).cast("long").alias("airport_trips"),
        )
    )
    return out.select(
        "year",
        "month",
        "total_trips",
        "airport_trips",
        (F.lit(100.0) * F.col("airport_trips") / F.col("total_trips")).alias("airport_share_pct"),
    ).orderBy("year", "month")


def fare_per_km_by_ratecode(star: Star, sl: Slice = ALL) -> DataFrame:
    """Fare per kilometre per rate code label, over trips with a positive distance.

    Kilometres and fares are summed per rate code key first; labels that
    several codes share merge before the ratio is taken.
    """
    measures = [COUNT, Measure("total_km", "sum", "trip_distance_km"), Measure("total_fare", "sum", "fare_amount")]
    moving = slice_trips(star, sl).where(F.col("trip_distance_km") > 0)
    agg = by_label(star, moving, "dim_ratecodes", "ratecode_key", ["ratecode_desc"], measures)
    return agg.select(
        "ratecode_desc",
        "total_trips",
        "total_km",
        "total_fare",
        F.try_divide(F.col("total_fare"), F.col("total_km")).alias("fare_per_km"),
    )
