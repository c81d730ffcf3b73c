"""Column expressions shared by the staging, star and report layers.

Every function returns a native Spark ``Column`` so that it stays inside
whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.labels import LABELS

ColumnOrName = Column | str

# Miles to kilometres. A negative distance is scaled by a tenth of the factor,
# a long-standing quirk of the trip model that reports depend on.
KM_PER_MILE = 1.609344
NEGATIVE_KM_PER_MILE = 0.1609344

# Text form of a timestamp inside a hashed key.
KEY_TIMESTAMP_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``-``, NULL as ''.

    ``concat_ws`` alone would skip NULLs and so shift the other values; the
    ``coalesce`` keeps every position.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def timestamp_key_text(c: ColumnOrName) -> Column:
    """A timestamp as 'YYYY-MM-DD HH:MM:SS' for hashing.

    The text is cut from the value as it stands. Formatting a time without a
    zone would move it into the session's zone first, where hours that the
    clock skips fall together with others.
    """
    return F.substring(_col(c).cast("string"), 1, KEY_TIMESTAMP_LENGTH)


def round_measure(c: ColumnOrName, places: int = 2) -> Column:
    """Round a double as ``round(x * 10^p) / 10^p``, halves away from zero.

    Scaling first makes the rounding act on the binary value, so a mean of
    1.005 (stored as 1.00499...) gives 1.0, as SQL engines that round doubles
    natively do; ``F.round(x, 2)`` would give 1.01.
    """
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def miles_to_km(
    c: ColumnOrName,
    factor: float = KM_PER_MILE,
    negative_factor: float = NEGATIVE_KM_PER_MILE,
) -> Column:
    """Kilometres, rounded to two places; zero or NULL miles give NULL."""
    c = _col(c)
    return F.when(c < 0, round_measure(c * F.lit(negative_factor))).when(
        c > 0, round_measure(c * F.lit(factor))
    )


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``; may be negative.

    10:00:59 to 10:01:00 counts one minute, 10:00:00 to 10:00:59 none. Works
    on wall-clock parts, so zone-less times are never shifted by a
    daylight-saving gap.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    hours = (F.hour(e) - F.hour(s)).cast("long")
    minutes = (F.minute(e) - F.minute(s)).cast("long")
    return days * F.lit(1440) + hours * F.lit(60) + minutes


def day_of_week(date: ColumnOrName) -> Column:
    """Weekday number with Sunday 0 and Saturday 6."""
    return (F.dayofweek(_col(date)) - F.lit(1)).cast("long")


def date_parts(date: ColumnOrName) -> dict[str, Column]:
    """Calendar attributes of a date, in calendar-dimension column order."""
    d = _col(date)
    return {
        "year": F.year(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
        "month": F.month(d).cast("long"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("long"),
        "day_of_week": day_of_week(d),
        "day_of_week_name": F.date_format(d, "EEEE"),
    }


# Weekday numbers (Sunday 0) the calendar flags as weekend. The trip model
# tests for 6 or 7, so only Saturday qualifies; pass (0, 6) for the usual
# Saturday-and-Sunday weekend.
WEEKEND_DAYS = (6, 7)


def weekend_flags(
    weekday: ColumnOrName, weekend: Iterable[int] = WEEKEND_DAYS
) -> dict[str, Column]:
    """``is_weekend`` and its negation ``is_weekday`` from a weekday number."""
    flag = _col(weekday).isin(list(weekend))
    return {"is_weekend": flag, "is_weekday": ~flag}


def year_month_label(year: ColumnOrName, month_name: ColumnOrName) -> Column:
    """Label such as '2023.January'."""
    return F.concat(_col(year).cast("string"), F.lit("."), _col(month_name))


def decode_label(c: ColumnOrName, domain: str) -> Column:
    """Code to label in one of the domains of ``LABELS``.

    Codes outside the table, and NULL, take the domain's fallback.
    """
    spec: Mapping = LABELS[domain]
    c = _col(c)
    expr = None
    for code, label in spec["codes"].items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = spec["fallback"]
    return expr.otherwise(F.lit(fallback).cast("string"))


def year_range_filter(
    ts: ColumnOrName, year_from: int | None, year_to: int | None
) -> Column | None:
    """Range predicate on a timestamp for years [year_from, year_to].

    Written as a range on the raw column, not ``year(ts)``, so that Parquet
    can skip row groups on it.
    """
    ts = _col(ts)
    conds = []
    if year_from is not None:
        conds.append(ts >= F.make_timestamp_ntz(F.lit(year_from), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    if year_to is not None:
        conds.append(ts < F.make_timestamp_ntz(F.lit(year_to + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
