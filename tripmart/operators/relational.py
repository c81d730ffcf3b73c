"""Relational building blocks: joins to dimensions, aggregates, top-k, merges.

Where one Spark call is the whole operator the callers use it directly; these
helpers exist where the operator carries a decision (a size check before a
broadcast, the empty-list rule of a filter, a whole-group merge).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rows a join side may hold to be broadcast. Every dimension of the trip
# star is bounded by its code domain or by the calendar (a few hundred to a
# few tens of thousands of rows); anything larger falls back to a shuffle join.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking its row count.

    ``known_rows`` skips the count when the caller already knows it (for a
    stored table it is written alongside). Beyond the bound the side is left to
    Spark's planner, which shuffles both sides instead.
    """
    rows = known_rows if known_rows is not None else df.count()
    return F.broadcast(df) if rows <= max_rows else df


def observed_members(lookup: DataFrame, used: DataFrame, on: Column | str) -> DataFrame:
    """Lookup rows whose key some other row uses: a semi join.

    ``used`` is reduced to its distinct keys first; the lookup side keeps
    every row, repeats included.
    """
    return lookup.join(used.distinct(), on, "left_semi")


def aggregate_total(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """One row of measures over the whole input (count 0 and NULLs when empty)."""
    return df.agg(*[c.alias(name) for name, c in measures.items()])


def share_of_total(df: DataFrame, measure: str, name: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column total, unrounded.

    The total is a scalar subquery (one value computed by its own small
    aggregate), so the rows never meet in one task and nothing is joined.
    A zero or NULL total gives a NULL share.
    """
    total = df.agg(F.sum(measure).cast("double")).scalar()
    return df.withColumn(name, F.when(total != 0, F.lit(100.0) * F.col(measure).cast("double") / total))


def top_k(df: DataFrame, measure: str, label: str, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest measure, ties broken by label, NULL last.

    Planned as a take-ordered: each task keeps its own best ``k`` and only
    those meet at the end.
    """
    return df.orderBy(F.col(measure).desc(), F.col(label).asc_nulls_last()).limit(k)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows of a table, for a quick look."""
    return df.limit(n)


def union_feeds(*feeds: DataFrame) -> DataFrame:
    """UNION ALL of frames with the same columns, matched by name."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out


def rows_without_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is absent from ``batch``."""
    # The adaptive planner measures the distinct batch keys once they are
    # computed: a small set is broadcast; a large one is shuffled, where a
    # stored key holding a large share of rows has its partition split.
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    return target.join(batch_keys, key, "left_anti").select(*target.columns)


def upsert_by_key(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is absent from ``batch``, plus all of ``batch``.

    Whole key groups are replaced: a key held by several target rows loses
    all of them, and every batch row is kept.
    """
    return rows_without_keys(target, batch, key).unionByName(batch.select(*target.columns))
