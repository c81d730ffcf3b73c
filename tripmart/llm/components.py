"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """Smallest id reachable from every linked id: (id, component).

    ``links`` has two id columns, ``a`` and ``b``; null ids and self links are
    ignored, and ids without links do not appear. Each pass points every id
    and its neighbours at the smallest id among them, first over all
    neighbours, then over the smaller ones only; distances shrink
    geometrically, so a few passes suffice even for long chains. Ids with very
    many links only meet aggregates and joins whose large partitions the
    adaptive planner splits. No link reaches the driver, only two totals.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = work.store(edges, "edges0")
    seen, step = None, 0
    while True:
        total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == seen or total[0] == 0:
            break
        seen, step = total, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _point_down(both, edges=both, only_larger=True)
        edges = work.store(edges, f"large{step}")
        edges = work.store(_point_down(edges, edges=edges, only_larger=False), f"edges{step}")
        work.release(f"large{step}", f"edges{step - 1}")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def _point_down(neighbours: DataFrame, edges: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each id, and the id itself, to the smallest of them."""
    least = neighbours.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    moved = edges.join(least, "a")
    if only_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.select("a", F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = least.select("a", F.col("low").alias("b"))
    return moved.unionByName(own).where("a <> b").distinct()
