"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions and laid out along several Hilbert
curves, each with its own projection and shift. Cutting a curve into blocks by
key ranges puts vectors that lie close together into the same or the next
block, so each query is first compared with its block and the neighbouring
ones on every curve.

In data that forms clusters, this finds nearly all neighbours. Where vectors
are spread evenly over many dimensions, no short stretch of any curve does. So
the nearest found so far only set a bar: every further block whose centre and
radius allow a vector above the bar of a group of queries is compared with
that group as well, in blocks, and the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.workspace import Workspace

CURVES = 3
PROJECTED = 6
BITS = 8
# Vectors of a block, and queries compared with a block together.
BLOCK = 2048


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each cell (a row of coordinates below 2**bits) along the Hilbert curve.

    From the highest bit down, coordinates are reflected and exchanged so that
    each sub-cube is entered where the one before was left; a Gray code then
    numbers them.
    """
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (x[i] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            keys = keys << 1 | (x[i] >> level) & 1
    return keys


def _curve_keys(size: int):
    """Add the keys of every curve; the last bits tell vectors of one cell apart."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch.vector.to_numpy()).astype(np.float64)
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            apart = batch.id.to_numpy() * 40503 & 0x3FFF
            keys = []
            for curve in range(CURVES):
                draw = np.random.default_rng(curve)
                axes, _ = np.linalg.qr(draw.standard_normal((size, size)))
                flat = unit @ axes[:, :PROJECTED]
                cells = (flat + 1 + draw.uniform(0, 0.25, flat.shape[1])) / 2.25 * (1 << BITS)
                keys.append(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1)) << 14 | apart)
            yield batch.assign(keys=list(np.stack(keys, axis=1)))

    return add


def _blocks(cuts: list[np.ndarray]):
    """Replace the keys by the number of the block on every curve."""

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = np.stack(batch["keys"].to_numpy()) if len(batch) else np.zeros((0, CURVES))
            numbers = np.stack([np.searchsorted(cut, keys[:, c]) for c, cut in enumerate(cuts)], axis=1)
            yield batch.drop(columns="keys").assign(blocks=list(numbers))

    return number


def _compare(k: int):
    """Compare queries with a block of vectors: the ``k`` best of the block per query that reach its bar."""

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query": [], "member": [], "score": []})
        left, right = (np.stack(rows.vector.to_numpy()).astype(np.float64) for rows in (queries, block))
        rough = left @ right.T
        keep = min(k, len(block))
        bar = np.partition(rough, len(block) - keep, axis=1)[:, len(block) - keep]
        row, column = np.nonzero(rough >= np.maximum(bar, queries.bar.to_numpy())[:, None] - 1e-9)
        # Summed place by place, so that a pair has the same score wherever it is compared.
        score = np.zeros(len(row))
        for place in range(left.shape[1]):
            score += left[row, place] * right[column, place]
        return pd.DataFrame({"query": queries.id.to_numpy()[row], "member": block.id.to_numpy()[column], "score": score})

    return compare


def _compare_groups(queries: DataFrame, members: DataFrame, key: list[str], k: int) -> DataFrame:
    members = members.select(*[F.col(c).alias(c) for c in members.columns])  # both sides may come from one table
    return queries.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(
        _compare(k), "query long, member long, score double"
    )


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "member")
    return scores.distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)


def _ball(rows: DataFrame, key: str, size: int, *more: Column) -> DataFrame:
    """Centre of each group's vectors and the distance that reaches them all."""
    centre = F.array(*[F.avg(F.col("vector")[i]) for i in range(size)]).alias("centre")
    centres = rows.groupBy(key).agg(centre, *more)
    return rows.select(key, "vector").join(centres, key).groupBy(key).agg(
        F.max(_length(F.zip_with("vector", "centre", lambda a, b: a - b))).alias("radius"),
        *[F.first(c).alias(c) for c in centres.columns if c != key],
    )


def _dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def _length(a: Column | str) -> Column:
    return F.sqrt(_dot(a, a))


def _reachable(queries: DataFrame, members: DataFrame, size: int, blocks: int) -> DataFrame:
    """Pairs (pack, block) where some vector of the block may reach the bar of a query of the pack.

    Every pack meets every block here, a few numbers each, not their vectors.
    """
    packs = _ball(queries, "pack", size, F.min("bar").alias("bar")).select(
        "pack", "bar", F.col("centre").alias("from"), F.col("radius").alias("around")
    )
    pairs = packs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    pairs = pairs.join(_ball(members, "block", size), "block")
    most = _dot("from", "centre") + _length("from") * F.col("radius") + F.col("around") * (_length("centre") + F.col("radius"))
    return pairs.where(most >= F.col("bar") - 1e-6).select("pack", "block")


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of each query: (query_id, rank, vec_id, score).

    Queries are the rows of (vec_id, embedding) whose id is divisible by
    ``every``. The measure is the inner product in double precision; ties go
    to the smaller id. Vectors that are null or zero, hold a null or a
    non-finite component, or differ in length from most others take no part.
    Rows that share an id count as one, with the smallest vector. Equal
    vectors are compared once, for the smallest ids that have them.
    """
    work = Workspace(vectors.sparkSession, "neighbours")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where("vec_id is not null").where(finite & F.exists("embedding", lambda v: v != 0))
    usable = usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("vector"))
    usable = work.store(usable, "usable")
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    usable = usable.where(F.size("vector") == size)

    # Of equal vectors only the k + 1 smallest ids can be among a query's nearest.
    first = Window.partitionBy("vector").orderBy("vec_id")
    few = usable.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    distinct = few.groupBy("vector").agg(F.min("vec_id").alias("id"), F.collect_list("vec_id").alias("ids"))
    fields = "vector array<float>, id long, ids array<long>"
    distinct = work.store(distinct.mapInPandas(_curve_keys(size), f"{fields}, keys array<long>"), "distinct")

    blocks = max(1, -(-distinct.count() // BLOCK))
    shares = [n / blocks for n in range(1, blocks)] or [0.5]
    cuts = distinct.agg(*[F.percentile_approx(F.col("keys")[c], shares, 10_000) for c in range(CURVES)]).first()
    cuts = [np.array((cut or [0]) if blocks > 1 else []) for cut in cuts]
    placed = work.store(distinct.mapInPandas(_blocks(cuts), f"{fields}, blocks array<int>"), "placed")

    asked = usable.where(F.col("vec_id") % every == 0).join(placed.select("vector", "id"), "vector")
    asked = work.store(asked.select(F.col("vec_id").alias("query_id"), "id"), "asked")
    queries = placed.join(asked.select("id").distinct(), "id").select("id", "vector", "blocks")

    along = placed.select("id", "vector", F.posexplode("blocks").alias("curve", "block"))
    near = queries.select("id", "vector", F.lit(float("-inf")).alias("bar"), F.posexplode("blocks").alias("curve", "own"))
    near = near.withColumn("block", F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1))).drop("own")
    found = work.store(_best(_compare_groups(near, along, ["curve", "block"], k + 1), k + 1), "found")

    bars = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).otherwise(float("-inf")).alias("bar"))
    packs = max(1, -(-asked.count() // BLOCK))
    members = placed.select("id", "vector", F.col("blocks")[0].alias("block"))
    pack = F.floor(F.col("blocks")[0] * packs / blocks).cast("int")
    queries = queries.join(bars, F.col("id") == F.col("query")).select("id", "vector", "bar", pack.alias("pack"))
    pairs = work.store(_reachable(queries, members, size, blocks), "pairs")
    rest = _compare_groups(queries.join(pairs, "pack"), members.join(pairs, "block"), ["pack", "block"], k + 1)
    nearest = _best(found.select("query", "member", "score").unionByName(rest), k + 1)

    ids = placed.select(F.col("id").alias("member"), F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    listed = nearest.select("query", "member", "score").join(ids, "member").withColumn("n", F.row_number().over(order))
    listed = work.store(listed.where(F.col("n") <= k + 1).select(F.col("query").alias("id"), "vec_id", "score"), "listed")
    others = asked.join(listed, "id").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return others.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
