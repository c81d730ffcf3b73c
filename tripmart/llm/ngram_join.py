"""Exact join of documents whose sets of five-word shingles are alike.

Texts with equal sets form one class. The classes then go through four steps,
each on fewer rows, and none loses a link:

1. *Alone.* Of two sets that are alike, either lacks only a small share of the
   other. All shingles whose hash lies in the lowest ``SEEN`` part of the hash
   space are counted; a class too many of whose shingles occur nowhere else is
   linked with nothing.
2. *Tiles.* The remaining sets are ordered from rare shingles to common ones.
   Two alike sets share a shingle among the first few of that order. Sets that
   meet in one form a tile, sorted by size, so that each is compared only with
   the band of sizes that are close enough.
3. *Signatures.* Each set carries a bitmap with one hashed bit per shingle. Two
   bitmaps differ in no more bits than their sets do in shingles, so the count
   of differing bits bounds the overlap from above.
4. Pairs within the bound are confirmed on the full sets, as sorted arrays.

Groups of many alike texts would make a pair of every two members. So each set
is first compared with one other only, the likeliest of those that head its
tiles. Members joined by that are not compared with one another again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.textbytes import mix, shingle_sets
from tripmart.llm.workspace import Workspace

THRESHOLD_PCT = 80
# Share of the hash space whose shingles are counted to find texts alike to no other.
SEEN = 0.4
# 64-bit words of a signature.
WORDS = 16
# Rows of a tile that are compared in one task; larger tiles are cut into a grid of this side.
TILE_ROWS = 4096
# Rows that tasks of small tiles are filled up to.
TASK_ROWS = 50_000


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]), pa.int64()))


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each text's set, and its shingles in the lowest part of the hash space."""
    end = np.uint64(int(SEEN * 2**64))
    for batch in batches:
        sizes, one, two, low = [], [], [], []
        for values in shingle_sets(batch["text"]):
            sizes.append(len(values))
            one.append(np.add.reduce(values).view(np.int64))
            two.append(np.bitwise_xor.reduce(mix(values)).view(np.int64))
            low.append(values[: np.searchsorted(values, end)].view(np.int64).copy())
        columns = [batch["doc_id"], *(pa.array(c, pa.int64()) for c in (sizes, one, two)), _lists(low)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "one", "two", "low"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The full set of each text, sorted, and its signature."""
    for batch in batches:
        for lo in range(0, len(batch), 512):
            part = batch.slice(lo, 512)
            sets = [values.view(np.int64) for values in shingle_sets(part["text"])]
            bits = np.zeros((len(sets), WORDS * 64), np.uint8)
            for row, values in enumerate(sets):
                values.sort()
                bits[row, values & (WORDS * 64 - 1)] = 1
            marks = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], _lists(sets), marks], names=["id", "shingles", "marks"])


def _marks(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint64).reshape(-1, WORDS)


def _may_be_alike(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether signatures allow two sets of together ``sizes`` shingles to be alike, and the bits in which they differ."""
    differing = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
    return differing * (100 + threshold_pct) <= sizes * (100 - threshold_pct), differing


def _bounded(threshold_pct: int):
    """Drop pairs (a, b, sizes, x, y) whose signatures differ too much; tell the others' differing bits."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (_marks(batch[side].to_pylist()) for side in ("x", "y"))
            keep, differing = _may_be_alike(x, y, batch["sizes"].to_numpy(), threshold_pct)
            columns = [batch["a"], batch["b"], pa.array(differing)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "differing"]).filter(pa.array(keep))

    return check


def _tile_pairs(threshold_pct: int):
    """Pairs of different groups that meet in the tiles of one task and may be alike.

    Rows are sorted by tile and size. Each is compared with the next one, then
    with the one after that, and so on, until the sizes differ too much.
    """

    def compare(table: pa.Table) -> pa.Table:
        tile = table["tile"].to_numpy()
        side, n = table["side"].to_numpy(), table["n"].to_numpy()
        order = np.lexsort((n, tile))
        tile, side, n = tile[order], side[order], n[order]
        ids, group = table["id"].to_numpy()[order], table["group"].to_numpy()[order]
        marks = _marks(table["marks"].to_pylist())[order]
        found = [np.zeros((0, 2), np.int64)]
        rows, step = np.arange(len(tile)), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < len(tile)]
            after = rows + step
            rows = rows[(tile[rows] == tile[after]) & (n[rows] * 100 >= n[after] * threshold_pct)]
            after = rows + step
            # In a tile of a grid off its diagonal, only rows of different sides are compared.
            apart = (group[rows] != group[after]) & ((side[rows] != side[after]) | (side[rows] < 0))
            x, y = rows[apart], after[apart]
            keep, _ = _may_be_alike(marks[x], marks[y], n[x] + n[y], threshold_pct)
            found.append(np.stack([ids[x[keep]], ids[y[keep]]], axis=1))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return compare


def _alike(threshold_pct: int):
    """Keep pairs (a, b, x, y) whose sorted sets share enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for row in range(len(batch)):
                x, y = (batch[side][row].values.to_numpy() for side in ("x", "y"))
                if len(x) > len(y):
                    x, y = y, x
                place = np.searchsorted(y, x)
                place[place == len(y)] = 0
                shared = int((y[place] == x).sum())
                keep[row] = 100 * shared >= threshold_pct * (len(x) + len(y) - shared)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))

    return check


def _confirm(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_alike(threshold_pct), "a long, b long")


def _candidates(classes: DataFrame, threshold_pct: int) -> DataFrame:
    """Ids of classes that can be alike to another: few enough of their counted shingles occur nowhere else."""
    values = classes.select("id", F.explode("low").alias("value"))
    once = values.groupBy("value").agg(F.count("*").alias("sets"), F.min("id").alias("id")).where("sets = 1")
    own = once.groupBy("id").agg(F.count("*").alias("own"))
    most = F.col("n") * (100 - threshold_pct)
    return classes.select("id", "n").join(own, "id", "left").where(F.coalesce("own", F.lit(0)) * 100 <= most).select("id")


def _meetings(sets: DataFrame, threshold_pct: int, work: Workspace) -> DataFrame:
    """(value, id, n, place): the shingles by which each set must meet all alike ones.

    ``place`` counts the set's shingles before it in the order from rare to
    common, where those found in one set only come first.
    """
    values = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    shared = work.store(values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1"), "shared")
    order = F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("order")
    sets = values.join(shared, "value").groupBy("id", "n").agg(order).withColumn("alone", F.col("n") - F.size("order"))
    first = F.floor(F.col("n") * (100 - threshold_pct) / 100).cast("int") + 1 - F.col("alone")
    sets = sets.withColumn("first", first).where("first > 0")
    found = sets.select("id", "n", "alone", F.posexplode(F.slice("order", F.lit(1), F.col("first"))))
    return found.select(F.col("col.value").alias("value"), "id", "n", (F.col("alone") + F.col("pos")).alias("place"))


def _likeliest(meetings: DataFrame, marks: DataFrame, threshold_pct: int, work: Workspace) -> DataFrame:
    """One pair (a, b) per set: with the one among the heads of its tiles whose signature differs least.

    The head of a tile has the fewest shingles of its own, so it is the most typical member.
    """
    heads = meetings.groupBy("value").agg(F.min(F.struct("place", "id", "n")).alias("head"), F.count("*").alias("m"))
    heads = heads.where("m > 1").select("value", F.col("head.id").alias("b"), F.col("head.n").alias("other"))
    near = F.least("n", "other") * 100 >= F.greatest("n", "other") * threshold_pct
    pairs = meetings.join(heads, "value").where((F.col("id") != F.col("b")) & near)
    pairs = work.store(pairs.select(F.col("id").alias("a"), "b", (F.col("n") + F.col("other")).alias("sizes")).distinct(), "heads")
    pairs = pairs.join(marks.select(F.col("id").alias("a"), F.col("marks").alias("x")), "a")
    pairs = pairs.join(marks.select(F.col("id").alias("b"), F.col("marks").alias("y")), "b")
    bounded = pairs.mapInArrow(_bounded(threshold_pct), "a long, b long, differing long")
    best = bounded.groupBy("a").agg(F.min(F.struct("differing", "b")).alias("best"))
    return best.select("a", F.col("best.b").alias("b"))


def _remaining(meetings: DataFrame, marks: DataFrame, groups: DataFrame, threshold_pct: int, work: Workspace) -> DataFrame:
    """Pairs (a, b) of different groups that share a tile and may be alike."""
    placed = meetings.join(groups.select("id", F.col("component").alias("group")), "id", "left")
    placed = work.store(placed.withColumn("group", F.coalesce("group", "id")).drop("place"), "placed")
    tiles = placed.groupBy("value").agg(F.min("group").alias("x"), F.max("group").alias("y"), F.count("*").alias("m"))
    tiles = work.store(tiles.where("x < y").select("value", F.ceil(F.col("m") / TILE_ROWS).alias("cuts"), "m"), "tiles")
    tasks = int((tiles.agg(F.sum("m")).first()[0] or 0) // TASK_ROWS + 1)
    rows = placed.join(tiles.drop("m"), "value").join(marks, "id")
    # A tile above the size is cut into a grid: every row goes to one row and one column of it.
    own = F.pmod(F.xxhash64("id"), F.col("cuts")).cast("long")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)))
    cell = F.xxhash64("value", F.least("own", "other"), F.greatest("own", "other"))
    side = F.when(F.col("own") == F.col("other"), F.lit(-1).cast("long")).otherwise(F.col("own"))
    rows = rows.select(cell.alias("tile"), side.alias("side"), "id", "n", "group", "marks", "cuts")
    task = F.when(F.col("cuts") > 1, F.col("tile")).otherwise(F.pmod("tile", F.lit(tasks)))
    pairs = rows.withColumn("task", task).drop("cuts").groupBy("task").applyInArrow(_tile_pairs(threshold_pct), "a long, b long")
    return pairs.distinct()


def join_similar(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT) -> DataFrame:
    """Group documents linked by alike texts: (doc_id, n_shingles, component_id, class_id).

    A text's set holds its distinct five-word shingles, with A-Z lower-cased;
    a text of fewer words is one shingle. Two documents are linked when 100
    times their sets' intersection is at least ``threshold_pct`` (50 to 100)
    times the union. ``component_id`` is the smallest ``doc_id`` reachable over
    links, ``class_id`` the smallest one with an equal set.

    A text that is null or holds no word has an empty set and is linked with
    nothing. Every input row gives one row, repeated ones included; a row
    without an id is linked with nothing and has neither component nor class.
    Of rows that share an id but not the text, all keep their own size and
    class. Other columns are ignored.
    """
    if not 50 <= threshold_pct <= 100:
        raise ValueError(f"threshold_pct must lie between 50 and 100, not at {threshold_pct}")
    work = Workspace(docs.sparkSession, "ngram-join")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = docs.mapInArrow(_profiles, "doc_id long, n long, one long, two long, low array<long>")
    profiles = work.store(profiles, "profiles")
    same = ["n", "one", "two"]
    classes = profiles.where("n > 0 and doc_id is not null").groupBy(*same).agg(F.min(F.struct("doc_id", "low")).alias("first"))
    classes = work.store(classes.select(*same, F.col("first.doc_id").alias("id"), F.col("first.low").alias("low")), "classes")

    candidates = work.store(_candidates(classes, threshold_pct).withColumnRenamed("id", "doc_id"), "candidates")
    texts = docs.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = work.store(texts.mapInArrow(_sets, "id long, shingles array<long>, marks binary"), "sets")
    marks = sets.select("id", "marks")
    meetings = work.store(_meetings(sets, threshold_pct, work), "meetings")

    first = _confirm(_likeliest(meetings, marks, threshold_pct, work), sets, threshold_pct)
    groups = work.store(connected_components(work.store(first, "first"), work), "groups")
    rest = _confirm(work.store(_remaining(meetings, marks, groups, threshold_pct, work), "rest"), sets, threshold_pct)
    links = groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(rest)
    components = connected_components(work.store(links, "links"), work)

    found = classes.drop("low").join(components, "id", "left")
    found = work.store(found.select(*same, F.col("id").alias("class_id"), F.coalesce("component", "id").alias("component_id")), "found")
    work.release("classes", "candidates", "sets", "shared", "meetings", "heads", "placed", "tiles", "groups", "rest", "links")
    linked = F.col("doc_id").isNotNull()
    return profiles.drop("low").join(found, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(linked, F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.when(linked, F.coalesce("class_id", "doc_id")).alias("class_id"),
    )
