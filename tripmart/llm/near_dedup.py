"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

A document's set holds the hashes of its distinct five-word shingles, all
from one hash function. The work runs in four steps, each on fewer rows:

1. The ``SKETCH`` smallest hashes of every set are its bottom-k sketch.
   Documents with equal sets form a class, which one member represents.
2. Inverted lists of the retained values show how much of each sketch occurs
   in other documents. A set that is 85 % alike to another shares about as
   much of its sketch; one that shares far less than the threshold is linked
   with nothing.
3. For the rest, full sets are ordered rarest value first. Two alike sets
   must meet within the first few values of that order, so only those enter
   the inverted lists, where common passages hardly ever appear. In each list
   one document, the one that met it earliest, is compared with all others;
   after joining what this links, only members of different components are
   still compared with one another. No pair within a settled group is made.
4. Union sketches estimate each candidate's similarity; those near the
   threshold or above are confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.textbytes import shingle_sets
from tripmart.llm.workspace import Workspace
from tripmart.operators.relational import broadcast_if_small

SKETCH = 64
THRESHOLD_PCT = 85


def _least_estimate(threshold_pct: int) -> int:
    """Lowest estimate, in percent, that a sketch gives of sets at the threshold: seven standard errors below it."""
    return int(threshold_pct - 7 * (threshold_pct * (100 - threshold_pct) / SKETCH) ** 0.5)


def _arrays(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    flat = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def _signed(values: np.ndarray) -> np.ndarray:
    return np.sort(values.view(np.int64))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, kept, one, two = [], [], [], []
        for values in shingle_sets(batch["text"]):
            values = _signed(values)
            sizes.append(len(values))
            kept.append(values[:SKETCH].copy())  # a view would hold on to the whole set
            one.append(np.add.reduce(values))
            two.append(np.bitwise_xor.reduce(values * np.int64(0x1B873593) ^ (values >> np.int64(29))))
        columns = [batch["doc_id"], pa.array(sizes, pa.int64()), _arrays(kept)]
        columns += [pa.array(one, pa.int64()), pa.array(two, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "kept", "sum", "xor"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lo in range(0, len(batch), 512):
            part = batch.slice(lo, 512)
            sets = _arrays([_signed(v) for v in shingle_sets(part["text"])])
            yield pa.RecordBatch.from_arrays([part["doc_id"], sets], names=["id", "shingles"])


def _needed(a: Column, b: Column, threshold_pct: int) -> Column:
    """Least intersection of two sets of sizes ``a`` and ``b`` that are similar enough, times 100 + threshold."""
    return (a + b) * F.lit(threshold_pct)


def _may_link(a: str, b: str, threshold_pct: int) -> Column:
    """Whether two sets that first meet at these places of their orders can still be similar enough."""
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.place"), F.col(f"{b}.n") - F.col(f"{b}.place"))
    return rest * F.lit(100 + threshold_pct) >= _needed(F.col(f"{a}.n"), F.col(f"{b}.n"), threshold_pct)


def _confirm(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """The pairs (a, b) that are similar enough: by union sketch first, then on full sets."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    low_x, low_y = F.slice("x", 1, SKETCH), F.slice("y", 1, SKETCH)
    union = F.slice(F.array_sort(F.array_union(low_x, low_y)), 1, SKETCH)
    alike = F.size(F.array_intersect(F.array_intersect(union, low_x), low_y)) * 100
    both = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(alike >= F.size(union) * _least_estimate(threshold_pct))
        .where(both * (100 + threshold_pct) >= _needed(F.size("x"), F.size("y"), threshold_pct))
        .select("a", "b")
    )


def _meeting_lists(sets: DataFrame, work: Workspace, threshold_pct: int) -> DataFrame:
    """Inverted lists (value, id, n, place) of the values in which similar sets must meet.

    Values found in one set only come first in a set's order, then the others
    from rare to common. Similar sets share a value among the first
    ``n - ceil(threshold * n) + 1``.
    """
    values = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    shared = work.store(values.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1"), "shared_values")
    ordered = (
        values.join(shared, "value")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("sets", "value"))).alias("order"))
        .withColumn("alone", F.col("n") - F.size("order"))
        .withColumn("first", F.floor(F.col("n") * (100 - threshold_pct) / 100).cast("int") + 1 - F.col("alone"))
        .where("first > 0")
    )
    return ordered.select("id", "n", "alone", F.posexplode(F.slice("order", F.lit(1), F.col("first")))).select(
        F.col("col.value").alias("value"), "id", "n", (F.col("alone") + F.col("pos")).alias("place")
    )


def near_duplicates(docs: DataFrame, threshold_pct: int = THRESHOLD_PCT) -> DataFrame:
    """Group documents linked by similar text: (doc_id, n_shingles, component_id, kept).

    Two documents are linked when 100 times the size of their sets'
    intersection is at least ``threshold_pct`` (50 to 100) times that of the
    union. ``component_id`` is the smallest ``doc_id`` reachable over links;
    that document is ``kept``.
    Texts that are null or hold no word have an empty set and are linked with
    nothing. A text of fewer than five words is one shingle. Every input row
    gives one row, repeated rows included; a row without an id is linked with
    nothing, has no component and is kept. Other columns are ignored.
    """
    if not 50 <= threshold_pct <= 100:
        raise ValueError(f"threshold_pct must lie between 50 and 100, not at {threshold_pct}")
    work = Workspace(docs.sparkSession, "near-dedup")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = work.store(
        docs.mapInArrow(_sketches, "doc_id long, n long, kept array<long>, sum long, xor long"), "sketches"
    )
    same = ["n", "sum", "xor"]
    linked = sketches.where("n > 0 and doc_id is not null")
    classes = work.store(linked.groupBy(*same).agg(F.min(F.struct("doc_id", "kept")).alias("low")), "classes")
    classes = classes.select(*same, F.col("low.doc_id").alias("id"), F.col("low.kept").alias("kept"))

    retained = classes.select("id", F.size("kept").alias("k"), F.explode("kept").alias("value"))
    lists = work.store(retained.groupBy("value").agg(F.count("*").alias("sets")).where("sets > 1").select("value"), "lists")
    share = min(33, _least_estimate(threshold_pct))
    overlapping = retained.join(lists, "value").groupBy("id", "k").count().where(f"100 * count >= {share} * k").select("id")
    overlapping = work.store(overlapping, "overlapping")

    texts = docs.join(broadcast_if_small(overlapping.withColumnRenamed("id", "doc_id")), "doc_id", "left_semi")
    sets = work.store(texts.dropDuplicates(["doc_id"]).mapInArrow(_full_sets, "id long, shingles array<long>"), "sets")
    members = work.store(_meeting_lists(sets, work, threshold_pct), "members")

    earliest = members.groupBy("value").agg(F.min(F.struct("place", "id", "n")).alias("first"), F.count("*").alias("m"))
    earliest = work.store(earliest.where("m > 1").select("value", "first.*"), "earliest")
    stars = (
        members.alias("m")
        .join(earliest.alias("e"), "value")
        .where((F.col("m.id") != F.col("e.id")) & _may_link("m", "e", threshold_pct))
        .select(F.col("m.id").alias("a"), F.col("e.id").alias("b"))
        .distinct()
    )
    star_links = work.store(_confirm(stars, sets, threshold_pct), "star_links")
    joined = work.store(connected_components(star_links, work), "joined")

    placed = members.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = work.store(placed, "placed")
    open_lists = placed.groupBy("value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    open_members = work.store(placed.join(open_lists.select("value"), "value"), "open_members")
    across = (
        open_members.alias("p")
        .join(open_members.alias("q"), "value")
        .where((F.col("p.component") < F.col("q.component")) & _may_link("p", "q", threshold_pct))
        .select(F.col("p.id").alias("a"), F.col("q.id").alias("b"))
        .distinct()
    )
    more = _confirm(across, sets, threshold_pct)
    links = joined.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)
    groups = connected_components(links, work).withColumnRenamed("component", "group")

    found = classes.drop("kept").join(groups, "id", "left").select(*same, F.coalesce("group", "id").alias("component_id"))
    found = work.store(found, "found")
    work.release("classes", "lists", "overlapping", "sets", "shared_values", "members", "placed", "open_members")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.drop("kept").join(found, same, "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
