"""Hard negatives: rows of other labels that score nearly as high against an anchor as its positives do.

Rows are packed into blocks that hold their components dimension by dimension,
and anchors into packs. Each pack meets each block in one task, so neither the
rows nor the anchors are ever held as a whole.

For one anchor, a block's dimensions are read in descending order of the
anchor's own components. After some of them, the least and greatest amounts
that the others can still add bound every row's score. Rows that can no longer
count are dropped, and the next dimensions are read for the remaining ones only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.vectors import common_size, is_usable, whole_steps
from tripmart.llm.workspace import Workspace

POSITIVES = 5
NEGATIVES = 5
# Least score of a negative, in percent of the positive's.
LEAST_PCT = 80
BLOCK_ROWS = 8192
PACK_ROWS = 256
# Dimensions read between two looks at the bounds.
STRIDE = 8

_BLOCK = "ids binary, labels binary, steps binary, scores binary"


def _blocks(rows_per_block: int, size: int):
    """Pack rows (id, label, vector, scores) into blocks whose matrix holds one dimension after the other."""

    def packed(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, labels, steps, scores = (np.concatenate(p) for p in zip(*parts))
        columns = [ids, labels, np.ascontiguousarray(steps.T).astype(np.int32), scores]
        names = ["ids", "labels", "steps", "scores"]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for lo in range(0, len(batch), rows_per_block):
                part = batch.slice(lo, rows_per_block)
                steps = whole_steps(part["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, size)
                if held + len(part) > rows_per_block:
                    yield packed(waiting)
                    waiting, held = [], 0
                scores = part["scores"].flatten().to_numpy()
                waiting.append((part["id"].to_numpy(), part["label"].to_numpy(), steps, scores))
                held += len(part)
        if waiting:
            yield packed(waiting)

    return pack


def _scan(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, wanted: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stay ``wanted`` to the end, and their scores.

    ``wanted(least, most)`` tells which rows can still count, from the bounds of their scores.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([columns.min(axis=1), columns.max(axis=1)])[:, order] * anchor[order]
    # What the dimensions from each place of the order on can add, at least and at most.
    least = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    most = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
    score = np.zeros(len(rows), np.int64)
    for place, dimension in enumerate(order, 1):
        score += anchor[dimension] * columns[dimension, rows]
        if place % STRIDE == 0 or place == len(order):
            keep = wanted(score + least[place], score + most[place])
            rows, score = rows[keep], score[keep]
            if not len(rows):
                break
    return rows, score


def _kth(values: np.ndarray, k: int) -> int:
    """The k-th largest value, or the least possible one where there are fewer."""
    return np.partition(values, len(values) - k)[len(values) - k] if len(values) >= k else np.iinfo(np.int64).min


def _best_of(k: int) -> Callable:
    """Rows that can be among the ``k`` highest scores."""
    return lambda least, most: most >= _kth(least, k)


def _best_within(windows: list[tuple[int, int]], k: int) -> Callable:
    """Rows that can be among the ``k`` highest scores of one of the windows."""

    def wanted(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        keep = np.zeros(len(least), bool)
        for low, high in windows:
            inside = (least >= low) & (most <= high)
            keep |= (most >= max(low, _kth(least[inside], k))) & (least <= high)
        return keep

    return wanted


def _windows(positive_scores: np.ndarray, least_pct: int) -> list[tuple[int, int]]:
    """Lowest and highest score of a negative for each different positive score; none where no score fits."""
    spans = {(-(-least_pct * int(s) // 100), int(s)) for s in positive_scores}
    return sorted(span for span in spans if span[0] <= span[1])


def _pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Unpack anchors and block: anchor ids, labels and vectors, then row ids, labels and columns."""
    for row in range(len(batch)):
        out = []
        for side in ("anchor_", ""):
            ids, labels = (np.frombuffer(batch[f"{side}{name}"][row].as_buffer(), np.int64) for name in ("ids", "labels"))
            steps = np.frombuffer(batch[f"{side}steps"][row].as_buffer(), np.int32).reshape(-1, len(ids))
            out += [ids, labels, steps.astype(np.int64)]
        yield out


def _batch(rows: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = np.concatenate([np.zeros((0, len(names)), np.int64), *rows])
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns.T], names)


def _positives(k: int):
    """The ``k`` highest rows of the anchor's label in a block, for each anchor of a pack."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor_ids, anchor_labels, anchors, ids, labels, columns in _pairs(batch):
                found = []
                for place, anchor in enumerate(anchor_ids):
                    rows = np.flatnonzero((labels == anchor_labels[place]) & (ids != anchor))
                    rows, score = _scan(anchors[:, place], columns, rows, _best_of(k))
                    found.append(np.stack([np.full(len(rows), anchor), ids[rows], score], axis=1))
                yield _batch(found, ["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, least_pct: int):
    """The ``k`` highest rows of another label within each positive's window, for each anchor of a pack."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = batch["anchor_scores"]
            for pair, (anchor_ids, anchor_labels, anchors, ids, labels, columns) in enumerate(_pairs(batch)):
                positives = np.frombuffer(scores[pair].as_buffer(), np.int64).reshape(len(anchor_ids), -1)
                found = []
                for place, anchor in enumerate(anchor_ids):
                    windows = _windows(positives[place][positives[place] >= 0], least_pct)
                    if not windows:
                        continue
                    rows = np.flatnonzero(labels != anchor_labels[place])
                    rows, score = _scan(anchors[:, place], columns, rows, _best_within(windows, k))
                    for low, high in windows:
                        inside = np.flatnonzero((score >= low) & (score <= high))
                        top = inside[np.lexsort((ids[rows[inside]], -score[inside]))][:k]
                        block = [np.full(len(top), anchor), np.full(len(top), high), ids[rows[top]], score[top]]
                        found.append(np.stack(block, axis=1))
                yield _batch(found, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    return search


def _ranked(rows: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _meet(packs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Every pack of anchors with every block of rows: the anchors are a stated query set against the whole table."""
    return blocks.crossJoin(packs.select(*[F.col(c).alias(f"anchor_{c}") for c in packs.columns]))


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least_pct: int = LEAST_PCT
) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` holds (vec_id, embedding, label); ``is_anchor`` is a condition
    on ``vec_id``. The score of a row is its inner product with the anchor, in
    whole steps of 1/256 per component. An anchor's positives are its
    ``positives`` highest other rows of the same label. For each of them, the
    ``negatives`` highest rows of another label are returned whose score is at
    most the positive's and at least ``least_pct`` percent of it. Ties go to
    the smaller id.

    Rows without an id, label or vector, and rows whose vector holds a null, a
    non-finite component or one beyond 2**18, or differs in length from most
    others, take no part. Rows that share an id count as one: the one with the
    smallest label, then vector. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = vectors.where(is_usable()).where("vec_id is not null and label is not null")
    low = F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector"))).alias("low")
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(low)
    rows = work.store(rows.select("vec_id", "low.*"), "rows")
    size = common_size(rows, "vector")
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == size)
    none = F.array().cast("array<long>").alias("scores")
    members, anchors = (
        some.select(F.col("vec_id").alias("id"), "label", "vector", none) for some in (rows, rows.where(is_anchor))
    )
    blocks = work.store(members.mapInArrow(_blocks(BLOCK_ROWS, size), _BLOCK), "blocks")
    packs = work.store(anchors.mapInArrow(_blocks(PACK_ROWS, size), _BLOCK), "packs")
    found = _meet(packs, blocks).mapInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    top = work.store(_ranked(found, ["anchor_id"], "positive_score", "positive_id", positives), "positives")

    # Anchors once more, each with the scores of its positives, filled up to the same number.
    filled = F.slice(F.concat(F.collect_list("positive_score"), F.array_repeat(F.lit(-1).cast("long"), positives)), 1, positives)
    scores = top.groupBy(F.col("anchor_id").alias("id")).agg(filled.alias("scores"))
    scored = anchors.drop("scores").join(scores, "id").select("id", "label", "vector", "scores")
    scored = work.store(scored.mapInArrow(_blocks(PACK_ROWS, size), _BLOCK), "scored")
    found = _meet(scored, blocks).mapInArrow(
        _negatives(negatives, least_pct), "anchor_id long, positive_score long, negative_id long, negative_score long"
    )
    hard = work.store(_ranked(found, ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives), "negatives")
    return top.drop("rank").join(hard, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
