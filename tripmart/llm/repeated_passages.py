"""Removal of long repeated passages by prefix doubling over byte positions.

Every position gets a rank for the string that starts there. Ranks of strings
of length 2h come from the pair of ranks at a position and h bytes further on,
at growing offsets, until the strings are ``LENGTH`` bytes long. Ranks are
64-bit names derived from the pair alone, so documents are ranked without
seeing one another, and Spark then groups equal ranks to find what repeats.
Positions whose string is unique drop out as early as possible:

1. Each window of ``LENGTH`` bytes is filed under the ``ANCHOR``-byte string
   of lowest rank inside it. Neighbouring windows mostly share that string and
   form one run; equal windows always share it. Runs whose anchor occurs once
   in the corpus are settled: nothing in them repeats.
2. Runs that are equal as a whole repeat as a whole.
3. Only where equal anchors lie in different surroundings, at the edges of
   copied passages, are single windows ranked at full length and compared,
   each only with windows filed under the same anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.textbytes import byte_codes, mix, slices
from tripmart.llm.workspace import Workspace
from tripmart.operators.relational import broadcast_if_small

LENGTH = 400
ANCHOR = 128
# Longest stretch of one text ranked at once; places within it fit into the low bits of a sort key.
STRETCH = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
# A run is stored as start * RUN + its number of windows, which is at most LENGTH - ANCHOR + 1.
RUN = 1024


def _double(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Ranks of strings ``offset`` bytes longer, from pairs of ranks ``offset`` bytes apart."""
    pair = ranks[: len(ranks) - offset] * np.uint64(0x9FB21C651E98DF25 + 2 * offset)
    pair += ranks[offset:]
    pair ^= pair >> np.uint64(32)
    return pair


def _ranks(data: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranks of the ``ANCHOR``-byte and the ``LENGTH``-byte strings at each position."""
    ranks, size, anchors = codes[data], 1, None
    while size < LENGTH:
        offset = min(size, LENGTH - size)
        ranks, size = _double(ranks, offset), size + offset
        if size == ANCHOR:
            anchors = ranks
    return anchors, ranks


def _lowest(anchors: np.ndarray) -> np.ndarray:
    """For each window, the place of the lowest-ranked anchor inside it (the leftmost of equals)."""
    low = (mix(anchors) & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    size, width = 1, LENGTH - ANCHOR + 1
    while size < width:
        step = min(size, width - size)
        low, size = np.minimum(low[: len(low) - step], low[step:]), size + step
    return (low & _PLACE).astype(np.int64)


def _stretches(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of texts; a very long text comes in overlapping parts: (row, bytes before, bytes, offsets)."""
    for first, _, data, offsets in slices(texts):
        if len(data) <= STRETCH:
            yield first, 0, data, offsets
        else:
            for start in range(0, len(data) - LENGTH + 1, STRETCH):
                part = data[start : start + STRETCH + LENGTH - 1]
                yield first, start, part, np.array([0, len(part)])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = byte_codes(fold_case=False)
    for batch in batches:
        for first, before, data, offsets in _stretches(batch["text"]):
            if len(data) < LENGTH:
                continue
            anchors, ranks = _ranks(data, codes)
            lowest = _lowest(anchors)
            starts = np.arange(len(ranks))
            row = np.searchsorted(offsets, starts, side="right") - 1
            starts = starts[starts + LENGTH <= offsets[row + 1]]
            if not len(starts):
                continue
            row, lowest = row[starts], lowest[starts]
            new = np.flatnonzero(np.r_[True, (lowest[1:] != lowest[:-1]) | (row[1:] != row[:-1])])
            last = np.r_[new[1:], len(starts)] - 1
            count = last - new + 1
            row, low, high = row[new], starts[new], starts[last]
            lead = (lowest[new] - low).astype(np.uint64) * np.uint64(RUN) + count.astype(np.uint64)
            whole = mix(ranks[low] * np.uint64(0xD6E8FEB86659FD93) + mix(ranks[high] + lead))
            run = (low - offsets[row] + before) * RUN + count
            key = batch.select(["doc_id", "text_key"]).take(pa.array(row + first))
            yield pa.RecordBatch.from_arrays(
                [*key.columns, pa.array(run), pa.array(anchors[lowest[new]].view(np.int64)), pa.array(whole.view(np.int64))],
                names=["doc_id", "text_key", "run", "anchor", "whole"],
            )


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank every window of the listed runs of each text."""
    codes = byte_codes(fold_case=False)
    for batch in batches:
        lists = batch["runs"].to_pylist()
        for first, before, data, offsets in _stretches(batch["text"]):
            if len(data) < LENGTH:
                continue
            _, ranks = _ranks(data, codes)
            rows, places, copies, anchors = [], [], [], []
            for row in range(len(offsets) - 1):
                for item in lists[first + row]:
                    start, count = divmod(item["run"], RUN)
                    if before <= start < before + STRETCH:
                        places.append(np.arange(start, start + count))
                        rows.append(np.full(count, row))
                        copies.append(np.full(count, min(item["copies"], 2)))
                        anchors.append(np.full(count, item["anchor"]))
            if not rows:
                continue
            row, place, copies = np.concatenate(rows), np.concatenate(places), np.concatenate(copies)
            at = place - before + offsets[row]
            key = batch.select(["doc_id", "text_key"]).take(pa.array(row + first))
            yield pa.RecordBatch.from_arrays(
                [*key.columns, pa.array(place * RUN + 1), pa.array(np.concatenate(anchors)), pa.array(ranks[at].view(np.int64)), pa.array(copies)],
                names=["doc_id", "text_key", "run", "anchor", "window", "copies"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated windows into spans and take their bytes out."""
    for batch in batches:
        spans, kept = [], []
        for text, runs in zip(batch["text"], batch["runs"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            start, count = np.divmod(np.sort(runs.values.to_numpy()), RUN)
            end = np.maximum.accumulate(start + count - 1 + LENGTH)
            new = np.r_[True, start[1:] > end[:-1]]
            start, end = start[new], end[np.r_[np.flatnonzero(new)[1:], len(end)] - 1]
            gone = np.zeros(len(data) + 1, np.int8)
            gone[start] += 1
            gone[end] -= 1
            kept.append(data[np.cumsum(gone[:-1], dtype=np.int8) == 0].tobytes())
            spans.append([{"start": int(s), "end": int(e)} for s, e in zip(start, end)])
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text"], pa.array(spans, kind), pa.array(kept, pa.binary())],
            names=["doc_id", "text", "removed", "kept"],
        )


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_key"] == b["text_key"])


def _with_runs(texts: DataFrame, runs: DataFrame, item: Column) -> DataFrame:
    """The texts that have runs, each with the list of them; a list is bounded by its text's length."""
    lists = runs.groupBy("doc_id", "text_key").agg(F.collect_list(item).alias("runs"))
    ids = broadcast_if_small(runs.select("doc_id", "text_key").distinct())
    texts = texts.join(ids, _same_text(texts, ids), "left_semi")
    return texts.join(lists, _same_text(texts, lists)).select(texts["doc_id"], texts["text_key"], "text", "runs")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Take out every byte covered by a 400-byte string that also starts elsewhere.

    Returns (doc_id, text, removed, kept) for every input row: ``removed``
    lists the maximal removed runs as byte offsets, end exclusive, and
    ``kept`` holds the remaining UTF-8 bytes. "Elsewhere" is any other place
    of the input, the same document included; overlapping occurrences count,
    and matches never cross documents. A row that occurs twice repeats itself
    and loses all it has if it is long enough. A null text counts as empty;
    null ids are allowed; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    key = "doc_id long, text_key long, run long"
    runs = work.store(texts.mapInArrow(_runs, f"{key}, anchor long, whole long"), "runs")

    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.min("whole").alias("x"), F.max("whole").alias("y"))
    anchors = work.store(anchors.where("n > 1").select("anchor", (F.col("x") < F.col("y")).alias("mixed")), "anchors")
    again = work.store(runs.join(anchors, "anchor"), "again")
    work.release("runs")

    mixed = again.where("mixed")
    first = F.min(F.struct("doc_id", "text_key", "run")).alias("first")
    wholes = work.store(mixed.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), first), "wholes")
    copied = mixed.join(wholes.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
    item = F.struct("run", "copies", "anchor")
    edges = _with_runs(texts, wholes.select("first.*", "copies", "anchor"), item).dropDuplicates(["doc_id", "text_key"])
    windows = work.store(edges.mapInArrow(_windows, f"{key}, anchor long, window long, copies long"), "windows")
    copies = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("n"))
    twice = work.store(copies.where("n > 1").select("anchor", "window"), "twice")

    parts = ["doc_id", "text_key", "run"]
    repeated = again.where("not mixed").select(*parts).unionByName(copied.select(*parts))
    repeated = repeated.unionByName(windows.where("copies = 1").join(twice, ["anchor", "window"]).select(*parts))
    repeated = work.store(repeated, "repeated")
    work.release("anchors", "again", "wholes", "windows", "twice")

    cut = _with_runs(texts, repeated, F.col("run")).mapInArrow(
        _cut, "doc_id long, text string, removed array<struct<start: long, end: long>>, kept binary"
    )
    ids = broadcast_if_small(repeated.select("doc_id", "text_key").distinct())
    whole = texts.join(ids, _same_text(texts, ids), "left_anti")
    none = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return cut.unionByName(
        whole.select("doc_id", "text", none.alias("removed"), F.encode("text", "UTF-8").alias("kept"))
    )


def passage_summary(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and the SHA-256 digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return remove_repeated_passages(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
