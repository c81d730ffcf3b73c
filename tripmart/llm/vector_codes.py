"""Short codes for vectors: each is cut into parts, and each part is replaced by the nearest entry of a codebook.

All arithmetic is on whole numbers, so a code does not depend on how rows are
dealt to tasks. Codebooks are small (at most ``ENTRIES`` entries for each of
``PARTS`` parts) and travel with the tasks; the vectors stay where they are.

A task looks up the nearest entry through a coarse grid. The first time a part
falls into a grid cell, the least and greatest distance from each entry to the
cell's box is taken. An entry whose least distance exceeds another entry's
greatest one can never be the nearest there. The remaining entries are
remembered for the cell, and only those are compared with the parts in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.vectors import common_size, is_usable, whole_steps
from tripmart.llm.workspace import Workspace
from tripmart.operators.relational import broadcast_if_small

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Cells remembered for one part before its memory starts anew.
MAX_CELLS = 50_000


class CellMemory:
    """Nearest entries of one part's codebook, by grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        spread = entries.max(axis=0) - entries.min(axis=0)
        self.side = max(1, int(spread.max()) // 8)
        self.known: dict[bytes, np.ndarray] = {}

    def _undominated(self, cells: np.ndarray) -> list[np.ndarray]:
        """Entries that can be the nearest somewhere in each cell's box, lowest index first."""
        low = cells[:, None, :] * self.side
        high = low + self.side - 1
        below, above = low - self.entries, self.entries - high
        least = np.square(np.maximum(0, np.maximum(below, above))).sum(axis=2)
        most = np.square(np.maximum(np.abs(below), np.abs(above))).sum(axis=2)
        return [np.flatnonzero(row) for row in least <= most.min(axis=1, keepdims=True)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry (the lowest of equally near ones) and its squared distance, for each row."""
        cells = np.ascontiguousarray(parts // self.side)
        keys = cells.view(np.dtype((np.void, cells.itemsize * cells.shape[1]))).ravel()
        names, first, cell = np.unique(keys, return_index=True, return_inverse=True)
        names = [name.tobytes() for name in names]
        if len(self.known) > MAX_CELLS:
            self.known.clear()
        new = [k for k, name in enumerate(names) if name not in self.known]
        for lo in range(0, len(new), 1024):
            some = new[lo : lo + 1024]
            for k, found in zip(some, self._undominated(cells[first[some]])):
                self.known[names[k]] = found
        choices = [self.known[name] for name in names]
        count = np.array([len(c) for c in choices])
        start = np.cumsum(count) - count
        flat = np.concatenate(choices)
        best = np.full(len(parts), np.iinfo(np.int64).max)
        index = np.zeros(len(parts), np.int64)
        rows = np.arange(len(parts))
        for k in range(int(count.max())):
            rows = rows[count[cell[rows]] > k]
            entry = flat[start[cell[rows]] + k]
            distance = np.square(parts[rows] - self.entries[entry]).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], index[rows[closer]] = distance[closer], entry[closer]
        return index, best


def _parts(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Vectors of a batch as (row, part, place) in whole steps."""
    flat = batch[column].flatten().to_numpy(zero_copy_only=False)
    return whole_steps(flat).reshape(len(batch), PARTS, -1)


def _sums(codebooks: np.ndarray):
    """Add up the parts that each codebook entry is nearest to, within a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memories = [CellMemory(entries) for entries in codebooks]
        totals, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            if not len(batch):
                continue
            vectors = _parts(batch, "embedding")
            for part, memory in enumerate(memories):
                index, _ = memory.nearest(vectors[:, part])
                np.add.at(totals[part], index, vectors[:, part])
                counts[part] += np.bincount(index, minlength=len(counts[part]))
        part, entry = np.nonzero(counts)
        places = codebooks.shape[2]
        columns = [np.repeat(part, places), np.repeat(entry, places), np.tile(np.arange(places), len(part))]
        columns += [totals[part, entry].ravel(), np.repeat(counts[part, entry], places)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "place", "total", "n"])

    return add


def _codes(codebooks: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memories = [CellMemory(entries) for entries in codebooks]
        for batch in batches:
            if not len(batch):
                continue
            vectors = _parts(batch, "embedding")
            index, error = zip(*[memory.nearest(vectors[:, part]) for part, memory in enumerate(memories)])
            code = [row.tobytes().hex() for row in np.stack(index, axis=1).astype(np.uint8)]
            columns = [batch["vec_id"], batch["label"], pa.array(code), pa.array(np.sum(error, axis=0), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    return encode


def fit_codebooks(rows: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) of usable vectors of one length, in whole steps.

    They start as the parts of the vectors with the smallest ids. In every
    round, each entry becomes the mean, rounded down, of all parts nearest to
    it; an entry that is nearest to none stays. Tasks send one sum per entry
    and place, so what reaches the driver does not grow with the table.
    """
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(ENTRIES).collect()
    books = whole_steps(np.array([r.embedding for r in first])).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = np.ascontiguousarray(books)
        sums = rows.select("embedding").mapInArrow(_sums(books), "part long, entry long, place long, total long, n long")
        sums = sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        books = books.copy()
        for r in sums.collect():
            books[r.part, r.entry, r.place] = r.total // r.n
    return np.ascontiguousarray(books)


def encode_vectors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Code and squared error of usable vectors of the codebooks' length: (vec_id, label, code, error)."""
    label = rows.schema["label"].dataType.simpleString()
    rows = rows.select("vec_id", "label", "embedding")
    return rows.mapInArrow(_codes(codebooks), f"vec_id long, label {label}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Learn codebooks from all vectors and encode them: (vec_id, code, error, label_error, codebooks_sha256).

    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance to the coded vector in whole steps, and ``label_error`` its sum
    over rows of the same label (rows without a label together).
    Rows whose vector is null or empty, holds a null, a non-finite component
    or one beyond 2**18, or differs in length from most others take no part;
    nor do vectors that cannot be cut into equal parts. Each other row, repeated
    ones included, gives one row. Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "vector-codes")
    schema = "vec_id long, code string, error long, label_error long, codebooks_sha256 string"
    rows = vectors.where(is_usable()).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    size = common_size(rows, parts=PARTS)
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == size)
    codebooks = fit_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = work.store(encode_vectors(rows, codebooks), "coded")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(errors), F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
