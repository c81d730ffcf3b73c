"""Document fingerprints that tell how much of two texts is alike.

Every ``WINDOW``-byte window of a text has an entropy. Entropies that few
windows of the corpus have mark improbable, telling windows; common ones mark
ordinary prose, which says little. Texts of all sizes are read alike: as if
zero bytes stood before them, every byte ends a window, so even a short text has
several. Among neighbouring windows the least probable is selected, and the
strings selected go into a chain of small Bloom filters, ``PER_FILTER`` to each.
The likeness of two fingerprints compares filters at near places of their chains
bit by bit, against the overlap that chance alone would give.

Long texts are read piece by piece: a fingerprint takes about 14 bytes of memory
per byte of text, and time grows with the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.textbytes import byte_codes, mix, slices

WINDOW = 32
# One window is chosen in each stretch of so many.
STRETCH = 16
FILTER_BITS = 2048
HASHES = 5
PER_FILTER = 128
# Filters are compared within their own and both neighbouring blocks of so many, about 250 KB of text each.
BLOCK = 256
# Windows looked at together.
PIECE = 1 << 17
# Steps of entropy from none to the most that a window can hold.
LEVELS = 1024

_GROWTH = np.zeros(WINDOW + 1)
_GROWTH[1:] = np.arange(1, WINDOW + 1) * np.log2(np.arange(1, WINDOW + 1))
_GAIN = np.rint(np.diff(_GROWTH) * (1 << 20)).astype(np.int64)
_FULL = int(_GAIN.sum())


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level (0 to LEVELS - 1) of the window that starts at each byte.

    The sum of c * log(c) over a window's byte counts changes by a table entry
    when a byte enters or leaves, so one running sum serves all windows.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)  # equal bytes among the WINDOW - 1 on either side
    for step in range(1, WINDOW):
        same = (data[step:] == data[:-step]).view(np.uint8)
        before[step:] += same
        after[:-step] += same
    change = _GAIN[before]
    # A byte enters a window that still holds the one WINDOW - 1 places back, after the oldest has left.
    change[WINDOW:] -= _GAIN[after[: n - WINDOW]]
    total = np.cumsum(change)[WINDOW - 1 :]
    return np.minimum((_FULL - total) * LEVELS // _FULL, LEVELS - 1)


def _led_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts laid end to end, each after zero bytes, so that each of its bytes ends a window.

    Returns the bytes, the place of each text's first window, and for each
    window whether it runs on into the next text.
    """
    texts = [data[lo:hi] for lo, hi in zip(offsets[:-1], offsets[1:])]
    led = np.frombuffer(bytes(WINDOW - 1).join([b"", *texts]), np.uint8)
    starts = offsets[:-1] + np.arange(len(texts)) * (WINDOW - 1)
    across = np.zeros(len(led) - WINDOW + 1, bool)
    across[starts[1:, None] - np.arange(1, WINDOW)] = True
    return led, starts, across


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(LEVELS, np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch["text"]):
            led, _, across = _led_in(data, offsets)
            for first in range(0, len(across), PIECE):
                levels = entropy_levels(led[first : first + PIECE + WINDOW - 1])
                counts += np.bincount(levels[~across[first : first + PIECE]], minlength=LEVELS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(LEVELS)), pa.array(counts)], names=["level", "windows"])


def window_rarity(docs: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy level: LEVELS counts, whatever the input."""
    counts = docs.select("text").mapInArrow(_histogram, "level long, windows long").groupBy("level").agg(F.sum("windows"))
    out = np.zeros(LEVELS, np.int64)
    for level, windows in counts.collect():
        out[level] = windows
    return out


def _selected(
    data: np.ndarray, offsets: np.ndarray, order: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the least probable window of each stretch, in the order of the texts.

    Stretches at both ends of a text are shorter than ``STRETCH``.
    """
    powers = np.multiply.accumulate(np.full(WINDOW, codes[1] | np.uint64(1)))
    data, starts, across = _led_in(data, offsets)
    never, texts, features = np.iinfo(np.int64).max, [], []
    for first in range(1 - STRETCH, len(across), PIECE):  # where stretches start
        lo, end = max(first, 0), min(first + PIECE + STRETCH - 1, len(across))
        part = data[lo : end + WINDOW - 1]
        levels = entropy_levels(part)
        # Beyond both ends of a text lie places that are never chosen.
        ranks = np.full(min(first + PIECE, len(across)) + STRETCH - 1 - first, never)
        ranks[lo - first : end - first] = (order[levels] << np.int64(40)) | np.arange(len(levels))
        ranks[lo - first : end - first][across[lo:end]] = never
        size = 1
        while size < STRETCH:
            step = min(size, STRETCH - size)
            ranks, size = np.minimum(ranks[: len(ranks) - step], ranks[step:]), size + step
        ranks = ranks[np.r_[True, ranks[1:] != ranks[:-1]]]
        chosen = ranks[ranks != never] & np.int64((1 << 40) - 1)  # in ascending order, as stretches move on
        texts.append((np.searchsorted(starts, chosen + lo, side="right") - 1).astype(np.int32))
        features.append(mix(codes[np.lib.stride_tricks.sliding_window_view(part, WINDOW)[chosen]] @ powers))
    return np.concatenate(texts), np.concatenate(features)


def fingerprints(data: np.ndarray, offsets: np.ndarray, order: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """The chain of Bloom filters of each text, as rows of FILTER_BITS / 8 bytes.

    ``data`` holds the texts end to end, cut at ``offsets``. Short texts are
    read together, as a pass of their own would cost more than their bytes.
    """
    if not len(data):
        return [np.zeros((0, FILTER_BITS // 8), np.uint8)] * (len(offsets) - 1)
    text, features = _selected(data, offsets, order, codes)
    # Each text keeps the first of equal features.
    by_value = np.lexsort((features, text))
    new = np.ones(len(text), bool)
    new[1:] = np.diff(features[by_value]) != 0
    new[1:] |= np.diff(text[by_value]) != 0
    first = np.zeros(len(text), bool)
    first[by_value[new]] = True
    del by_value, new
    text, features = text[first], features[first]
    count = np.bincount(text, minlength=len(offsets) - 1)
    ends = np.cumsum(-(-count // PER_FILTER))
    before = np.cumsum(count) - count
    row = (np.arange(len(text)) - before[text]) // PER_FILTER + np.r_[0, ends[:-1]][text]
    filters = np.zeros((ends[-1], FILTER_BITS), np.uint8)
    for k in range(HASHES):
        filters[row, (features >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = 1
    return np.split(np.packbits(filters, axis=1), ends[:-1])


def fingerprint(data: np.ndarray, order: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The chain of Bloom filters of one text."""
    return fingerprints(data, np.array([0, len(data)]), order, codes)[0]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Likeness from 0 to 1 of two chains: each filter of the shorter against its best match nearby, averaged.

    Overlap is normalised between what chance gives and all bits of the
    smaller filter. Two empty chains are alike, an empty and a full one not.
    """
    if len(a) > len(b) or (len(a) == len(b) and a.tobytes() > b.tobytes()):
        a, b = b, a
    if not len(a):
        return float(not len(b))
    alike = bits = 0.0
    for lo in range(0, len(a), BLOCK):
        x = np.unpackbits(a[lo : lo + BLOCK], axis=1).astype(np.float32)
        y = np.unpackbits(b[max(0, lo - BLOCK) : lo + 2 * BLOCK], axis=1).astype(np.float32)
        size_x, size_y = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
        chance, most = size_x * size_y / FILTER_BITS, np.minimum(size_x, size_y)
        best = ((x @ y.T - chance) / np.maximum(most - chance, 1)).clip(0, 1).max(axis=1)
        alike, bits = alike + float(best @ size_x[:, 0]), bits + float(size_x.sum())
    return alike / bits


def _next_to_each(docs: DataFrame) -> DataFrame:
    """Deal rows by ranges of ascending doc_id, and add to each range the first row of the next.

    Only ids are read to cut the ranges. The rows added carry ``extra`` and
    serve as the following document of a range's last one.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts))]).cast("array<bigint>")
    part = F.size(F.filter(cuts, lambda c: c < F.col("doc_id")))
    firsts = [tuple(r) for r in docs.groupBy(part.alias("part")).agg(F.min("doc_id")).orderBy("part").collect()]
    # One entry per range: the range before it, or the last one for the first.
    places = spark.createDataFrame(
        [(first, firsts[k - 1][0], k == 0) for k, (_, first) in enumerate(firsts)], "doc_id long, part int, wrapped boolean"
    )
    own = docs.select("doc_id", "text", part.alias("part"), F.lit(False).alias("extra"), F.lit(False).alias("wrapped"))
    extra = docs.join(F.broadcast(places), "doc_id").select("doc_id", "text", "part", F.lit(True).alias("extra"), "wrapped")
    both = own.unionByName(extra)
    return both.repartitionById(max(1, len(firsts)), F.col("part")).sortWithinPartitions("part", "extra", "doc_id", "text")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited copy and with the next document.

    The next document is the one with the following ``doc_id``; after the last
    comes the first. The edited copy has the last quarter of its characters
    (rounded down) replaced by as many from the start of the next text, or by
    all of it if shorter. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hexadecimal), near_edited and near_next (0 to 1).

    Null texts count as empty; ids are expected to be unique and not null
    (rows without an id are left out, and of rows that share one the order is
    that of their texts). Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    order = np.argsort(np.argsort(window_rarity(docs), kind="stable"), kind="stable")
    codes = byte_codes(fold_case=False)
    return _next_to_each(docs).mapInArrow(
        lambda batches: _compare(batches, order, codes),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )


def _compare(batches: Iterator[pa.RecordBatch], order: np.ndarray, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None  # the row before, which waits for its next document
    for batch in batches:
        rows = []
        for first, end, data, offsets in slices(batch["text"]):
            chains = fingerprints(data, offsets, order, codes)
            columns = (batch[c].slice(first, end - first).to_pylist() for c in ("doc_id", "text", "part", "extra"))
            pairs, edited = [], []
            for doc_id, text, part, extra, own in zip(*columns, chains):
                if held is not None and held[2] == part:
                    last_id, last_text, _, last = held
                    n = len(last_text)
                    pairs.append((last_id, n, last, own))
                    edited.append((last_text[: n - n // 4] + text[: n // 4]).encode("utf-8"))
                held = None if extra else (doc_id, text, part, own)
            ends = np.cumsum([0, *map(len, edited)])
            changes = fingerprints(np.frombuffer(b"".join(edited), np.uint8), ends, order, codes)
            for (last_id, n, last, own), text, changed in zip(pairs, edited, changes):
                sha = hashlib.sha256(text).hexdigest()
                rows.append(
                    (last_id, n, sha, last.tobytes().hex(), changed.tobytes().hex(), likeness(last, changed), likeness(last, own))
                )
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
