"""Vectorised numpy helpers over the UTF-8 bytes of many texts at once.

Texts are handled in slices: the bytes of neighbouring texts laid end to end,
about ``SLICE_BYTES`` at a time, so that memory stays small whatever the batch
holds. A single text longer than that forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

# White space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True

_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``fold_case`` A-Z share the codes of a-z."""
    codes = mix((np.arange(256, dtype=np.uint64) + _U(1)) * _STEP)
    if fold_case:
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) over a string array; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        end = min(end, n)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def words(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the words before each text (a running count per text)."""
    solid = ~separators[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = solid[inner]  # a word never runs on into the next text
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = solid[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, by a polynomial in the place within the word."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP))
    terms = codes[data[place + np.repeat(starts, lengths)]] * powers[place]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths) + lengths.astype(np.uint64))


def shingle_sets(
    texts: pa.Array, width: int = 5, codes: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``width``-word shingles, A-Z lower-cased.

    A text with fewer words forms one shingle of them all; one without words
    or without text has none.
    """
    codes = byte_codes(fold_case=True) if codes is None else codes
    for first, end, data, offsets in slices(texts):
        starts, ends, before = words(data, offsets)
        hashes = word_hashes(data, starts, ends, codes)
        run = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            run = mix(run * _STEP + hashes[k : k + len(run)])
        for row in range(end - first):
            lo, hi = before[row], before[row + 1]
            if hi - lo >= width:
                yield np.unique(run[lo : hi - width + 1])
            elif hi > lo:
                short = np.full(1, hi - lo, np.uint64)
                for h in hashes[lo:hi]:
                    short = mix(short * _STEP + h)
                yield short
            else:
                yield np.zeros(0, np.uint64)
