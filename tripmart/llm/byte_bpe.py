"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the vocabulary's pattern and each piece is encoded on its
own. Within a piece, an Aho-Corasick automaton over the tokens (bytes mapped
one to one to Latin-1 characters) finds every token at every place in one
pass. The encoder takes the longest token at each place and steps back to a
shorter one, a prefix of it, whenever two neighbours could not stand side by side after the
merges. Whether two tokens are compatible is remembered, so the work stays
linear in the piece, and the result equals merging by rank.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters only, which the standard library splits in half the time.
ASCII_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""
# Pieces, and pairs of tokens, remembered by a task, and the longest piece worth remembering, in characters.
REMEMBERED = 300_000
REMEMBERED_LENGTH = 48
ROWS = 512


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file of one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Ids of a piece of text, by merging according to ``ranks``; also a memory of pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.split_ascii = re.compile(ASCII_PATTERN).findall
        self.fits: dict[tuple[int | None, int], bool] = {}
        self.halves: dict[int, list[int]] = {}
        self.prefixes: dict[int, int | None] = {}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8")
        ids = (self.ranks[data],) if data in self.ranks else tuple(self._search(data))
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> Iterator[int]:
        split = self.split_ascii if text.isascii() else self.split
        return chain.from_iterable(map(self.__getitem__, split(text)))

    def _merge(self, data: bytes, until: int = 1) -> list[int]:
        """Merge neighbours of lowest rank until none is left, or only ``until`` parts; for single tokens."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > until:
            merges = [(self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not merges:
                break
            at = min(merges)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _halves(self, token: int) -> list[int]:
        """The two tokens of a token's last merge; the token alone if merges never make it or it is one byte."""
        if token not in self.halves:
            data = self.tokens[token]
            made = len(data) > 1 and self._merge(data) == [token]
            self.halves[token] = self._merge(data, until=2) if made else [token]
        return self.halves[token]

    def _whole(self, token: int) -> bool:
        return len(self._halves(token)) == 2 or len(self.tokens[token]) == 1

    def _fit(self, left: int | None, right: int) -> bool:
        """Whether the merges leave these two tokens side by side (or the one token whole); remembers the answer."""
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fit = self.fits[left, right] = self._whole(right) and (left is None or self._apart(left, right))
        return fit

    def _apart(self, left: int, right: int) -> bool:
        """Undo the merges next to the border, latest first: none across it may have been due earlier."""
        due = len(self.ranks) * 2
        while True:
            if self.ranks.get(self.tokens[left] + self.tokens[right], due) < due:
                return False
            a, b = self._halves(left), self._halves(right)
            if len(a) == 2 and (len(b) == 1 or left > right):
                due, left = left, a[1]
            elif len(b) == 2:
                due, right = right + 1, b[0]  # of equal merges the left one comes first
            else:
                return True

    def _shorter(self, token: int) -> int | None:
        """The longest token that this one begins with, other than itself."""
        if token not in self.prefixes:
            data = self.tokens[token]
            shorter = (self.ranks.get(data[:n]) for n in range(len(data) - 1, 0, -1))
            self.prefixes[token] = next((rank for rank in shorter if rank is not None), None)
        return self.prefixes[token]

    def _search(self, data: bytes) -> list[int]:
        letters, tokens, fits = data.decode("latin-1"), self.tokens, self.fits
        longest = self.automaton.iter_long(letters)
        ids: list[int] = []
        dead: set[int] = set()  # places from which no tokens lead to the end
        place, left, token = 0, None, next(longest)[1]
        while True:
            end = place + len(tokens[token])
            fit = end not in dead and fits.get((left, token))
            if fit is None:
                fit = self._fit(left, token)
            if fit:
                ids.append(token)
                if end == len(data):
                    return ids
                place, left, token = end, token, next(longest)[1]
                continue
            shorter = self._shorter(token)
            while shorter is None:
                dead.add(place)
                token = ids.pop()
                place -= len(tokens[token])
                shorter = self._shorter(token)
            left, token = ids[-1] if ids else None, shorter
            longest = self.automaton.iter_long(letters, place + len(tokens[token]))


def _with_column(part: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, values], names=[*part.schema.names, name])


def _encode(ranks):
    """Add the column ``ids`` to batches with ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                rows = [np.fromiter(encoder.encode(t or ""), np.int32) for t in part["text"].to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
                yield _with_column(part, "ids", pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows))))

    return encode


def _decode(ranks):
    """Add the column ``decoded`` to batches with ``ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: token for token, rank in ranks.value.items()}.__getitem__
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                rows = [b"".join(map(token, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in part["ids"]]
                yield _with_column(part, "decoded", pa.array(rows, pa.binary()))

    return decode


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, to the rows of ``docs``.

    A null or empty text has no ids. Special tokens are ordinary text. The
    vocabulary (under a megabyte) is read once and broadcast. An existing
    column named ``ids`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("ids")
    return docs.mapInArrow(_encode(ranks), f"{_fields(docs)}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for; null ids give no bytes."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(_decode(ranks), f"{_fields(encoded)}, decoded binary")


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass, for which a task needs one Python process instead of two."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("ids", "decoded")
    encode, decode = _encode(ranks), _decode(ranks)
    return docs.mapInArrow(lambda batches: decode(encode(batches)), f"{_fields(docs)}, ids array<int>, decoded binary")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, and SHA-256 digests of the ids and of the decoded bytes."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks_path).select("doc_id", "ids")
    return decode_ids(encoded, ranks_path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
