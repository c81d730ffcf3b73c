"""Language identification with spans for texts that mix languages.

Each word is scored for every known language by its letter sequences. The
script of its letters narrows the candidates: a language only competes for
scripts that its own training text uses. Letters of scripts without a name here
leave all languages in. A Viterbi pass over the words then
finds the best sequence of languages, where every switch costs a penalty, so
single odd words do not break a sentence but a quotation gets its own span.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.textbytes import IS_SPACE, slices, words

UNKNOWN = "und"
# Most texts per language that the model is fitted on, in expectation.
TEXTS_PER_LANGUAGE = 4_000
FEATURES = 1 << 16
SWITCH_PENALTY = 12.0
OUT_OF_SCRIPT = -30.0
# A language uses a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.02
# Texts taken through the Viterbi pass together.
ROWS = 2048

# First and last code point of the letters of each script; several ranges may share a script.
SCRIPTS = [
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC0, 0x24F), ("greek", 0x370, 0x3FF),
    ("cyrillic", 0x400, 0x52F), ("armenian", 0x530, 0x58F), ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F),
    ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF), ("tamil", 0xB80, 0xBFF), ("telugu", 0xC00, 0xC7F),
    ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF), ("latin", 0x1E00, 0x1EFF),
    ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF), ("hangul", 0xAC00, 0xD7AF),
]
NAMES = [*sorted({name for name, _, _ in SCRIPTS}), "other"]
OTHER = len(NAMES) - 1


def _script_table() -> np.ndarray:
    """The script of every code point, or -1 where it is no letter."""
    letters = np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool)
    table = np.where(letters, OTHER, -1).astype(np.int32)
    for name, first, last in SCRIPTS:
        table[first : last + 1] = NAMES.index(name)
    return table


_SCRIPT = _script_table()


@dataclass
class Model:
    """Languages, the score of each feature in each of them, and the scripts that each uses."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def _features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The feature of each byte: it and its neighbours, A-Z lower-cased, white space and text ends alike."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    low[IS_SPACE[data]] = 32
    before, after = np.roll(low, 1), np.roll(low, -1)
    inner = offsets[:-1] < offsets[1:]
    before[offsets[:-1][inner]] = 32
    after[offsets[1:][inner] - 1] = 32
    return ((before << 16 | low << 8 | after) * np.uint32(2654435761)) >> np.uint32(16)


def _scripts(data: np.ndarray) -> np.ndarray:
    """The script of the letter that starts at each byte, or -1."""
    lead = data.astype(np.int32)
    one, two, three = (np.r_[lead[k:], np.zeros(k, np.int32)][: len(lead)] & 63 for k in (1, 2, 3))
    point = np.where(data >= 0xC0, (lead & 31) << 6 | one, np.where(data < 0x80, lead, 0))
    point = np.where(data >= 0xE0, (lead & 15) << 12 | one << 6 | two, point)
    point = np.where(data >= 0xF0, (lead & 7) << 18 | one << 12 | two << 6 | three, point)
    return _SCRIPT[np.minimum(point, sys.maxunicode)]


def _counts(languages: list[str]):
    """Count features, and letters by script, per language over a partition."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), FEATURES + len(NAMES)), np.int64)
        for batch in batches:
            lang = np.array([languages.index(x) for x in batch["lang"].to_pylist()])
            for first, end, data, offsets in slices(batch["text"]):
                own = np.repeat(lang[first:end], np.diff(offsets))
                solid = ~IS_SPACE[data]
                np.add.at(total, (own[solid], _features(data, offsets)[solid]), 1)
                script = _scripts(data)
                np.add.at(total, (own[script >= 0], FEATURES + script[script >= 0]), 1)
        row, feature = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row), pa.array(feature), pa.array(total[row, feature])], names=["language", "feature", "n"]
        )

    return count


def fit(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Fit the model on the whole texts of a bounded sample of rows with a language.

    The sample is drawn by a hash of the text, so reruns agree. Rows without
    text or language do not take part.
    """
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, texts_per_language / sizes[k]))])
    if not languages:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(NAMES) + 1, 0), bool))
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = sample.mapInArrow(_counts(languages), "language long, feature long, n long")
    table = np.zeros((len(languages), FEATURES + len(NAMES)))
    for language, feature, n in counts.groupBy("language", "feature").agg(F.sum("n")).toLocalIterator():
        table[language, feature] = n
    seen, letters = table[:, :FEATURES] + 0.5, table[:, FEATURES:]
    scores = np.log(seen / seen.sum(axis=1, keepdims=True))
    uses = letters >= SCRIPT_SHARE * np.maximum(letters.sum(axis=1, keepdims=True), 1)
    uses[:, ~uses.any(axis=0)] = True  # a script that no language uses leaves all of them
    uses[:, OTHER] = True  # it may be any of several scripts
    uses = np.vstack([uses.T, np.ones(len(languages), bool)])  # the last row is for words without letters
    return Model(languages, (scores - scores.max(axis=0)).T.astype(np.float32), uses)


def _word_scores(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Scores (word by language), letters of each word, its end in its text, and the words before each text."""
    scores, letters, stops, before = [], [], [], [np.zeros(1, np.int64)]
    for _, _, data, offsets in slices(texts):
        starts, ends, count = words(data, offsets)
        before.append(count[1:] + before[-1][-1])
        if not len(starts):
            continue
        table = model.scores[_features(data, offsets)]
        table[IS_SPACE[data]] = 0
        script = _scripts(data)
        lettered = script >= 0
        at = np.flatnonzero(lettered)
        first = np.searchsorted(at, starts)
        has = (first < len(at)) & (at[np.minimum(first, len(at) - 1)] < ends) if len(at) else np.zeros(len(starts), bool)
        kind = np.full(len(starts), -1)
        kind[has] = script[at[first[has]]]
        score = np.add.reduceat(table, starts, axis=0)
        score[~has] = 0
        scores.append(score + np.where(model.uses[kind], 0, np.float32(OUT_OF_SCRIPT)))
        letters.append(np.add.reduceat(lettered.astype(np.int64), starts))
        stops.append(ends - offsets[np.searchsorted(offsets, starts, side="right") - 1])
    empty = np.zeros(0, np.int64)
    all_scores = np.concatenate([*scores, np.zeros((0, len(model.languages)), np.float32)])
    return all_scores, np.concatenate([*letters, empty]), np.concatenate([*stops, empty]), np.concatenate(before)


def best_path(scores: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The best language of each word, for many texts at once: word by word, over all texts still running."""
    length = np.diff(before)
    order = np.argsort(-length, kind="stable")
    start, length = before[:-1][order], length[order]
    running = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
    value = np.zeros((len(order), scores.shape[1]), np.float32)
    came = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1], dtype=np.int16)
    for step, n in enumerate(running):
        now = value[:n]
        top = now.argmax(axis=1)
        switched = now[np.arange(n), top][:, None] - np.float32(SWITCH_PENALTY)
        at = start[:n] + step
        came[at] = np.where(now >= switched, stay, top[:, None])
        value[:n] = np.maximum(now, switched) + scores[at]
    path = np.zeros(len(scores), np.int16)
    language = value.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = start[: running[step]] + step
        path[at] = language[: running[step]]
        language[: running[step]] = came[at, path[at]]
    return path


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score and lang_spans to the rows of ``docs``.

    ``lang_spans`` lists the languages of a text in order, each with the byte
    of its UTF-8 text where it ends. ``lang_pred`` is the language that holds
    most letters and ``score`` its share of them. Texts that are null or hold
    no letter get ``und``, score 0 and no spans. Existing columns of these
    names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "lang_spans")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), ROWS):
                part = batch.slice(lo, ROWS)
                scores, letters, stops, before = _word_scores(part["text"], model)
                path = best_path(scores, before)
                best, share, spans = [], [], []
                for first, end in zip(before[:-1], before[1:]):
                    own = path[first:end]
                    held = np.bincount(own, np.maximum(letters[first:end], 1e-9), minlength=len(model.languages))
                    top = int(held.argmax()) if len(own) else -1
                    best.append(names[top])
                    share.append(float(held[top] / held.sum()) if len(own) else 0.0)
                    last = np.r_[np.flatnonzero(own[1:] != own[:-1]), len(own) - 1] if len(own) else []
                    spans.append([{"lang": names[own[k]], "end": int(stops[first + k])} for k in last])
                kind = pa.list_(pa.struct([("lang", pa.string()), ("end", pa.int64())]))
                columns = [*part.columns, pa.array(best, pa.string()), pa.array(share, pa.float64()), pa.array(spans, kind)]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "lang_pred", "score", "lang_spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    added = "lang_pred string, score double, lang_spans array<struct<lang: string, end: bigint>>"
    if model.languages:
        found = docs.mapInArrow(predict, f"{fields}, {added}")
    else:
        found = docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "lang_spans": F.expr("cast(array() as array<struct<lang: string, end: bigint>>)")})
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
            "score": F.when(lettered, F.col("score")).otherwise(0.0),
            "lang_spans": F.when(lettered, F.col("lang_spans")).otherwise(F.slice("lang_spans", 1, 0)),
        }
    )


def held_out(doc_id: Column | str, parts: int, part: int) -> Column:
    """Whether a document belongs to the part that no model may learn from, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Fit on the documents outside one quarter, and predict the language of all of them."""
    docs = docs.withColumn("held_out", F.coalesce(held_out("doc_id", 4, 2), F.lit(False)))
    model = fit(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_spans"
    )
