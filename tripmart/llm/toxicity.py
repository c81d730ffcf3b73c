"""Toxicity scores by non-negative learning from positive and unlabelled texts.

Only confirmed toxic texts count as labelled. All others are unlabelled: a mix
that holds toxic texts at the class prior. The risk of a linear classifier on
the clean class is therefore estimated from the unlabelled texts less the
share that toxic ones have in them. That difference can't be negative in
truth, so where an estimate falls below zero it is driven up, not down, which
keeps the classifier from memorising the toxic examples.

Spark draws the examples and turns texts into word features; several numpy
classifiers are trained side by side in tasks on bounded parts of them, and
their mean weights score every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.language_id import held_out
from tripmart.llm.textbytes import byte_codes, slices, word_hashes, words

FEATURES = 1 << 18
CLASSIFIERS = 4
# Most examples of either kind that each classifier is trained on, in expectation.
TOXIC_EXAMPLES = 2_000
UNLABELLED_EXAMPLES = 8_000
# A feature takes part if it stands in so many of a classifier's toxic examples and in such a share
# of them, and this many times more often than elsewhere.
LEAST_TEXTS = 4
LEAST_SHARE = 0.01
LEAST_RATIO = 3.0
STEPS = 400
RATE = 0.05
TOXIC_FROM = 0.7

# Everything in ASCII but letters separates words here, so that punctuation does not hide them.
SEPARATES = np.zeros(256, bool)
SEPARATES[:128] = True
SEPARATES[ord("A") : ord("Z") + 1] = SEPARATES[ord("a") : ord("z") + 1] = False


# Beginnings of words, in bytes, that count as features too, so that other forms of a word are known.
STEMS = (4, 6)


def word_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text's words and their beginnings, A-Z lower-cased."""
    codes = byte_codes(fold_case=True)
    for first, end, data, offsets in slices(texts):
        starts, ends, before = words(data, offsets, SEPARATES)
        kinds = [word_hashes(data, starts, ends, codes)]
        kinds += [word_hashes(data, starts, np.minimum(ends, starts + n), codes) + np.uint64(n) for n in STEMS]
        features = (np.stack(kinds, axis=1) % np.uint64(FEATURES)).astype(np.int32)
        for row in range(end - first):
            yield np.unique(features[before[row] : before[row + 1]])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = pa.array([f.tolist() for f in word_features(batch["text"])], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["part"], batch["confirmed"], rows], names=["part", "confirmed", "features"])


def _length(features: np.ndarray) -> float:
    """A long text holds more words by chance, which the classifier weighs by this."""
    return float(np.log1p(len(features)) / 4)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train(examples: list[np.ndarray], confirmed: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Features and weights of one classifier, by descent on the non-negative risk.

    The last two weights are those of the text's length and the bias.
    """
    lengths = np.array([_length(e) for e in examples])
    row = np.repeat(np.arange(len(examples)), [len(e) for e in examples])
    column = np.concatenate([*examples, np.zeros(0, np.int32)]).astype(np.int64)
    toxic = np.bincount(column, confirmed[row], FEATURES)
    others = np.bincount(column, ~confirmed[row], FEATURES)
    ratio = (toxic / max(1, confirmed.sum())) / ((others + 1) / max(1, (~confirmed).sum()))
    chosen = np.flatnonzero((toxic >= max(LEAST_TEXTS, LEAST_SHARE * confirmed.sum())) & (ratio >= LEAST_RATIO))
    place = np.full(FEATURES, -1)
    place[chosen] = np.arange(len(chosen))
    keep = place[column] >= 0
    row, column = row[keep], place[column[keep]]
    weights = np.r_[np.zeros(len(chosen) + 1), -1.0]
    first, second = np.zeros(len(weights)), np.zeros(len(weights))
    share = np.where(confirmed, 1 / max(1, confirmed.sum()), 1 / max(1, (~confirmed).sum()))
    for step in range(1, STEPS + 1):
        output = weights[-1] + weights[-2] * lengths + np.bincount(row, weights[column], len(examples))
        # With the logistic loss, a text's pull towards either class is its gap to that class.
        as_toxic, as_clean = _sigmoid(output) - 1, _sigmoid(output)
        clean_loss = np.logaddexp(0, output) * share
        clean_risk = clean_loss[~confirmed].sum() - prior * clean_loss[confirmed].sum()
        clean = np.where(confirmed, -prior * as_clean, as_clean) * share
        pull = np.where(confirmed, prior * as_toxic * share, 0) + clean if clean_risk >= 0 else -clean
        slope = np.r_[np.bincount(column, pull[row], len(chosen)) + 1e-4 * weights[:-2], pull @ lengths, pull.sum()]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        weights = weights - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return chosen, weights


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights of all features, of the length and the bias, from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 1, 0 or null).

    Documents labelled 1 are the confirmed examples, all documents are the
    unlabelled mix, and the class prior is the share of 1 among the labels.
    Examples are drawn by a hash of their id up to the bounds above, so reruns
    agree and only the few ids drawn are broadcast. Without a toxic label the
    score is close to 0 for every text.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked, toxic = labels.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    weights = np.zeros(FEATURES + 2, np.float32)
    weights[-1] = -5.0
    if not toxic:
        return weights
    draw = F.xxhash64("doc_id")
    part, chance = F.pmod(draw, F.lit(CLASSIFIERS)).cast("int"), F.pmod(F.shiftright(draw, 8), F.lit(1_000_000))

    def drawn(rows: DataFrame, size: int, most: int) -> DataFrame:
        return rows.where(chance < min(1.0, CLASSIFIERS * most / max(1, size)) * 1_000_000)

    ids = drawn(labels.where("toxic = 1"), toxic, TOXIC_EXAMPLES).select("doc_id")
    confirmed = docs.join(F.broadcast(ids), "doc_id")
    unlabelled = drawn(docs, docs.count(), UNLABELLED_EXAMPLES)
    texts = confirmed.select("text", part.alias("part"), F.lit(True).alias("confirmed")).unionByName(
        unlabelled.select("text", part.alias("part"), F.lit(False).alias("confirmed"))
    )
    examples = texts.mapInArrow(_examples, "part int, confirmed boolean, features array<int>")

    def train_part(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("confirmed", kind="stable")
        chosen, weight = train(list(rows.features), rows.confirmed.to_numpy(bool), toxic / marked)
        return pd.DataFrame({"feature": np.r_[chosen, FEATURES, FEATURES + 1], "weight": weight})

    # One task per classifier; hashing could put two into one.
    trained = examples.repartitionById(CLASSIFIERS, F.col("part")).groupBy("part").applyInPandas(train_part, "feature long, weight double")
    means = trained.groupBy("feature").agg(F.sum("weight"), F.count("*")).orderBy(F.desc("feature")).collect()
    for feature, weight, _ in means:  # the bias, which every classifier has, comes first
        weights[feature] = weight / means[0][2]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) to every row; null texts count as empty."""
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = np.array([weights[-1] + weights[-2] * _length(f) + weights[f].sum() for f in word_features(batch["text"])])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_sigmoid(output), pa.float64())], names=[*batch.schema.names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(score, f"{fields}, score double").withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def score_held_out(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels outside one third of the documents, and score all documents."""
    docs = docs.select("doc_id", "text", F.coalesce(held_out("doc_id", 3, 1), F.lit(False)).alias("held_out"))
    model = fit(docs.where("not held_out"), labels.where(~held_out("doc_id", 3, 1)))
    return score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")
