"""Neighbour search and chat formatting against brute-force versions, on rows made up for the tests."""

import math

import numpy as np

from tripmart.llm.chat import format_conversations
from tripmart.llm.neighbours import hilbert_keys, nearest_neighbours


def test_hilbert_neighbours_differ_in_one_place():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def nearest(rows, k=20):
    usable = {i: v for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(usable))
    matrix = np.array([usable[i] for i in ids])
    out = []
    for q in np.flatnonzero(ids % 20 == 0):
        score = np.zeros(len(ids))
        for place in range(matrix.shape[1]):
            score += matrix[q, place] * matrix[:, place]
        order = [o for o in np.lexsort((ids, -score)) if o != q][:k]
        out += [(ids[q], rank, ids[o], score[o]) for rank, o in enumerate(order, 1)]
    return out


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((12, 8))
    rows = [(i, (centres[i % 12] + 0.2 * draw.standard_normal(8)).astype(np.float32).tolist()) for i in range(5000)]
    rows += [(i, [1.0] * 8) for i in range(5000, 7500)]  # one very common vector
    rows += [(8000, None), (8020, [0.0] * 8), (8040, [None] + [1.0] * 7), (8060, [math.inf] + [1.0] * 7), (8080, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4))
    assert sorted(map(tuple, found.collect())) == nearest(rows)


def test_neighbours_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 1.0], 1)], schema)
    assert [tuple(r) for r in nearest_neighbours(few).collect()] == [(0, 1, 1, 1.0)]
    assert nearest_neighbours(spark.createDataFrame([], schema)).count() == 0


def test_only_maximal_conversations_remain(spark):
    chat = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "more")]
    rows = [(n, turn, *chat[turn]) for n in (1, 2, 3, 4) for turn in range(n)]
    rows += [(9, turn, *chat[turn]) for turn in range(4)] + [(7, 0, "user", "hi"), (7, 1, "assistant", "other")]
    rows += [rows[0], (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert set(got) == {4, 7} and got[4].snapshots == 2 and got[4].n_turns == 4
    assert got[7].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>"
    assert got[4].text.count("<|im_end|>") == 4
    assert format_conversations(turns.limit(0)).count() == 0
