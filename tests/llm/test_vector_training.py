"""Vector codes and hard negatives against plain versions, on rows made up for the tests."""

import collections
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripmart.llm.hard_negatives import mine_hard_negatives
from tripmart.llm.vector_codes import CellMemory, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id int, part int, scores string"


def whole(vector):
    return [math.floor(256 * float(np.float32(x))) for x in vector]


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, ties, very common ones, and rows that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((9, 32))
    out = [(i, (centres[i % 9] + 0.5 * draw.standard_normal(32)).tolist(), i % 4) for i in range(900)]
    out += [(i, [0.5] * 32, i % 5) for i in range(900, 1300)]
    out += [(1300, [0.0] * 32, 1), (1400, (-centres[0]).tolist(), None), (1401, centres[0].tolist(), None)]
    out += [(1500, None, 1), (1501, [], 1), (1502, [None] + [1.0] * 31, 1), (1503, [math.nan] * 32, 1), (1504, [1.0], 1)]
    out += [(1505, [math.inf] + [1.0] * 31, 2), (1506, [1e30] + [1.0] * 31, 2)]
    return out


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA).repartition(5)


def usable(rows):
    return [(i, whole(v), label) for i, v, label in rows if v and len(v) == 32 and all(x is not None and abs(x) < 9 for x in v)]


def plain_codes(rows):
    rows = sorted(usable(rows))
    books = [[v[p * 2 : p * 2 + 2] for _, v, _ in rows[:64]] for p in range(16)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(16):
            members = collections.defaultdict(list)
            for _, v, _ in rows:
                members[nearest(p, v[p * 2 : p * 2 + 2])[1]].append(v[p * 2 : p * 2 + 2])
            for k, parts in members.items():
                books[p][k] = [sum(x) // len(parts) for x in zip(*parts)]
    coded = {i: [nearest(p, v[p * 2 : p * 2 + 2]) for p in range(16)] for i, v, _ in rows}
    by_label = collections.Counter()
    for i, _, label in rows:
        by_label[label] += sum(d for d, _ in coded[i])
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {
        (i, "".join(f"{k:02x}" for _, k in coded[i]), sum(d for d, _ in coded[i]), by_label[label], digest)
        for i, _, label in rows
    }


def test_codes_match_a_plain_version(vectors, rows):
    assert {tuple(r) for r in compress_vectors(vectors).collect()} == plain_codes(rows)


def test_codes_of_few_or_no_vectors(spark, vectors):
    assert compress_vectors(vectors.limit(0)).count() == 0
    few = spark.createDataFrame([(2, [1.0] * 16, 0), (2, [1.0] * 16, 0), (1, [-1.0] * 16, None)], "vec_id long, embedding array<double>, label int")
    assert sorted(tuple(r)[:4] for r in compress_vectors(few).collect()) == [(1, "00" * 16, 0, 0)] + [(2, "01" * 16, 0, 0)] * 2


def test_remembered_cells_keep_every_possible_nearest_entry():
    draw = np.random.default_rng(0)
    memory = CellMemory(draw.integers(-60, 60, (64, 3)))
    for spread in (20, 70, 500):
        parts = draw.integers(-spread, spread, (3000, 3))
        distance = np.square(parts[:, None] - memory.entries).sum(axis=2)
        index, error = memory.nearest(parts)
        assert (index == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def plain_negatives(rows, every, least_pct=80, k=5):
    rows = [(i, np.array(v), label) for i, v, label in usable(rows) if label is not None]
    out = []
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, v, other in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:k]:
            fits = [s for s in scored if s[2] != label and least_pct * -score <= 100 * -s[0] <= 100 * -score]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:k], 1)]
    return sorted(out)


def test_hard_negatives_match_a_plain_version(vectors, rows):
    got = sorted(tuple(r) for r in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())
    want = plain_negatives(rows, 10)
    assert got == want and len(want) > 1000


def test_hard_negatives_of_few_or_no_rows(vectors):
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(vectors.where("vec_id = 10"), F.col("vec_id") % 10 == 0).count() == 0
