"""Similarity join of documents against all pairs, on texts made up for the tests."""

import itertools
import random
import re

import pytest

from tripmart.llm import ngram_join
from tripmart.llm.ngram_join import join_similar

SCHEMA = "doc_id long, text string, id int, marks int, value int, `group` int"


def prose(n, draw):
    return [draw.choice("river stone Light wind path é 漢字 token".split()) + str(draw.randrange(300)) for _ in range(n)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def all_pairs(texts, threshold_pct=80):
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    """Chains of edits around the threshold, forms with varying fields, shared passages and odd texts."""
    draw = random.Random(5)
    out = [None, "", " \n\t", "one two", "One  two", "a b c d e", "ab " * 3000, " ".join(prose(30_000, draw))]
    for size in (12, 60, 300, 1500):
        words = prose(size, draw)
        for _ in range(12):
            words = list(words)
            for _ in range(draw.randrange(1, 3 + size // 60)):
                words[draw.randrange(len(words))] = f"edit{draw.randrange(10**6)}"
            out.append(" ".join(words))
    form = prose(120, draw)
    for k in range(150):
        words = list(form)
        for at in range(7, 120, draw.choice((40, 60, 90))):
            words[at] = f"field{k}x{at}"
        out.append(" ".join(words))
    licence = " ".join(prose(40, draw))
    out += [" ".join(prose(draw.randrange(8, 150), draw)) + " " + licence for _ in range(60)]
    out += [out[20], out[20].upper(), out[70], licence, licence + " more"]
    return dict(enumerate(out, start=3))


def test_join_matches_all_pairs(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, 1, 2, 3, 4) for i, t in texts.items()], SCHEMA).repartition(6)
    want = all_pairs(texts)
    assert 20 < len({c for _, c in want.values()}) < len(texts) - 40
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs).collect()} == want
    monkeypatch.setattr(ngram_join, "TILE_ROWS", 16)  # cut large tiles into grids
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, 60).collect()}
    assert got == all_pairs(texts, 60)


def test_join_of_few_repeated_or_no_rows(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (9, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, join_similar(docs).collect()), key=str)
    assert got == sorted([(4, 2, 2, 2)] * 2 + [(2, 2, 2, 2), (None, 2, None, None), (9, 1, 9, 9)], key=str)
    assert join_similar(docs.limit(0)).count() == 0
