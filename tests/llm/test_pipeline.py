"""The corpus pipeline from end to end, on documents made up for the test."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from tripmart.llm import secrets

# Names that the operators use for columns of their own.
EXTRA = ("group", "size", "tested", "secrets", "score", "start", "position", "target", "kept", "id", "found")
WORDS = {
    "en": "the river and a stone of light under many green trees by our house".split(),
    "fr": "la rivière et une pierre de lumière sous des arbres verts près de chez nous".split(),
}
# Opens nothing.
MADE_UP_PASSWORD = "password=abcdefgh12345"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)
    rows = []
    for k in range(160):
        lang = "en" if k % 2 else "fr"
        text = " ".join(draw.choice(WORDS[lang]) for _ in range(60 + k)) + (f" {MADE_UP_PASSWORD}" if k % 10 == 0 else "")
        rows.append((k, text, None if k % 7 == 0 else lang, [None, "a", "b"][k % 3]))
    rows += [(200 + k, rows[5][1], "en", "a") for k in range(30)]  # copies
    rows += [(300, None, "en", "a"), (301, "", None, "a"), (302, "12 34 !", "en", None)]
    rows = [(*r, len(r[1] or ""), *[r[0] * 100 + n for n in range(len(EXTRA))]) for r in rows]
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` int" for c in EXTRA)
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, "documents.parquet"))
    return path


def test_stages_keep_every_column(spark, folder):
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema.names == docs.schema.names, name
        docs = spark.createDataFrame(out.collect(), out.schema)
        rows = docs.collect()
        assert all(r[c] == r.doc_id * 100 + n for r in rows for n, c in enumerate(EXTRA)), name
        counts.append(len({r.doc_id for r in rows}))
        if name == "secrets":
            assert not any(MADE_UP_PASSWORD in r.text for r in rows) and any("[secret]" in r.text for r in rows)
        assert all(r.lang for r in rows), name
    assert counts[:3] == [190, 160, 160]


def test_pipeline_returns_exact_tokens(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) > 150 and all(r.exact and r.n_tokens == len(r.ids) > 0 for r in rows)


def test_long_random_string_takes_time_in_proportion(spark):
    # Drawn here; it opens nothing.
    letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
    text = np.random.default_rng(0).choice(letters, 1_000_000).tobytes().decode()
    row = secrets.secret_summary(spark.createDataFrame([(1, f"x {text} y")], "doc_id long, text string")).first()
    assert row.spans == "random:2:1000002"
