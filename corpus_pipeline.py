"""From raw documents to training tokens, in five stages.

Every stage takes the documents that the one before kept, applies one operator
to all of them and returns the columns of ``documents``; the last returns
token ids. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import byte_bpe, language_id, mixing, secrets
from tripmart.llm.aside import brought_back, set_aside
from tripmart.llm.jobs import read_table, vocabulary_path
from tripmart.llm.near_dedup import near_duplicates
from tripmart.llm.workspace import Workspace
from tripmart.operators.relational import broadcast_if_small

# A document needs a main language, one with at least this share of its letters.
MAIN_LANGUAGE_SHARE = 0.4
# Texts this much alike add next to nothing to one another in training.
NEAR_DUPLICATE_PCT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language; fill in a language where none is given."""
    model = language_id.fit(docs)
    found = language_id.identify_languages(set_aside(docs, "text", "lang"), model)
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MAIN_LANGUAGE_SHARE)
    filled = found.where(known).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return filled.select(*brought_back(docs.columns, ("text", "lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of alike ones, and one row of each id."""
    groups = near_duplicates(docs, NEAR_DUPLICATE_PCT)
    rows = groups.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"), F.min("kept").alias("kept"))
    rows = Workspace(spark, "near-duplicates").store(rows.where("n > 1 or not kept"), "rows")
    rest = docs.join(broadcast_if_small(rows.select("doc_id")), "doc_id", "left_anti")
    repeated = docs.join(broadcast_if_small(rows.where("kept").select("doc_id")), "doc_id", "left_semi")
    return rest.select(*docs.columns).unionByName(repeated.dropDuplicates(["doc_id"]).select(*docs.columns))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents to the sources' target weights, repeated where the mix repeats them, in training order."""
    return mixing.training_order(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; ``exact`` tells that decoding them gives back its text."""
    encoded = byte_bpe.encode_and_decode(docs.select("doc_id", "lang", "source", "text"), vocabulary_path())
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", (text == F.col("decoded")).alias("exact"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token ids."""
    work = Workspace(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, data_dir), name)
        if k > 1:
            work.release(STAGES[k - 2][0])
    return docs
