"""Runnable jobs of the corpus operators over a folder of tables.

Each takes a ``SparkSession`` and the folder that holds ``documents``,
``labels``, ``embeddings`` and ``conversations``, one Parquet dataset each,
applies one operator to the whole table and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import byte_bpe, language_id, mixing, secrets, similarity_digest, toxicity
from tripmart.llm.chat import format_conversations
from tripmart.llm.near_dedup import near_duplicates
from tripmart.llm.neighbours import nearest_neighbours
from tripmart.llm.ngram_join import join_similar
from tripmart.llm.repeated_passages import passage_summary
from tripmart.llm.vector_codes import compress_vectors
from tripmart.sources import fs

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(fs.join(data_dir, f"{name}.parquet"))


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of each document, and when."""
    return mixing.mix_summary(read_table(spark, data_dir, "documents"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of alike documents that each document belongs to, and the one kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"), threshold_pct=85)


def search_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    return byte_bpe.token_digests(read_table(spark, data_dir, "documents"), vocabulary_path())


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that a quarter of them had no part in."""
    return language_id.predict_held_out(read_table(spark, data_dir, "documents"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of each document: counts by form, a digest and all places."""
    return secrets.secret_summary(read_table(spark, data_dir, "documents"))


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that lie in long repeated passages, and a digest of the rest."""
    return passage_summary(read_table(spark, data_dir, "documents"))


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is not the beginning of a longer one, as training text."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that a third of them had no part in."""
    return toxicity.score_held_out(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document, and its likeness to an edited copy and to the next document."""
    return similarity_digest.compare_with_edited(read_table(spark, data_dir, "documents"))


def encode_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte code of each vector, with its error and that of its label."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents linked by texts that share four fifths of their shingles, by smallest reachable id."""
    return join_similar(read_table(spark, data_dir, "documents"))
