"""The operators applied to a folder of tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm import (
    collocations, decontamination, language_model, pieces, privacy, quality, secrets, sharding, simhash, toxicity, vectors,
    whitening,
)

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and shard of every document, for 256 shards."""
    placed = sharding.place(table(spark, folder, "documents").select("doc_id", "n_chars"), SHARDS)
    return placed.select("doc_id", "slot", "shard")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model trained on the labelled ones outside the held-out fold."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and terms that disclose it, in every document as spans."""
    return privacy.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage nearly the same as a benchmark item, with that item."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and whether they decode to the same text."""
    return pieces.encode(table(spark, folder, "documents").select("doc_id", "text"), piece_model())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document and whether it passes the fixed and adaptive rules."""
    return quality.assess(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document as spans."""
    return secrets.scan(table(spark, folder, "documents").select("doc_id", "text"))


def text_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under word counts and under the language model."""
    return language_model.score_documents(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight directions of most variance, in standard deviations."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with a cosine of 0.95 or more."""
    return vectors.near_vectors(table(spark, folder, "embeddings"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(table(spark, folder, "documents"))
