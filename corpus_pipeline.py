"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes (spark, docs, folder) and returns a DataFrame; it works on all rows that
the stage before it kept. Results are written as Parquet in between, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.llm.decontamination import drop_leaking
from panelkit.llm.pieces import encode
from panelkit.llm.quality import keep_good
from panelkit.llm.queries import piece_model, table
from panelkit.llm.secrets import redact
from panelkit.llm.simhash import drop_near_duplicates
from panelkit.session import shared_root


def quality_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return keep_good(docs)


def duplicates_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def benchmark_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold benchmark passages."""
    return drop_leaking(docs, table(spark, folder, "benchmark"))


def secrets_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts."""
    return redact(docs)


def encoding_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces the texts by their token ids."""
    return encode(docs, piece_model())


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", duplicates_stage),
    ("benchmark decontamination", benchmark_stage),
    ("secret masking", secrets_stage),
    ("encoding", encoding_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; results lie in a new folder under the shared checkpoint folder."""
    home = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{home}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
