"""Reading the panel's input tables and building the shared layers.

A data folder holds one Parquet table per name (``raw_usage.parquet``,
``usage_uploads.parquet``, ``zip_grants.parquet`` and so on). Readers select
only the columns a job needs, so the scan prunes the rest.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from panelkit import preset
from panelkit.operators.impute import impute_median_cascade
from panelkit.operators.staging import stage_permissive, stage_strict


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed 27-column raw panel."""
    return read_table(spark, data_dir, "raw_usage").select(*preset.RAW_COLUMNS)


def strict_staging(spark: SparkSession, data_dir: str, run_ts: datetime | None = preset.DEFAULT_RUN_TS) -> DataFrame:
    return stage_strict(raw_usage(spark, data_dir), run_ts)


def permissive_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_permissive(raw_usage(spark, data_dir))


def median_curated(spark: SparkSession, data_dir: str, run_ts: datetime | None = preset.DEFAULT_RUN_TS) -> DataFrame:
    """Strict staging with missing usage filled by the median cascade (31 columns)."""
    return impute_median_cascade(strict_staging(spark, data_dir, run_ts))
