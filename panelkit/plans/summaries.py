"""Reports kept up to date from stored summaries instead of from all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.running import MONTH, month_summaries, running_percentiles
from panelkit.plans.inputs import strict_staging
from panelkit.plans.publish import default_store
from panelkit.sources.tables import PanelStore

SUMMARIES = "usage_summaries"


def add_months(store: PanelStore, staged: DataFrame) -> DataFrame:
    """Stores a summary of each billing month in ``staged``; returns the running percentiles of all stored months.

    ``staged`` holds whole months. A month that was stored before is replaced; no other month's rows are read.
    """
    added = month_summaries(staged).withColumn("summarised_at", F.current_timestamp())
    return running_percentiles(store.merge(SUMMARIES, added, MONTH, [F.col("summarised_at")]))


def running_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of staged usage over all billing months so far, for every month."""
    return add_months(default_store(spark, data_dir, "summaries"), strict_staging(spark, data_dir))
