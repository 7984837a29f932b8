"""Audience views of curated rows under the zip-code row policy and the column tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators import insights, policy
from panelkit.plans.inputs import median_curated, read_table, strict_staging


def row_policy_view(spark: SparkSession, data_dir: str, grantee: str = preset.ANALYSTS) -> DataFrame:
    """Curated rows the grantee may see, published as a named view."""
    rows = policy.row_policy(median_curated(spark, data_dir), read_table(spark, data_dir, "zip_grants"), grantee)
    return policy.publish_view(rows, policy.view_name("curated_usage", grantee))


def column_policy_view(spark: SparkSession, data_dir: str, grantee: str = preset.ANALYSTS) -> DataFrame:
    """Every curated row with the columns hidden from the grantee withheld, tags kept."""
    out = policy.column_policy(
        median_curated(spark, data_dir),
        read_table(spark, data_dir, "column_tags"),
        read_table(spark, data_dir, "tag_grants"),
        grantee,
    )
    return policy.publish_view(out, policy.view_name("curated_usage_columns", grantee))


def scoped_monthly_usage(spark: SparkSession, data_dir: str, grantee: str = preset.FIELD_OPS) -> DataFrame:
    """Monthly mean usage and rows over the curated rows visible to the grantee."""
    rows = policy.row_policy(median_curated(spark, data_dir), read_table(spark, data_dir, "zip_grants"), grantee)
    return insights.monthly_usage(rows)


def grantee_access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grantee: granted zip codes, visible curated rows and hidden curated columns."""
    # Only the rows' zip codes and the columns' names matter here, so no median is computed.
    staged = strict_staging(spark, data_dir)
    curated = staged.withColumns({"was_imputed": F.col(preset.TARGET).isNull(), "impute_strategy": F.lit(preset.MEDIAN_STRATEGY)})
    return policy.access_summary(
        curated,
        read_table(spark, data_dir, "zip_grants"),
        read_table(spark, data_dir, "column_tags"),
        read_table(spark, data_dir, "tag_grants"),
    )
