"""Report jobs over a data folder: staging, quality, imputation and insight reports.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators import impute, insights, left_out, quality, sampling, staging
from panelkit.plans.inputs import (
    median_curated,
    permissive_staging,
    raw_usage,
    strict_staging,
)

LAGS = ["lusage1", "lusage2", "lusage3"]
DESCRIBED = [preset.TARGET, *preset.LAG_COLUMNS, "size_sqft"]


# Staging -----------------------------------------------------------------


def stage_usage_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict staging rows: study window, zip code and cell present, run stamp."""
    return strict_staging(spark, data_dir)


def stage_usage_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row plus its billing date."""
    return permissive_staging(spark, data_dir)


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows strict staging drops, with the first rule each fails."""
    return staging.staging_rejects(raw_usage(spark, data_dir))


def column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected raw columns over the whole table (a pruned scan)."""
    return raw_usage(spark, data_dir).select("hh_id", "year", "month", "zipcode", "lusage")


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100,000 staged rows for exploration."""
    return sampling.capped_extract(strict_staging(spark, data_dir), preset.EXTRACT_ROWS)


def complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with both usage and its April-2009 lag."""
    return staging.complete_pairs(strict_staging(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with the label, its known flag and the 24 model features."""
    return staging.labelled_rows(strict_staging(spark, data_dir))


# Quality -----------------------------------------------------------------


def dq_suite_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six checks in one pass over strict staging."""
    return quality.dq_suite(strict_staging(spark, data_dir))


def dq_suite_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six checks in one pass over permissive staging, where range violations show."""
    return quality.dq_suite(permissive_staging(spark, data_dir))


def missingness_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every raw column with the table's row count."""
    return quality.missingness_by_column(raw_usage(spark, data_dir), preset.RAW_COLUMNS)


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged row count and missing usage, floor area and children."""
    return quality.eda_summary(strict_staging(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household-months held by several raw rows, exact repeats told from conflicts."""
    return quality.duplicate_keys(raw_usage(spark, data_dir), preset.KEY_COLUMNS, preset.RAW_COLUMNS)


def one_hot_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows with more than one size or income dummy set."""
    return quality.one_hot_violations(strict_staging(spark, data_dir))


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the seven required columns over candidate curated rows."""
    return quality.required_field_violations(strict_staging(spark, data_dir))


# Median cascade ------------------------------------------------------------


def mozip_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 1: exact median usage per (year, month, mozip)."""
    return impute.group_medians(strict_staging(spark, data_dir), ["year", "month", "mozip"])


def zip_month_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 2: exact median usage per (zipcode, month), years pooled."""
    return impute.group_medians(strict_staging(spark, data_dir), ["zipcode", "month"])


def global_median_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier 3: exact median usage over all staged rows."""
    return impute.global_median(strict_staging(spark, data_dir))


def median_cascade_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged row's usage after the cascade and the tier that supplied it."""
    return impute.cascade_fill_report(strict_staging(spark, data_dir))


def cascade_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows per cascade tier, observed rows as tier 0."""
    return impute.tier_counts(strict_staging(spark, data_dir))


# Insights ------------------------------------------------------------------


def monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal profile: mean usage and rows per month after imputation."""
    return insights.monthly_usage(median_curated(spark, data_dir))


def monthly_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage, rows and imputed rows per (year, month) after imputation."""
    return insights.monthly_usage_by_year(median_curated(spark, data_dir))


def imputed_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and imputed curated rows per month; which rows get imputed is known before any median is."""
    staged = strict_staging(spark, data_dir)
    return insights.imputed_by_month(staged.withColumn("was_imputed", F.col(preset.TARGET).isNull()))


def lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of curated usage with the April to June 2009 lags."""
    return insights.lag_correlations(median_curated(spark, data_dir), preset.TARGET, LAGS)


def lag_correlations_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag correlations of curated usage per calendar month."""
    return insights.lag_correlations_by_month(median_curated(spark, data_dir), preset.TARGET, LAGS)


def pre_post_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, mean, rows and missing/imputed count before and after imputation."""
    staged = strict_staging(spark, data_dir)
    return insights.pre_post_summary(staged, impute.impute_median_cascade(staged))


def usage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of staged usage."""
    return insights.histogram(strict_staging(spark, data_dir), preset.TARGET, preset.HISTOGRAM_BINS)


def pre_post_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of usage before and after imputation, each over its own range."""
    staged = strict_staging(spark, data_dir)
    return insights.pre_post_histogram(staged, impute.impute_median_cascade(staged))


def approx_median_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median of staged usage and the exact value count."""
    return insights.approx_median(strict_staging(spark, data_dir))


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 101 approximate percentile boundaries of staged usage."""
    return insights.approx_percentiles(strict_staging(spark, data_dir))


def describe_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of usage, lags and floor area."""
    return insights.describe(strict_staging(spark, data_dir), DESCRIBED)


def sample_usage_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 20,000 staged rows with usage and its April-2009 lag."""
    staged = strict_staging(spark, data_dir).na.drop(subset=[preset.TARGET, "lusage1"])
    picked = sampling.seeded_sample(staged, preset.SAMPLE_ROWS, preset.USAGE_SAMPLE_SEED, preset.RAW_COLUMNS)
    return picked.select("hh_id", "year", "month", preset.TARGET, "lusage1")


# Panel health ----------------------------------------------------------------


def household_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per household: study months observed and missing, first and last period (dropout)."""
    return quality.household_coverage(strict_staging(spark, data_dir))


def mozip_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows by how their zip-month cell code agrees with zip code and period."""
    return quality.mozip_consistency(strict_staging(spark, data_dir))


def usage_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed readings more than 1.5 log units from their cell's exact median."""
    return impute.usage_outliers(strict_staging(spark, data_dir))


def median_fill_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the median cascade's fills miss known usage, per tier, leaving out each reading in turn."""
    return left_out.median_backtest(strict_staging(spark, data_dir))


def usage_change_since_2009(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in household usage against the same month of 2009, per zip code and billing month."""
    return insights.usage_change(strict_staging(spark, data_dir))
