"""Each report job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from panelkit.plans import reports
from panelkit.plans import sql as ref
from tests.compare import assert_same_rows, duck_rows

# (job, reference statement, whether row order is part of the result)
CASES = [
    (reports.stage_usage_strict, ref.STAGE_USAGE_STRICT, False),
    (reports.stage_usage_permissive, ref.STAGE_USAGE_PERMISSIVE, False),
    (reports.staging_rejects, ref.STAGING_REJECTS, False),
    (reports.column_scan, ref.COLUMN_SCAN, False),
    (reports.complete_pairs, ref.COMPLETE_PAIRS, False),
    (reports.labelled_rows, ref.LABELLED_ROWS, False),
    (reports.dq_suite_staging, ref.DQ_SUITE_STAGING, False),
    (reports.dq_suite_raw, ref.DQ_SUITE_RAW, False),
    (reports.eda_summary, ref.EDA_SUMMARY, False),
    (reports.missingness_by_column, ref.MISSINGNESS_BY_COLUMN, False),
    (reports.dq_duplicate_keys, ref.DQ_DUPLICATE_KEYS, False),
    (reports.one_hot_violation_rows, ref.ONE_HOT_VIOLATION_ROWS, False),
    (reports.required_field_violations, ref.REQUIRED_FIELD_VIOLATIONS, False),
    (reports.mozip_month_medians, ref.MOZIP_MONTH_MEDIANS, False),
    (reports.zip_month_medians, ref.ZIP_MONTH_MEDIANS, False),
    (reports.global_median_exact, ref.GLOBAL_MEDIAN_EXACT, False),
    (reports.median_cascade_fill, ref.MEDIAN_CASCADE_FILL, False),
    (reports.cascade_tier_counts, ref.CASCADE_TIER_COUNTS, True),
    (reports.monthly_usage, ref.MONTHLY_USAGE, True),
    (reports.monthly_usage_by_year, ref.MONTHLY_USAGE_BY_YEAR, True),
    (reports.imputed_by_month, ref.IMPUTED_BY_MONTH, True),
    (reports.lag_correlations, ref.LAG_CORRELATIONS, False),
    (reports.lag_correlations_by_month, ref.LAG_CORRELATIONS_BY_MONTH, True),
    (reports.usage_histogram, ref.USAGE_HISTOGRAM, True),
    (reports.pre_post_histogram, ref.PRE_POST_HISTOGRAM, True),
    (reports.describe_usage, ref.DESCRIBE_USAGE, False),
    (reports.household_coverage, ref.HOUSEHOLD_COVERAGE, False),
    (reports.mozip_consistency, ref.MOZIP_CONSISTENCY, True),
    (reports.usage_outliers, ref.USAGE_OUTLIERS, False),
    (reports.median_fill_backtest, ref.MEDIAN_FILL_BACKTEST, True),
    (reports.usage_change_since_2009, ref.USAGE_CHANGE_SINCE_2009, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement, ordered):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    want = duck_rows(data_dir, statement)
    assert_same_rows(got.collect(), want, ordered=ordered)
