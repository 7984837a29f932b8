"""Publishing, model-fitting and policy jobs against their reference SQL in DuckDB."""

import os

import pytest

from panelkit.plans import access, layers, models, publish, readings
from panelkit.plans import sql as ref
from tests.compare import assert_same_rows, duck_rows

CASES = [
    (publish.stage_and_store, ref.STAGE_USAGE_STRICT, False),
    (publish.stage_permissive_and_store, ref.STAGE_USAGE_PERMISSIVE, False),
    (publish.median_impute_publish, ref.MEDIAN_CURATED, False),
    (publish.publish_curated_restart, ref.PUBLISHED_CURATED, False),
    (publish.append_curated, ref.APPENDED_TWICE, False),
    (publish.partitioned_write, ref.ROWS_PER_PERIOD, True),
    (publish.duplicate_uploads, ref.DUPLICATE_UPLOADS, False),
    (readings.curated_dedup, ref.CURATED_DEDUP, False),
    (readings.zip_month_energy, ref.ZIP_MONTH_ENERGY, False),
    (readings.delivery_monitor, ref.DELIVERY_MONITOR, False),
    (readings.usage_revisions, ref.USAGE_REVISIONS, False),
    (layers.layer_reconciliation, ref.LAYER_RECONCILIATION, False),
    (models.numeric_feature_medians, ref.NUMERIC_FEATURE_MEDIANS, False),
    (models.categorical_feature_modes, ref.CATEGORICAL_FEATURE_MODES, False),
    (models.one_hot_features, ref.ONE_HOT_FEATURES, False),
    (models.feature_matrix, ref.FEATURE_MATRIX, False),
    (access.row_policy_view, ref.ROW_POLICY_VIEW, False),
    (access.column_policy_view, ref.COLUMN_POLICY_VIEW, False),
    (access.scoped_monthly_usage, ref.SCOPED_MONTHLY_USAGE, True),
    (access.grantee_access_summary, ref.GRANTEE_ACCESS_SUMMARY, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, statement, ordered):
    data_dir = os.path.join(data_root, folder)
    got = job(spark, data_dir)
    want = duck_rows(data_dir, statement)
    assert_same_rows(got.collect(), want, ordered=ordered)
