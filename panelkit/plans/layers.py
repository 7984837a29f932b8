"""Reports over the stored layers: reconciliation in SQL, and the curated table's dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.impute import impute_median_cascade
from panelkit.operators.joins import lookup_join
from panelkit.operators.quality import missingness_by_column
from panelkit.operators.staging import stage_strict
from panelkit.plans.inputs import raw_usage, read_table, strict_staging
from panelkit.plans.publish import default_store, publish_curated

# Rows per billing period in each stored layer; periods outside the study window only have raw rows.
LAYER_RECONCILIATION = """
WITH counts AS (
  SELECT year, month, count(*) AS n_raw, 0 AS n_staged, 0 AS n_curated, 0 AS n_imputed
  FROM raw_usage GROUP BY year, month
  UNION ALL
  SELECT year, month, 0, count(*), 0, 0 FROM stg_usage GROUP BY year, month
  UNION ALL
  SELECT year, month, 0, 0, count(*), count_if(was_imputed) FROM curated_usage GROUP BY year, month
)
SELECT year, month, sum(n_raw) AS n_raw, sum(n_staged) AS n_staged, sum(n_curated) AS n_curated, sum(n_imputed) AS n_imputed
FROM counts
GROUP BY year, month"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores raw, staging and curated usage and counts each period's rows in all three by SQL."""
    store = default_store(spark, data_dir, "layers")
    store.overwrite("raw_usage", raw_usage(spark, data_dir))
    store.overwrite("stg_usage", stage_strict(store.read("raw_usage"), preset.DEFAULT_RUN_TS))
    publish_curated(store, impute_median_cascade(store.read("stg_usage")))
    return store.sql(LAYER_RECONCILIATION, "raw_usage", "stg_usage", "curated_usage")


def curated_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the published curated table: type, required flag, description, tag and missing values.

    Types, flags and descriptions are read from the stored table, not from the code that wrote it.
    """
    store = default_store(spark, data_dir, "dictionary")
    curated = publish_curated(store, impute_median_cascade(strict_staging(spark, data_dir)))
    missing = missingness_by_column(curated).select("column_name", "n_null")
    tags = read_table(spark, data_dir, "column_tags").groupBy("column_name").agg(F.min("policy_tag").alias("policy_tag"))
    columns = lookup_join(lookup_join(store.describe("curated_usage"), missing, ["column_name"]), tags, ["column_name"])
    return columns.select("position", "column_name", "data_type", "required", "description", "policy_tag", "n_null").orderBy("position")
