"""Model jobs: feature fitting reports, ridge imputation and plain regression.

Training rows are the labelled (non-NULL usage) rows of strict staging. The
ridge penalty is 1.0 on the 24 features; the holdout split hashes the seed
with the row key.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import pearson
from panelkit.operators import features, linear, regression
from panelkit.operators.impute import with_cascade
from panelkit.operators.insights import describe
from panelkit.operators.sampling import seeded_sample
from panelkit.operators.staging import stage_strict
from panelkit.plans.inputs import read_table, strict_staging
from panelkit.plans.publish import default_store
from panelkit.sources.models import ModelRegistry
from panelkit.sources.tables import PanelStore

PRED = regression.PREDICTION


def fit_ridge(train: DataFrame) -> linear.LinearModel:
    """Ridge (penalty 1.0) on the 24 features over the labelled rows of ``train``."""
    return linear.fit_linear(train, alpha=preset.RIDGE_ALPHA)


def labelled(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    return strict_staging(spark, data_dir, run_ts).where(F.col(preset.TARGET).isNotNull())


# Feature fitting -----------------------------------------------------------------


def numeric_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact medians that fill the eight numeric features, over labelled rows."""
    return features.numeric_medians(labelled(spark, data_dir))


def categorical_feature_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent values (ties to the smallest) that fill the sixteen categorical features."""
    return features.categorical_modes(labelled(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (feature, value) of the one-hot encoding, with its labelled row count."""
    rows = labelled(spark, data_dir)
    fills = features.FeatureFills.fit(rows)
    return features.one_hot_vocabulary(rows, fills)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-format feature vectors of every staged row, fitted on labelled rows."""
    staged = strict_staging(spark, data_dir)
    rows = staged.where(F.col(preset.TARGET).isNotNull()).select(*preset.FEATURES)
    n_rows = rows.count()
    counts = features.value_counts(rows).persist()
    fills = features.FeatureFills.fit(rows, counts=counts, max_group_hint=n_rows)
    # After the fill each category takes exactly the values it had (its mode is one of them).
    vocab = counts.select("feature", "value")
    return features.feature_entries(staged, fills, vocab)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded ~80/20 split of labelled rows; rows sharing a key share a side."""
    return features.holdout_split(labelled(spark, data_dir)).select("hh_id", "year", "month", "split")


# Ridge on all labelled rows ---------------------------------------------------------


def _ridge_all(spark: SparkSession, data_dir: str) -> tuple[DataFrame, linear.LinearModel]:
    staged = strict_staging(spark, data_dir)
    return staged, fit_ridge(staged)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients (and intercept) of the ridge fit on all labelled rows."""
    _, fit = _ridge_all(spark, data_dir)
    return fit.coefficients(spark)


def ridge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge prediction for every staged row."""
    staged, fit = _ridge_all(spark, data_dir)
    return fit.predict(staged, PRED).select("hh_id", "year", "month", preset.TARGET, PRED)


def prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of predicted with actual usage over observed staged rows."""
    staged, fit = _ridge_all(spark, data_dir)
    observed = fit.predict(staged.where(F.col(preset.TARGET).isNotNull()), PRED)
    both = F.col(preset.TARGET).isNotNull() & F.col(PRED).isNotNull()
    return observed.agg(pearson(preset.TARGET, PRED).alias("corr"), F.count(F.when(both, 1)).alias("n_pairs"))


def sample_pred_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample (seed 1) of up to 20,000 observed rows with actual and predicted usage."""
    staged, fit = _ridge_all(spark, data_dir)
    observed = fit.predict(staged.where(F.col(preset.TARGET).isNotNull()), PRED)
    picked = seeded_sample(observed, preset.SAMPLE_ROWS, preset.PREDICTION_SAMPLE_SEED, preset.RAW_COLUMNS)
    return picked.select("hh_id", "year", "month", preset.TARGET, PRED)


def describe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of actual and predicted usage."""
    staged, fit = _ridge_all(spark, data_dir)
    return describe(fit.predict(staged, PRED), [preset.TARGET, PRED])


# Ridge imputation on the seeded 80% ---------------------------------------------------


def ridge_impute(staged: DataFrame) -> tuple[DataFrame, linear.LinearModel]:
    """Staged rows with ``split``, the prediction of the model fitted on the training
    side, usage filled where missing, and provenance."""
    split = features.holdout_split(staged)
    fit = fit_ridge(split.where(F.col("split") == "train"))
    scored = fit.predict(split, PRED)
    missing = F.col(preset.TARGET).isNull()
    out = scored.select(
        *[F.coalesce(F.col(c), F.col(PRED)).alias(c) if c == preset.TARGET else F.col(c) for c in staged.columns],
        missing.alias("was_imputed"),
        F.when(missing, F.lit(preset.RIDGE_STRATEGY)).alias("impute_strategy"),
        PRED,
        "split",
    )
    return out, fit


def run_ridge_job(store: PanelStore, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Writes ``imputed_model`` and ``model_metrics`` and appends to curated (refused on
    NULL required columns). Returns (imputed_model, model_metrics) as written."""
    out, _ = ridge_impute(staged)
    store.overwrite("imputed_model", out)
    written = store.read("imputed_model")
    # Test rows are labelled, so their usage is the observed value.
    metrics = regression.holdout_metrics(written)
    store.overwrite("model_metrics", metrics.coalesce(1))
    store.create("curated_usage", preset.CURATED_SCHEMA, partition_by=["period_date"])
    store.append_checked("curated_usage", written, partition_by=["period_date"])
    return written, store.read("model_metrics")


def ridge_impute_publish(spark: SparkSession, data_dir: str, run_ts: datetime = preset.DEFAULT_RUN_TS) -> DataFrame:
    """The model job: ridge fitted on the seeded 80%, missing usage filled by its predictions."""
    store = default_store(spark, data_dir, "ridge-job")
    return run_ridge_job(store, strict_staging(spark, data_dir, run_ts))[0]


def ridge_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and mean absolute error on the holdout, with both split sizes; replaces model_metrics."""
    store = default_store(spark, data_dir, "ridge-metrics")
    out, _ = ridge_impute(strict_staging(spark, data_dir))
    store.overwrite("model_metrics", regression.holdout_metrics(out).coalesce(1))
    return store.read("model_metrics")


def baseline_vs_ridge_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """For staged rows with missing usage: the median-cascade fill, the ridge fill and their difference."""
    staged = strict_staging(spark, data_dir)
    cascade = with_cascade(staged).withColumnRenamed("_fill", "fill_median").drop("tier")
    cascade = cascade.drop(*[c for c in cascade.columns if c.startswith("_m")])
    _, fit = ridge_impute(staged)
    return fit.predict(cascade.where(F.col(preset.TARGET).isNull()), PRED).select(
        "hh_id",
        "year",
        "month",
        "fill_median",
        F.col(PRED).alias("fill_ridge"),
        (F.col(PRED) - F.col("fill_median")).alias("diff"),
    )


def out_of_time_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the ridge model, trained on 2010, for each month of 2011."""
    rows = labelled(spark, data_dir)
    first, last = preset.VALID_YEARS
    fit = fit_ridge(rows.where(F.col("year") == first))
    tested = fit.predict(rows.where(F.col("year") == last), PRED)
    return regression.errors_by(tested, ["month"]).orderBy("month")


# Plain linear regression ---------------------------------------------------------


def registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, default_store(spark, data_dir, "models").root)


def linear_model_train(spark: SparkSession, data_dir: str, name: str = preset.LINEAR_MODEL_NAME) -> DataFrame:
    """Trains plain least squares on the seeded 80%, stores it under ``name`` with its
    evaluation on the held-out rows, and returns that evaluation."""
    split = features.holdout_split(strict_staging(spark, data_dir))
    fit = linear.fit_linear(split.where(F.col("split") == "train"), alpha=0.0)
    test = split.where(F.col("split") == "test")
    scored = fit.predict(test, "prediction").withColumnRenamed(preset.TARGET, "label")
    metrics = regression.error_metrics(scored)
    n_eval = test.count()
    evaluation = metrics.select(
        F.lit(name).alias("model_name"),
        F.lit(fit.n_train).cast("long").alias("n_train"),
        F.lit(n_eval).cast("long").alias("n_eval"),
        *metrics.columns,
    )
    reg = registry(spark, data_dir)
    reg.save_linear(name, fit, evaluation)
    return reg.evaluation(name)


def linear_model_evaluate(spark: SparkSession, data_dir: str, name: str = preset.LINEAR_MODEL_NAME) -> DataFrame:
    """Fits plain least squares on all labelled rows, stores it, loads it back by name and
    evaluates it on the labelled rows."""
    rows = labelled(spark, data_dir)
    reg = registry(spark, data_dir)
    reg.save_linear(f"{name}_all", linear.fit_linear(rows, alpha=0.0))
    model = reg.load_linear(f"{name}_all")
    scored = model.predict(rows, "prediction").select(F.col(preset.TARGET).alias("label"), "prediction")
    return regression.error_metrics(scored)


def evaluate_stored_model(reg: ModelRegistry, name: str, rows: DataFrame) -> DataFrame:
    """Error metrics of the stored model ``name`` over labelled rows; nothing is fitted."""
    scored = reg.load_linear(name).predict(rows, "prediction").select(F.col(preset.TARGET).alias("label"), "prediction")
    scored = scored.persist()
    return regression.error_metrics(scored).select(
        F.lit(scored.count()).cast("long").alias("n_eval"),
        "mean_absolute_error", "mean_squared_error", "median_absolute_error", "r2_score",
    )


def stored_model_evaluate(spark: SparkSession, data_dir: str, name: str = f"{preset.LINEAR_MODEL_NAME}_stored") -> DataFrame:
    """Fits plain least squares on the raw panel and stores it, then evaluates the stored
    model on newly delivered readings."""
    reg = registry(spark, data_dir)
    reg.save_linear(name, linear.fit_linear(labelled(spark, data_dir), alpha=0.0))
    delivered = stage_strict(read_table(spark, data_dir, "usage_readings").select(*preset.RAW_COLUMNS))
    return evaluate_stored_model(reg, name, delivered.where(F.col(preset.TARGET).isNotNull()))
