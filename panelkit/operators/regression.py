"""Regression with MLlib's feature pipeline and ``LinearRegression``, and error metrics.

This is the general path for any MLlib estimator: fills and one-hot encoding
as pipeline stages, vectors assembled, and ``LinearRegression`` fitted. The
jobs use the exact two-pass solver of :mod:`panelkit.operators.linear`, which
gives the same minimiser (checked in the tests) without iterating over the
data; this path remains for callers who want a ``PipelineModel``.

The ridge objective is ``sum (y - b - x.w)^2 + alpha * |w|^2`` with an
unpenalised intercept and no feature scaling. MLlib's ``LinearRegression``
minimises ``1/(2n) sum (y - b - x.w)^2 + lambda/2 * |w|^2`` after dividing the
label by its standard deviation ``s`` and with ``standardization=False``
keeping the penalty on the original coefficients; the two agree when
``lambda = alpha * s / n``. The normal-equation solver (up to 4,096 features)
uses the population deviation of the label and L-BFGS the sample deviation, so
the solver is chosen explicitly and ``s`` to match.

Fitting runs distributed passes over the assembled rows (a Gram matrix for
the normal solver, gradients for L-BFGS); only the coefficients reach the
driver. Scoring is a map over rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import count_where
from panelkit.operators.features import FEATURES_COL, FeatureFills, feature_names, fit_features
from panelkit.operators.linear import NoLabelledRowsError
from panelkit.operators.quantiles import exact_median

# Largest feature count of MLlib's normal-equation solver.
NORMAL_SOLVER_MAX_FEATURES = 4096
LBFGS_MAX_ITER = 1000
LBFGS_TOL = 1e-12
PREDICTION = "lusage_pred_model"


@dataclass
class FittedRegression:
    """A fitted feature pipeline plus regression, with what describes it."""

    model: PipelineModel
    fills: FeatureFills
    names: list[str]
    n_train: int
    solver: str

    def predict(self, df: DataFrame, name: str = PREDICTION) -> DataFrame:
        """``df`` with one extra column ``name``: the prediction for each row."""
        cols = df.columns
        return self.model.transform(df).select(*cols, F.col("prediction").alias(name))

    def coefficients(self, spark) -> DataFrame:
        """One row per feature (numbers by column, indicators 'column=value') plus 'intercept'."""
        lr = self.model.stages[-1]
        coef = lr.coefficients.toArray().tolist()
        rows = list(zip(self.names, coef)) + [("intercept", float(lr.intercept))]
        return spark.createDataFrame(rows, "feature string, coefficient double")


def fit_regression(
    train: DataFrame,
    label: str = preset.TARGET,
    alpha: float = preset.RIDGE_ALPHA,
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
    max_iter: int = LBFGS_MAX_ITER,
    tol: float = LBFGS_TOL,
) -> FittedRegression:
    """Fits fills, encoding and the regression on the labelled rows of ``train``.

    ``alpha`` is the ridge penalty; 0 gives plain least squares (any minimiser
    when the design is singular, which fixes the fitted values).
    """
    labelled = train.where(F.col(label).isNotNull())
    if labelled.isEmpty():
        raise NoLabelledRowsError(f"no row has a non-NULL {label}; nothing to train on")
    fills, features = fit_features(labelled, numeric, categorical)
    names = feature_names(features)
    assembled = features.transform(labelled).select(F.col(label).alias("label"), FEATURES_COL).persist()
    stats = assembled.agg(
        F.count("*").alias("n"), F.stddev_pop("label").alias("sp"), F.stddev_samp("label").alias("ss")
    ).first()
    n = stats["n"]
    solver = "normal" if len(names) <= NORMAL_SOLVER_MAX_FEATURES else "l-bfgs"
    label_sd = stats["sp"] if solver == "normal" else stats["ss"]
    label_sd = 0.0 if label_sd is None or math.isnan(label_sd) else label_sd
    reg = alpha * label_sd / n if alpha > 0 else 0.0
    lr = LinearRegression(
        featuresCol=FEATURES_COL,
        labelCol="label",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        solver=solver,
        maxIter=max_iter,
        tol=tol,
    )
    lr_model = lr.fit(assembled)
    assembled.unpersist()
    return FittedRegression(PipelineModel(stages=[*features.stages, lr_model]), fills, names, n, solver)


def holdout_metrics(scored: DataFrame, label: str = preset.TARGET, pred: str = PREDICTION) -> DataFrame:
    """One row: R-squared and mean absolute error over the test rows, and both split sizes."""
    test = F.col("split") == "test"
    err = F.col(label) - F.col(pred)
    return scored.agg(
        (F.lit(1.0) - F.try_divide(F.avg(F.when(test, err * err)), F.var_pop(F.when(test, F.col(label))))).alias(
            "r2"
        ),
        F.avg(F.when(test, F.abs(err))).alias("mae"),
        count_where(F.col("split") == "train").alias("n_train"),
        count_where(test).alias("n_test"),
    )


def error_metrics(scored: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """One row of regression errors over ``scored``.

    Mean absolute, mean squared and mean squared log error (NULL if a log is
    undefined), median absolute error (exact, interpolated), R-squared and
    explained variance (population variances).
    """
    y, p = F.col(label), F.col(pred)
    e = y - p
    undefined = count_where((y <= -1) | (p <= -1))
    moments = scored.agg(
        F.avg(F.abs(e)).alias("mean_absolute_error"),
        F.avg(e * e).alias("mean_squared_error"),
        F.when(undefined == 0, F.avg(F.pow(F.log1p(y) - F.log1p(p), 2))).alias("mean_squared_log_error"),
        (F.lit(1.0) - F.try_divide(F.avg(e * e), F.var_pop(y))).alias("r2_score"),
        (F.lit(1.0) - F.try_divide(F.var_pop(e), F.var_pop(y))).alias("explained_variance"),
        F.lit(0).alias("_one"),
    )
    med = exact_median(scored.select(F.abs(e).alias("_ae")), "_ae", name="median_absolute_error").select(
        "median_absolute_error", F.lit(0).alias("_one")
    )
    return moments.join(med, on="_one").select(
        "mean_absolute_error",
        "mean_squared_error",
        "mean_squared_log_error",
        "median_absolute_error",
        "r2_score",
        "explained_variance",
    )


def errors_by(scored: DataFrame, keys: Sequence[str], label: str = preset.TARGET, prediction: str = PREDICTION) -> DataFrame:
    """Per group: tested rows, mean absolute error, bias (label minus prediction) and R-squared.

    R-squared is NULL where all labels of a group are equal.
    """
    e, y = F.col(label) - F.col(prediction), F.col(label)
    spread = F.when(F.min(y) < F.max(y), F.var_pop(y))
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_test"), F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"), (1 - F.avg(e * e) / spread).alias("r2")
    )
