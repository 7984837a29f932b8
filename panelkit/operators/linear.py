"""Exact ridge and least-squares fits from sufficient statistics, in two passes.

The features are numbers plus categories encoded one-hot. One pass sums the
cross-products of the numbers and of the categories with few values; the other
sums them per cell, a combination of values of the large categories
(``mozip``, ``zipcode``) that occurs in the data.

Both passes are partially aggregated by Spark, so a hot zip code or cell is
summed map-side; what reaches the driver grows with the cells that occur, never
with rows or with the product of two categories' values. ``normal_equations``
solves for the weights from there. Where a penalty is zero and the design
singular, the solution with the smallest weights is taken.

Scoring needs no vector assembly: the prediction is a column expression over
the filled features plus a join to each large category's coefficient table,
broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.features import FeatureFills, value_counts
from panelkit.operators.joins import lookup_join
from panelkit.operators.normal_equations import Groups, fit_weights
from panelkit.operators.partitioning import spread

# Categories with at most this many values are encoded inside the dense block.
SMALL_CATEGORY = 32
INTERCEPT = "intercept"


class NoLabelledRowsError(ValueError):
    """There is nothing to train on: no row has a label."""


@dataclass
class LinearModel:
    """Fitted fills and coefficients of a linear model over numbers and one-hot categories."""

    fills: FeatureFills
    intercept: float
    numeric: dict[str, float]
    categorical: dict[str, dict[str, float]]
    n_train: int

    @property
    def names(self) -> list[str]:
        out = list(self.numeric)
        for c, coefs in self.categorical.items():
            out.extend(f"{c}={v}" for v in coefs)
        return out

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per feature (numbers by column, indicators 'column=value') plus 'intercept'."""
        rows = [(n, float(w)) for n, w in self.numeric.items()]
        for c, coefs in self.categorical.items():
            rows.extend((f"{c}={v}", float(w)) for v, w in coefs.items())
        rows.append((INTERCEPT, float(self.intercept)))
        return spark.createDataFrame(rows, "feature string, coefficient double")

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """``df`` plus column ``name``: intercept + w . filled features (unseen values add 0)."""
        spark = df.sparkSession
        filled = {c: self.fills.expr(c) for c in [*self.fills.medians, *self.fills.modes]}
        expr: Column = F.lit(float(self.intercept))
        for c, w in self.numeric.items():
            expr = expr + F.lit(float(w)) * filled[c]
        out = df
        for i, (c, coefs) in enumerate(self.categorical.items()):
            if len(coefs) <= SMALL_CATEGORY:
                term = F.lit(0.0)
                for v, w in coefs.items():
                    term = F.when(filled[c] == F.lit(v), F.lit(float(w))).otherwise(term)
                expr = expr + term
            else:
                key, coef = f"_k{i}", f"_w{i}"
                table = spark.createDataFrame(list(coefs.items()), f"{key} string, {coef} double")
                out = lookup_join(out.withColumn(key, filled[c]), table, on=key, how="left")
                expr = expr + F.coalesce(F.col(coef), F.lit(0.0))
        extra = [c for c in out.columns if c not in df.columns]
        return out.withColumn(name, expr).drop(*extra).select(*df.columns, name)


def fit_linear(
    train: DataFrame,
    label: str = preset.TARGET,
    alpha: float = preset.RIDGE_ALPHA,
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
) -> LinearModel:
    """Minimises ``sum (y - b - x.w)^2 + alpha * |w|^2`` over the labelled rows of ``train``.

    NULL features are filled from the training rows (exact medians, modes with
    ties to the smallest value); every category value seen in training gets one
    indicator; a feature with no value in training is left out. The intercept
    is not penalised and nothing is scaled.
    """
    # Every pass (fills, counts, cross-products, cells) reads the table again: its compressed columns are
    # much smaller than a stored copy of the rows. Only a small table that had to be spread is kept.
    read = train.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("_y"), *numeric, *categorical)
    labelled = spread(read)
    if labelled is not read:
        labelled.persist()
    n_labelled = labelled.count()
    if n_labelled == 0:
        labelled.unpersist()
        raise NoLabelledRowsError(f"no row has a non-NULL {label}; nothing to train on")
    counts = value_counts(labelled, categorical).persist()
    fills = FeatureFills.fit(labelled, numeric, categorical, counts=counts, max_group_hint=n_labelled)
    nums = [c for c in numeric if fills.medians[c] is not None]
    cats = [c for c in categorical if fills.modes[c] is not None]
    # Numbers are centred at their fill medians, which the intercept absorbs;
    # it keeps the cross-products small and the system well conditioned.
    rows = labelled.select(
        "_y",
        *[(fills.expr(c) - F.lit(fills.medians[c])).alias(c) for c in nums],
        *[fills.expr(c).alias(c) for c in cats],
    )

    # After the fill a category takes exactly the values it had (its mode is one).
    vocab: dict[str, list[str]] = {c: [] for c in cats}
    for r in counts.collect():
        if r["feature"] in vocab:
            vocab[r["feature"]].append(r["value"])
    counts.unpersist()
    for c in cats:
        vocab[c].sort()
    large = [c for c in cats if len(vocab[c]) > SMALL_CATEGORY]
    big = max(large, key=lambda c: len(vocab[c])) if large else None
    wide = [c for c in large if c != big]
    small = [c for c in cats if c not in large]

    dense_names = [INTERCEPT, *nums, *[f"{c}={v}" for c in small for v in vocab[c]]]
    dense_cols = [
        F.lit(1.0),
        *[F.col(c) for c in nums],
        *[F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0) for c in small for v in vocab[c]],
    ]
    k = len(dense_cols)

    # Pass 1: cross-products of the dense columns and the label, one k+1 square.
    gram = cross_products(rows.select(*[d.alias(f"_d{i}") for i, d in enumerate(dense_cols)], "_y"))
    n = int(round(gram[0, 0]))
    dd = gram[:k, :k]
    dy = gram[:k, k]

    # Pass 2: per cell (values of the large categories that occur together): rows, dense sums and label sum.
    keys = [big, *wide] if big else []
    if keys:
        cells = rows.groupBy(*keys).agg(
            F.count("*").alias("_c"),
            F.sum("_y").alias("_sy"),
            *[F.sum(d).alias(f"s{i}") for i, d in enumerate(dense_cols)],
        ).toPandas()
        codes = [pd.Categorical(cells[c], categories=vocab[c]).codes.astype(np.int64) for c in keys]
        cells = cells.drop(columns=keys).to_numpy(dtype=float)
    else:
        codes, cells = [], np.zeros((0, k + 2))
    labelled.unpersist()

    groups = [Groups(x, len(vocab[c])) for x, c in zip(codes, keys)] or [Groups(np.zeros(0, np.int64), 0)]
    w_dense, w_wide, w_big = fit_weights(
        dd, dy, cells[:, 0], cells[:, 2:], cells[:, 1], groups[0], groups[1:], float(alpha)
    )

    numeric_coef = {c: float(w_dense[1 + i]) for i, c in enumerate(nums)}
    intercept = float(w_dense[0]) - sum(w * fills.medians[c] for c, w in numeric_coef.items())
    names = [*dense_names, *[f"{c}={v}" for c in [*wide, *keys[:1]] for v in vocab[c]]]
    coef_of = dict(zip(names, np.concatenate([w_dense, w_wide, w_big]).tolist()))
    categorical_coef = {c: {v: coef_of[f"{c}={v}"] for v in vocab[c]} for c in cats}
    return LinearModel(fills, intercept, numeric_coef, categorical_coef, n)


def cross_products(df: DataFrame) -> np.ndarray:
    """``X'X`` of the all-double DataFrame ``df``, summed over every row.

    Each task multiplies its Arrow batches with NumPy and emits the partial
    sums as (i, j, value) rows; a partially aggregated ``groupBy(i, j)`` adds
    them up, so the driver receives k^2 numbers whatever the row count.
    """
    k = len(df.columns)

    def partial(batches):
        acc = np.zeros((k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=float)
            acc += x.T @ x
        yield pd.DataFrame({"i": np.repeat(np.arange(k), k), "j": np.tile(np.arange(k), k), "v": acc.ravel()})

    sums = df.mapInPandas(partial, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((k, k))
    for r in sums.collect():
        out[r["i"], r["j"]] = r["v"]
    return out


def save_model(model: LinearModel, path: str, spark: SparkSession) -> None:
    """Stores fills and coefficients as two small Parquet tables under the new folder ``path``."""
    fill_rows = [(c, "numeric", None if v is None else repr(float(v))) for c, v in model.fills.medians.items()]
    fill_rows += [(c, "categorical", v) for c, v in model.fills.modes.items()]
    spark.createDataFrame(fill_rows, "feature string, kind string, fill string").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{path}/fills")
    coef = [(INTERCEPT, None, float(model.intercept), model.n_train)]
    coef += [(c, None, w, model.n_train) for c, w in model.numeric.items()]
    coef += [(c, v, w, model.n_train) for c, vals in model.categorical.items() for v, w in vals.items()]
    spark.createDataFrame(coef, "feature string, value string, coefficient double, n_train long").write.mode(
        "errorifexists"
    ).parquet(f"{path}/coefficients")


def load_model(path: str, spark: SparkSession) -> LinearModel:
    """Reads back a model stored by :func:`save_model` (sizes bounded by the feature values)."""
    medians, modes = {}, {}
    for r in spark.read.parquet(f"{path}/fills").collect():
        if r["kind"] == "numeric":
            medians[r["feature"]] = None if r["fill"] is None else float(r["fill"])
        else:
            modes[r["feature"]] = r["fill"]
    intercept, n_train, numeric, categorical = 0.0, 0, {}, {}
    for r in spark.read.parquet(f"{path}/coefficients").collect():
        n_train = r["n_train"]
        if r["feature"] == INTERCEPT:
            intercept = r["coefficient"]
        elif r["value"] is None:
            numeric[r["feature"]] = r["coefficient"]
        else:
            categorical.setdefault(r["feature"], {})[r["value"]] = r["coefficient"]
    order = [c for c in modes if c in categorical]
    categorical = {c: dict(sorted(categorical[c].items())) for c in order}
    numeric = {c: numeric[c] for c in medians if c in numeric}
    return LinearModel(FeatureFills(medians, modes), intercept, numeric, categorical, n_train)

