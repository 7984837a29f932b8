"""Model features: holdout split, NULL fills, one-hot vocabulary and the feature pipeline.

The 24 features are eight numbers (``month``, ``size_sqft``, the six lags)
and sixteen categories (``mozip``, ``zipcode`` and fourteen flags). Fitting
on the training rows:

* a numeric NULL becomes the exact median of that feature's observed values;
* a categorical NULL becomes its most frequent value, ties to the smallest;
* every category value seen then gets one 0/1 indicator, none dropped; a
  value not seen in training gets all zeros. No scaling.

The fills, vocabulary and counts are aggregates (per-feature medians and
per-(feature, value) counts); only those summaries, whose size is bounded by
the feature domains, reach the driver. The fitted transformation is a stock
``PipelineModel`` (a ``SQLTransformer`` holding the fills as literals, then
``StringIndexer``, ``OneHotEncoder`` and ``VectorAssembler``), so it can be
saved and reloaded with the model.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.joins import lookup_join
from panelkit.operators.quantiles import exact_percentiles

FEATURES_COL = "features"
# Filled copies of the feature columns carry this prefix, so the originals stay.
FILLED = "f__"


def holdout_split(
    df: DataFrame,
    label: str = preset.TARGET,
    fraction: float = preset.HOLDOUT_FRACTION,
    seed: int = preset.HOLDOUT_SEED,
    keys: Sequence[str] = preset.KEY_COLUMNS,
) -> DataFrame:
    """Adds ``split``: 'test' for a seeded pseudo-random ``fraction`` of labelled rows,
    'train' for the rest, NULL for unlabelled rows.

    The draw hashes the seed with the row key, so rows sharing a key share a
    side and the split does not depend on partitioning or file order.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(10_000))
    side = F.when(bucket < int(round(fraction * 10_000)), F.lit("test")).otherwise(F.lit("train"))
    return df.withColumn("split", F.when(F.col(label).isNotNull(), side))


def as_category(c: str) -> Column:
    """A categorical feature as text; flags become 'true'/'false'."""
    return F.col(c).cast("string")


def _long_numeric(df: DataFrame, numeric: Sequence[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in numeric]))
    )


def _long_categorical(df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    return df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), as_category(c).alias("value")) for c in categorical]))
    )


def numeric_medians(
    df: DataFrame, numeric: Sequence[str] = preset.NUMERIC_FEATURES, max_group_hint: int | None = None
) -> DataFrame:
    """Per numeric feature: exact median of its observed values and their count.

    ``max_group_hint`` (such as the row count) bounds every feature's value count.
    """
    long = _long_numeric(df, numeric)
    return exact_percentiles(long, "x", [0.5], ["feature"], ["median"], max_group_hint=max_group_hint).select(
        "feature", "median", "n_observed"
    )


def value_counts(df: DataFrame, categorical: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Rows per (feature, non-NULL value) of each categorical feature."""
    return (
        _long_categorical(df, categorical)
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )


def categorical_modes(df: DataFrame, categorical: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Per categorical feature: most frequent value (ties to the smallest) and its count.

    A feature with no value gets a NULL mode and n = 0.
    """
    return modes_from_counts(value_counts(df, categorical), categorical)


def modes_from_counts(counts: DataFrame, categorical: Sequence[str] = preset.CATEGORICAL_FEATURES) -> DataFrame:
    """Modes (ties to the smallest value) from per-(feature, value) counts."""
    spark = counts.sparkSession
    best = (
        counts
        .groupBy("feature")
        .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_b"))
        .select("feature", F.col("_b.value").alias("mode"), (-F.col("_b.neg")).alias("n"))
    )
    names = spark.createDataFrame([(c,) for c in categorical], "feature string")
    return names.join(best, on="feature", how="left").select(
        "feature", "mode", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")
    )


@dataclass
class FeatureFills:
    """Fitted NULL fills: numeric medians and categorical modes."""

    medians: dict[str, float | None]
    modes: dict[str, str | None]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str] = preset.NUMERIC_FEATURES,
        categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
        counts: DataFrame | None = None,
        max_group_hint: int | None = None,
    ) -> FeatureFills:
        """Fills fitted on ``train``; ``counts`` may pass its per-(feature, value)
        counts when the caller already has them."""
        med = {r["feature"]: r["median"] for r in numeric_medians(train, numeric, max_group_hint).collect()}
        counts = counts if counts is not None else value_counts(train, categorical)
        mode = {r["feature"]: r["mode"] for r in modes_from_counts(counts, categorical).collect()}
        return cls({c: med.get(c) for c in numeric}, {c: mode.get(c) for c in categorical})

    def expr(self, c: str) -> Column:
        """The filled value of feature ``c``: a double for numbers, text for categories."""
        if c in self.medians:
            return F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
        return F.coalesce(as_category(c), F.lit(self.modes[c]).cast("string"))

    def columns(self) -> list[Column]:
        """Filled feature columns (numbers as double, categories as text), named as the inputs."""
        return [self.expr(c).alias(c) for c in [*self.medians, *self.modes]]

    def sql(self) -> str:
        """The fills as one SQL statement for a saveable ``SQLTransformer`` stage.

        Every input column is kept; filled copies are added under ``FILLED`` names.
        """
        parts = ["*"]
        for c, m in self.medians.items():
            parts.append(f"coalesce(CAST(`{c}` AS DOUBLE), {_double_literal(m)}) AS `{FILLED}{c}`")
        for c, m in self.modes.items():
            parts.append(f"coalesce(CAST(`{c}` AS STRING), {_string_literal(m)}) AS `{FILLED}{c}`")
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def _double_literal(v: float | None) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"{float(v)!r}D"


def _string_literal(v: str | None) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def one_hot_vocabulary(
    df: DataFrame, fills: FeatureFills, categorical: Sequence[str] = preset.CATEGORICAL_FEATURES
) -> DataFrame:
    """Every (feature, value) that occurs after the NULL fill, with its row count."""
    filled = df.select(*fills.columns())
    return value_counts(filled, categorical)


def feature_pipeline(
    fills: FeatureFills,
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
) -> Pipeline:
    """Unfitted stages: fills, alphabetical indexing with unseen values mapped to an
    extra last index, one-hot vectors that drop exactly that last slot (so an
    unseen value is all zeros), and assembly of all 24 features."""
    idx = [f"{FILLED}{c}__idx" for c in categorical]
    vec = [f"{FILLED}{c}__vec" for c in categorical]
    return Pipeline(
        stages=[
            SQLTransformer(statement=fills.sql()),
            StringIndexer(
                inputCols=[f"{FILLED}{c}" for c in categorical],
                outputCols=idx,
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
            VectorAssembler(inputCols=[*[f"{FILLED}{c}" for c in numeric], *vec], outputCol=FEATURES_COL),
        ]
    )


def fit_features(
    train: DataFrame,
    numeric: Sequence[str] = preset.NUMERIC_FEATURES,
    categorical: Sequence[str] = preset.CATEGORICAL_FEATURES,
) -> tuple[FeatureFills, PipelineModel]:
    """Fits fills and vocabulary on ``train``; the model maps any table to feature vectors.

    A feature with no value at all in ``train`` has nothing to fill with or
    encode, and is left out of the vectors.
    """
    fills = FeatureFills.fit(train, numeric, categorical)
    used_numeric = [c for c in numeric if fills.medians[c] is not None]
    used_categorical = [c for c in categorical if fills.modes[c] is not None]
    return fills, feature_pipeline(fills, used_numeric, used_categorical).fit(train)


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled vector's slots: numbers by column, indicators as 'column=value'."""
    indexer = next(s for s in model.stages if s.__class__.__name__ == "StringIndexerModel")
    assembler = next(s for s in model.stages if s.__class__.__name__ == "VectorAssembler")
    numeric = [c[len(FILLED):] for c in assembler.getInputCols() if not c.endswith("__vec")]
    names = list(numeric)
    for col, labels in zip(indexer.getInputCols(), indexer.labelsArray):
        names.extend(f"{col[len(FILLED):]}={v}" for v in labels)
    return names


def feature_entries(
    df: DataFrame,
    fills: FeatureFills,
    vocabulary: DataFrame,
    ids: Sequence[str] = ("hh_id", "year", "month"),
) -> DataFrame:
    """Long-format feature vectors: one row per source row and non-zero entry.

    Numeric features appear with their filled value; each indicator that is 1
    appears as 'column=value' with 1.0. Category values outside the vocabulary
    (unseen in training) give no entry. The vocabulary is joined after a size
    check, broadcast when small.
    """
    filled = df.select(*[F.col(i).alias(f"_id_{i}") for i in ids], *fills.columns())
    numeric = filled.select(
        *[f"_id_{i}" for i in ids],
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in fills.medians])),
    )
    cats = filled.select(
        *[f"_id_{i}" for i in ids],
        F.inline(F.array(*[F.struct(F.lit(c).alias("_f"), F.col(c).alias("_v")) for c in fills.modes])),
    )
    vocab = vocabulary.select(F.col("feature").alias("_f"), F.col("value").alias("_v"))
    hits = lookup_join(cats, vocab, on=["_f", "_v"], how="left_semi").select(
        *[f"_id_{i}" for i in ids],
        F.concat(F.col("_f"), F.lit("="), F.col("_v")).alias("feature"),
        F.lit(1.0).alias("value"),
    )
    out = numeric.unionByName(hits)
    return out.select(*[F.col(f"_id_{i}").alias(i) for i in ids], "feature", "value")
