"""Median-cascade imputation of the usage target.

A missing target takes the first non-NULL of: the exact median of its
``(year, month, mozip)`` cell, the exact median of its ``(zipcode, month)``
with both years pooled, and the exact median of the whole table. Medians are
taken over observed values only, repeats counted. A NULL key matches no group,
so that row falls through to the next tier (a plain equi-join does exactly
that; a window or a null-safe join would not).

Plan: each tier is a partially aggregated ``groupBy`` over (keys, target) only,
and the resulting one-row-per-group tables are joined back to the wide staged
rows. Those tables are small, so they are broadcast after a size check and the
wide table is never shuffled; the global median is a single scalar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.joins import lookup_join
from panelkit.operators.quantiles import exact_median


def group_medians(
    staged: DataFrame, keys: Sequence[str], target: str = preset.TARGET, **kw
) -> DataFrame:
    """Exact median and observed count of ``target`` per group of ``keys``.

    Returns ``keys..., median_lusage, n_observed``; groups whose every value
    is NULL get a NULL median.
    """
    return exact_median(staged, target, keys, name="median_lusage", **kw).select(
        *keys, "median_lusage", "n_observed"
    )


def global_median(staged: DataFrame, target: str = preset.TARGET, **kw) -> DataFrame:
    """One row: exact median of all observed ``target`` values and their count."""
    return exact_median(staged, target, (), name="median_lusage", **kw).select("median_lusage", "n_observed")


def with_cascade(
    staged: DataFrame,
    target: str = preset.TARGET,
    tiers: Sequence[Sequence[str]] = preset.CASCADE_TIERS,
    **kw,
) -> DataFrame:
    """Adds ``_fill`` (the cascade value) and ``tier`` to every staged row.

    ``tier`` is 0 for an observed target, else the first tier whose median is
    non-NULL (the last is the global median), and NULL only when the table has
    no observed value at all.
    """
    out = staged
    fills: list[Column] = []
    # No group holds more values than the whole table: one count can prove
    # every tier's groups small and spare each tier its own size scan.
    kw.setdefault("max_group_hint", staged.agg(F.count(target)).first()[0])
    for i, keys in enumerate(tiers, start=1):
        keys = list(keys)
        present = staged.na.drop(subset=keys)
        med = (
            group_medians(present, keys, target, **kw)
            .select(*keys, F.col("median_lusage").alias(f"_m{i}"))
            .persist()
        )
        out = lookup_join(out, med, on=keys, how="left")
        fills.append(F.col(f"_m{i}"))
    overall = global_median(staged, target, **kw).first()["median_lusage"]
    fills.append(F.lit(overall).cast("double"))

    tier = F.when(F.col(target).isNotNull(), F.lit(0))
    for i, f in enumerate(fills, start=1):
        tier = tier.when(f.isNotNull(), F.lit(i))
    return out.withColumn("_fill", F.coalesce(*fills)).withColumn("tier", tier.cast("long"))


def impute_median_cascade(
    staged: DataFrame,
    target: str = preset.TARGET,
    tiers: Sequence[Sequence[str]] = preset.CASCADE_TIERS,
    strategy: str = preset.MEDIAN_STRATEGY,
    **kw,
) -> DataFrame:
    """Staged rows with a missing target filled by the cascade, plus provenance.

    ``was_imputed`` is true exactly where the target was NULL before the fill,
    with ``impute_strategy`` set to ``strategy`` whatever tier filled it; other
    rows get (false, NULL) and keep their value. If no value is observed at all,
    filled rows stay NULL but are still flagged. Column order: the staged
    columns, then ``was_imputed`` and ``impute_strategy``.
    """
    cols = staged.columns
    filled = with_cascade(staged, target, tiers, **kw)
    missing = F.col(target).isNull()
    return filled.select(
        *[F.coalesce(F.col(target), F.col("_fill")).alias(target) if c == target else F.col(c) for c in cols],
        missing.alias("was_imputed"),
        F.when(missing, F.lit(strategy)).alias("impute_strategy"),
    )


def cascade_fill_report(staged: DataFrame, target: str = preset.TARGET, **kw) -> DataFrame:
    """Per staged row: key columns, the target after the fill, and the tier that supplied it."""
    filled = with_cascade(staged, target, **kw)
    return filled.select(
        "hh_id", "year", "month", "zipcode", "mozip",
        F.coalesce(F.col(target), F.col("_fill")).alias(target),
        "tier",
    )


def tier_counts(staged: DataFrame, target: str = preset.TARGET, n_tiers: int = 3, **kw) -> DataFrame:
    """Staged rows per cascade tier 0..n_tiers, always one row per tier (0 if none)."""
    spark = staged.sparkSession
    counts = with_cascade(staged, target, **kw).groupBy("tier").agg(F.count("*").alias("n"))
    all_tiers = spark.range(0, n_tiers + 1).select(F.col("id").alias("tier"))
    return (
        all_tiers.join(F.broadcast(counts), on="tier", how="left")
        .select("tier", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"))
        .orderBy("tier")
    )


def usage_outliers(
    staged: DataFrame, threshold: float = 1.5, target: str = preset.TARGET, **kw
) -> DataFrame:
    """Observed readings whose distance from their cell's exact median exceeds ``threshold``.

    The cell is the first cascade tier, ``(year, month, mozip)``; log usage
    makes the distance a ratio (1.5 is a factor of about 4.5). Returns the key,
    the cell, the reading, the cell median and the signed deviation.
    """
    keys = list(preset.CASCADE_TIERS[0])
    med = group_medians(staged.na.drop(subset=keys), keys, target, **kw).select(*keys, "median_lusage").persist()
    joined = lookup_join(staged.where(F.col(target).isNotNull()), med, on=keys, how="inner")
    dev = F.col(target) - F.col("median_lusage")
    return joined.where(F.abs(dev) > threshold).select(
        "hh_id", "year", "month", "mozip", target, F.col("median_lusage").alias("cell_median"), dev.alias("deviation")
    )
