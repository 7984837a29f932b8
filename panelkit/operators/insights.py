"""Insight reports over staged and curated rows.

Every report is one or two global or low-cardinality aggregations, so Spark
pre-aggregates map-side and shuffles only partial results. One-row statistics
(ranges, scalars) are taken to the driver as values, never row sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.functions.columns import count_where, pearson
from panelkit.operators.quantiles import exact_percentiles

# Relative rank error of the approximate quantile sketch: 1 / accuracy.
SKETCH_ACCURACY = 10_000


def monthly_usage(curated: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Mean target and row count per calendar month, years pooled, ordered by month.

    The mean skips NULL; the count does not.
    """
    return (
        curated.groupBy("month")
        .agg(F.avg(target).alias("avg_lusage"), F.count("*").alias("n"))
        .orderBy("month")
    )


def monthly_usage_by_year(curated: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Mean target, rows and imputed rows per (year, month), ordered by year then month."""
    return (
        curated.groupBy("year", "month")
        .agg(
            F.avg(target).alias("avg_lusage"),
            F.count("*").alias("n"),
            count_where(F.col("was_imputed")).alias("imputed_n"),
        )
        .orderBy("year", "month")
    )


def imputed_by_month(curated: DataFrame) -> DataFrame:
    """Total and imputed rows per calendar month, ordered by month."""
    return (
        curated.groupBy("month")
        .agg(F.count("*").alias("n"), count_where(F.col("was_imputed")).alias("imputed_n"))
        .orderBy("month")
    )


def lag_correlations(
    curated: DataFrame, target: str = preset.TARGET, lags: Sequence[str] = ("lusage1", "lusage2", "lusage3")
) -> DataFrame:
    """One row: Pearson correlation of the target with each lag over complete pairs."""
    return curated.agg(*[pearson(target, lag).alias(f"corr_l{i}") for i, lag in enumerate(lags, start=1)])


def lag_correlations_by_month(
    curated: DataFrame, target: str = preset.TARGET, lags: Sequence[str] = ("lusage1", "lusage2", "lusage3")
) -> DataFrame:
    """Per calendar month: lag correlations and the month's row count."""
    return (
        curated.groupBy("month")
        .agg(
            *[pearson(target, lag).alias(f"corr_l{i}") for i, lag in enumerate(lags, start=1)],
            F.count("*").alias("n"),
        )
        .orderBy("month")
    )


def approx_median(staged: DataFrame, target: str = preset.TARGET, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row: a sketch-based median (rank error at most N / accuracy) and the exact count.

    The sketch is mergeable, so partial sketches are built per task and only
    they are shuffled.
    """
    return staged.agg(
        F.percentile_approx(target, 0.5, accuracy).alias("approx_median"),
        F.count(target).alias("n_values"),
    )


def approx_percentiles(
    staged: DataFrame,
    target: str = preset.TARGET,
    steps: int = preset.APPROX_QUANTILE_COUNT,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """One row: ``steps + 1`` approximate percentile boundaries, ends exact.

    Element k has a rank within N / accuracy of k * N / steps; element 0 is the
    exact minimum and the last element the exact maximum.
    """
    probs = [k / steps for k in range(steps + 1)]
    sketch = F.percentile_approx(target, probs, accuracy)
    inner = F.slice(sketch, 2, steps - 1)
    arr = F.concat(F.array(F.min(target)), inner, F.array(F.max(target)))
    return staged.agg(F.when(F.count(target) > 0, arr).alias("quantiles"))


def summary_row(df: DataFrame, stage: str, target: str, missing_flag) -> DataFrame:
    """One summary row: approximate median, mean, rows and the missing (or imputed) count."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.percentile_approx(target, 0.5, SKETCH_ACCURACY).cast("double").alias("median"),
        F.avg(target).alias("avg"),
        F.count("*").alias("n"),
        count_where(missing_flag).alias("miss"),
    )


def pre_post_summary(staged: DataFrame, curated: DataFrame, target: str = preset.TARGET) -> DataFrame:
    """Rows ``pre`` (staging) and ``post`` (curated), stacked by position.

    In the post row the imputed count sits in the column named ``miss``.
    """
    pre = summary_row(staged, "pre", target, F.col(target).isNull())
    post = summary_row(curated, "post", target, F.col("was_imputed"))
    return pre.union(post)


def histogram(
    df: DataFrame,
    value: str = preset.TARGET,
    bins: int = preset.HISTOGRAM_BINS,
    group: str | None = None,
) -> DataFrame:
    """Equal-width histogram of non-NULL ``value``, optionally per ``group``.

    Edges are ``lo + k * (hi - lo) / bins`` with the last edge exactly ``hi``
    (a range of one value is widened by 0.5 each way). A value on an inner
    edge goes to the upper bin and the maximum to the last bin. Every bin
    appears, empty ones with n = 0; a group without values has no rows.

    Plan: one aggregate for the range per group, broadcast back (one row per
    group), one aggregate of bin counts, and a join to the generated bins.
    """
    keys = [group] if group else []
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = (
        vals.groupBy(*keys)
        .agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
        .where(F.col("_min").isNotNull())
    )
    widen = F.col("_min") == F.col("_max")
    rng = rng.select(
        *keys,
        F.when(widen, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(widen, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
    ).withColumn("_step", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))

    def edge(k):
        return F.when(k >= bins, F.col("_hi")).otherwise(k * F.col("_step") + F.col("_lo"))

    # rng has one row per group; the keyless case joins on a constant.
    if not keys:
        vals = vals.withColumn("_one", F.lit(0))
        rng = rng.withColumn("_one", F.lit(0))
        jkeys = ["_one"]
    else:
        jkeys = keys
    guess = F.floor((F.col("_v") - F.col("_lo")) / F.col("_step")).cast("long")
    guess = F.least(F.greatest(guess, F.lit(0).cast("long")), F.lit(bins - 1).cast("long"))
    binned = vals.join(F.broadcast(rng), on=jkeys).withColumn("_k", guess)
    # Correct floating-point misses against the exact edges.
    binned = binned.withColumn(
        "_k", F.when(F.col("_v") < edge(F.col("_k")), F.col("_k") - 1).otherwise(F.col("_k"))
    ).withColumn(
        "_k",
        F.when((F.col("_k") < bins - 1) & (F.col("_v") >= edge(F.col("_k") + 1)), F.col("_k") + 1).otherwise(
            F.col("_k")
        ),
    )
    counts = binned.groupBy(*jkeys, "_k").agg(F.count("*").alias("n"))
    # Every bin of every group that has values, so that empty bins show.
    grid = rng.select(
        *jkeys, "_lo", "_hi", "_step", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1).cast("long"))).alias("_k")
    )
    out = grid.join(counts, on=[*jkeys, "_k"], how="left").select(
        *keys,
        (F.col("_k") + 1).alias("bin"),
        edge(F.col("_k")).alias("lo"),
        edge(F.col("_k") + 1).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
    )
    return out.orderBy(*keys, "bin")


def pre_post_histogram(
    staged: DataFrame, curated: DataFrame, target: str = preset.TARGET, bins: int = preset.HISTOGRAM_BINS
) -> DataFrame:
    """Histograms of the target before (``pre``) and after (``post``) imputation, each over its own range."""
    both = staged.select(F.lit("pre").alias("stage"), target).unionByName(
        curated.select(F.lit("post").alias("stage"), target)
    )
    return histogram(both, target, bins, group="stage").orderBy(F.col("stage").desc(), "bin")


def describe(
    df: DataFrame,
    columns: Sequence[str],
    *,
    name_col: str = "column_name",
    **kw,
) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    The columns are unpivoted to (column, value) so that one aggregation and
    one exact-quantile pass serve all of them.
    """
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("_x")) for c in columns])
        ).alias("_e")
    ).select(f"_e.{name_col}", "_e._x")
    moments = long.groupBy(name_col).agg(
        F.count("_x").alias("count"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    quart = exact_percentiles(long, "_x", [0.25, 0.5, 0.75], [name_col], ["q25", "q50", "q75"], **kw).drop(
        "n_observed"
    )
    order = F.create_map(*[x for i, c in enumerate(columns) for x in (F.lit(c), F.lit(i))])
    return (
        moments.join(F.broadcast(quart), on=name_col)
        .select(name_col, "count", "mean", "std", "min", "q25", "q50", "q75", "max")
        .orderBy(order[F.col(name_col)])
    )


def usage_change(staged: DataFrame, keys: Sequence[str] = ("zipcode", "year", "month"), target: str = preset.TARGET) -> DataFrame:
    """Per group: mean change of log usage against the same household's same month of 2009, also in percent.

    Only rows that have both values count; nothing is imputed.
    """
    same_month = F.coalesce(*[F.when(F.col("month") == m, F.col(lag)) for m, lag in enumerate(preset.LAG_COLUMNS, start=4)])
    changes = staged.select(*keys, (F.col(target) - same_month).alias("change")).where("change is not null")
    means = changes.groupBy(*keys).agg(F.count("*").alias("n_pairs"), F.avg("change").alias("avg_change"))
    return means.withColumn("pct_change", 100 * (F.exp("avg_change") - 1))
