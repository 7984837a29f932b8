"""Percentiles over all months so far, from one stored summary per month.

A summary holds the number of a month's values and a quantile sketch of fixed size. Sketches
merge with the same error as one sketch of all values, so a new month costs one pass over its
own rows, however long the history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit import preset

# Ranks are off by about 0.1 % of the values at this size, some 64 KB a month.
SKETCH_SIZE = 4096
MONTH = ("year", "month")


def month_summaries(rows: DataFrame, target: str = preset.TARGET, month: Sequence[str] = MONTH, size: int = SKETCH_SIZE) -> DataFrame:
    """One row per month in ``rows``: ``n`` values of ``target`` and their ``sketch``. NULL and NaN are no values."""
    value = F.when(~F.isnan(target), F.col(target))
    return rows.groupBy(*month).agg(F.count(value).alias("n"), F.kll_sketch_agg_double(value, size).alias("sketch"))


def running_percentiles(
    summaries: DataFrame, month: Sequence[str] = MONTH, steps: int = preset.APPROX_QUANTILE_COUNT
) -> DataFrame:
    """Per month: ``n`` values up to its end and their ``steps + 1`` percentile boundaries, ends exact; NULL without values.

    One task reads the summaries in order, a single row for each month.
    """
    so_far = Window.orderBy(*month).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(*month, F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    ranks = F.array(*[F.lit(k / steps) for k in range(steps + 1)])
    return merged.select(*month, "n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", ranks)).alias("quantiles"))
