"""How far median fills miss known values: each value against the median of the others.

The median of a group without one of its values depends only on the values around the middle
and on which side the left-out value lies. So three values per group, found once, give the
left-out median of every row; no row needs a median of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit import preset
from panelkit.operators.impute import group_medians
from panelkit.operators.joins import lookup_join

ALL = "_all"


def middle_values(df: DataFrame, keys: Sequence[str], value: str = preset.TARGET, **kw) -> DataFrame:
    """Per group: ``n`` values, their exact median ``mid``, and the values next to the middle.

    With an odd count ``low`` and ``high`` are the neighbours of the middle value in sorted order,
    with an even count the two middle values themselves. They come from counts and extremes on
    either side of the median, which Spark adds up within tasks first, however large a group is.
    """
    keys = list(keys)
    medians = group_medians(df, keys, value, **kw).select(*keys, F.col("median_lusage").alias("mid"), F.col("n_observed").alias("n")).persist()
    x, mid, half, odd = F.col(value), F.col("mid"), F.floor(F.col("n") / 2), F.col("n") % 2 == 1
    sides = lookup_join(df.select(*keys, value), medians, keys, "inner").groupBy(*keys, "n", "mid").agg(
        F.count_if(x < mid).alias("less"), F.count_if(x <= mid).alias("upto"),
        F.max(F.when(x < mid, x)).alias("below"), F.min(F.when(x > mid, x)).alias("above"),
    )
    equal = F.col("upto") > F.col("less")
    low = F.when(odd, F.when(F.col("less") == half, F.col("below")).otherwise(mid)).otherwise(F.when(equal, mid).otherwise(F.col("below")))
    high = F.when(odd, F.when(F.col("upto") == half + 1, F.col("above")).otherwise(mid)).otherwise(F.when(equal, mid).otherwise(F.col("above")))
    return sides.select(*keys, "n", "mid", low.alias("low"), high.alias("high"))


def left_out_median(value: Column, n: Column, mid: Column, low: Column, high: Column) -> Column:
    """Median of a group's other values, for one of its ``value``; NULL if there are none."""
    odd = F.when(value < mid, (mid + high) / 2).when(value > mid, (low + mid) / 2).otherwise((low + high) / 2)
    even = F.when(value <= low, high).otherwise(low)
    return F.when(n % 2 == 0, even).when(n > 1, odd)


def median_backtest(
    staged: DataFrame, target: str = preset.TARGET, tiers: Sequence[Sequence[str]] = preset.CASCADE_TIERS, **kw
) -> DataFrame:
    """Error of the median cascade per tier, with every observed value left out in turn.

    Each value is compared with the fill it would have got had it alone been missing. Columns: tier
    (the last is the whole table's), n, mae, rmse and bias (fill minus value), by tier.
    """
    keys = sorted({k for tier in tiers for k in tier})
    rows = staged.where(F.col(target).isNotNull()).select(*keys, target, F.lit(0).alias(ALL))
    kw.setdefault("max_group_hint", rows.count())
    fills = []
    out = rows
    for i, tier in enumerate([*tiers, [ALL]]):
        names = {c: f"_{c}{i}" for c in ("n", "mid", "low", "high")}
        middle = middle_values(rows.na.drop(subset=list(tier)), tier, target, **kw).withColumnsRenamed(names).persist()
        out = lookup_join(out, middle, list(tier))
        fills.append(left_out_median(F.col(target), *[F.col(c) for c in names.values()]))
    tier = F.coalesce(*[F.when(f.isNotNull(), F.lit(i)) for i, f in enumerate(fills, start=1)])
    missed = F.coalesce(*fills) - F.col(target)
    return out.select(tier.cast("long").alias("tier"), missed.alias("e")).where("tier is not null").groupBy("tier").agg(
        F.count("*").alias("n"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"), F.avg("e").alias("bias")
    ).orderBy("tier")
