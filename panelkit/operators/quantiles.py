"""Exact percentiles per group, at any group size.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task. That is fine while groups are bounded, but one zip code, cell or the
whole table may hold a large share of all rows. This operator therefore:

1. counts values per group (a partially aggregated ``groupBy``);
2. when every group holds at most ``max_group_values`` values, runs the
   built-in ``percentile`` aggregate directly (one pass, bounded per task);
3. otherwise narrows each wanted order statistic by rounds of equal-width
   bucketing. Each round is a ``groupBy(group, rank, bucket)`` count, which
   Spark pre-aggregates map-side, so a hot group is spread over every task.
   Once a rank's interval holds at most ``max_group_values`` values, those
   values are sorted in one task and the rank is read off.

Percentiles interpolate linearly at 0-based position ``p * (n - 1)``, like
``percentile``, NumPy's default and DuckDB's ``quantile_cont``. NaN counts as
missing (as in pandas), so the arithmetic of the bucketing stays defined.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.columns import without_nan
from panelkit.operators.joins import broadcast_if_small
from panelkit.session import shared_root

log = logging.getLogger(__name__)

# Values of one group (or one narrowed interval) that one task may hold.
MAX_GROUP_VALUES = 1_000_000
BUCKETS = 4096


def exact_percentiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    keys: Sequence[str] = (),
    names: Sequence[str] | None = None,
    *,
    count_name: str = "n_observed",
    max_group_values: int = MAX_GROUP_VALUES,
    buckets: int = BUCKETS,
    max_group_hint: int | None = None,
) -> DataFrame:
    """Exact interpolated percentiles of ``value`` per group of ``keys``.

    Returns one row per distinct key combination of ``df`` (one row overall when
    ``keys`` is empty): the keys, ``count_name`` (non-NULL values) and one double
    column per probability, NULL when the group has no value. NULL keys form
    their own group, as in ``groupBy``.

    ``max_group_hint``, an upper bound on any group's value count known to the
    caller (such as the table's count), lets the size scan be skipped when it
    already proves every group small.
    """
    probs = [float(p) for p in probs]
    if not probs or any(p < 0 or p > 1 for p in probs):
        raise ValueError(f"probabilities must lie in [0, 1]: {probs}")
    names = list(names) if names is not None else [f"p{p:g}" for p in probs]
    if len(names) != len(probs):
        raise ValueError("one output name per probability is needed")
    keys = list(keys)
    grouped = not keys
    if grouped:
        keys = ["_grp"]
        df = df.withColumn("_grp", F.lit(0))

    vals = df.select(*keys, without_nan(F.col(value).cast("double")).alias("_v"))
    stats = vals.groupBy(*keys).agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi")
    )
    if max_group_hint is not None and max_group_hint <= max_group_values:
        largest = max_group_hint
    else:
        largest = stats.agg(F.max("_n")).first()[0] or 0

    def built_in(rows: DataFrame) -> DataFrame:
        # Without keys it is a global aggregate, which yields one row even on no input.
        aggs = [
            F.count("_v").alias(count_name),
            F.percentile("_v", F.array(*[F.lit(p) for p in probs])).alias("_ps"),
        ]
        out = rows.agg(F.lit(0).alias("_grp"), *aggs) if grouped else rows.groupBy(*keys).agg(*aggs)
        return out.select(*keys, count_name, *[F.col("_ps")[i].alias(nm) for i, nm in enumerate(names)])

    if largest <= max_group_values:
        out = built_in(vals)
    else:
        # Only groups too large for one task are narrowed by bucket counts. There is at most one for
        # every ``max_group_values`` rows, so their keys are broadcast: a join that shuffles would
        # bring all values of such a group to one task.
        large = stats.where(F.col("_n") > max_group_values)
        side = F.broadcast(large.select(*[F.col(k).alias(f"_l{i}") for i, k in enumerate(keys)]).persist())
        same = [F.col(k).eqNullSafe(F.col(f"_l{i}")) for i, k in enumerate(keys)]
        out = _refined(vals.join(side, same, "left_semi"), large, keys, probs, names, count_name, max_group_values, buckets)
        if not grouped:
            out = out.unionByName(built_in(vals.join(side, same, "left_anti")))

    if grouped:
        out = out.drop("_grp")
    return out


def _positions(probs: Sequence[float]):
    """For each probability: lower rank, upper rank and fractional position."""
    n1 = F.col("_n") - 1
    return [
        (F.floor(F.lit(p) * n1).cast("long"), F.ceil(F.lit(p) * n1).cast("long"), F.lit(p) * n1)
        for p in probs
    ]


def _refined(vals, stats, keys, probs, names, count_name, limit, buckets):
    # Each round's state is checkpointed to the shared folder: it is small, and
    # cutting its lineage keeps the plan from growing with every round.
    shared_root(vals.sparkSession)
    # Every round reads the values from their source again. A stored copy, with a row for each column
    # that the caller stacks, would be many times larger than the columns of a compressed table.
    vals = vals.where(F.col("_v").isNotNull())
    stats = stats.persist()

    ranks = F.array_distinct(F.array(*[r for lo, hi, _ in _positions(probs) for r in (lo, hi)]))
    state = (
        stats.where(F.col("_n") > 0)
        .select(
            *keys,
            F.explode(ranks).alias("_r"),
            "_lo",
            "_hi",
            F.lit(0).cast("long").alias("_below"),
            F.col("_n").alias("_cnt"),
            (F.col("_lo") == F.col("_hi")).alias("_done"),
        )
        .checkpoint()
    )

    # Smallest and largest value of an interval never share a bucket, so every round narrows it.
    while True:
        need = state.where(~F.col("_done") & (F.col("_cnt") > limit))
        if need.isEmpty():
            break
        bounds = need.select(*keys, "_r", "_lo", "_hi", "_below")
        side = broadcast_if_small(bounds)
        cand = (
            vals.alias("v")
            .join(side.alias("b"), on=[F.col(f"v.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
            .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
            .select(*[F.col(f"b.{k}").alias(k) for k in keys], "_r", "_v", "_lo", "_hi", "_below")
        )
        # Halves keep the width of the widest intervals finite.
        width = F.col("_hi") / 2 - F.col("_lo") / 2
        bucket = F.least(
            F.floor((F.col("_v") / 2 - F.col("_lo") / 2) / width * F.lit(float(buckets))).cast("long"),
            F.lit(buckets - 1).cast("long"),
        )
        counts = cand.groupBy(*keys, "_r", "_below", bucket.alias("_b")).agg(
            F.count("*").alias("_c"), F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax")
        )
        w = Window.partitionBy(*keys, "_r").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counts = counts.withColumn("_upto", F.sum("_c").over(w))
        local = F.col("_r") - F.col("_below")
        chosen = counts.where((F.col("_upto") - F.col("_c") <= local) & (local < F.col("_upto"))).select(
            *keys,
            "_r",
            F.col("_bmin").alias("_lo"),
            F.col("_bmax").alias("_hi"),
            (F.col("_below") + F.col("_upto") - F.col("_c")).alias("_below"),
            F.col("_c").alias("_cnt"),
            (F.col("_bmin") == F.col("_bmax")).alias("_done"),
        )
        kept = state.where(F.col("_done") | (F.col("_cnt") <= limit))
        state = kept.unionByName(chosen).checkpoint()

    # Resolve: intervals of one value are done; the others are small enough to sort.
    open_ = state.where(~F.col("_done"))
    side = broadcast_if_small(open_)
    sorted_vals = (
        vals.alias("v")
        .join(side.alias("b"), on=[F.col(f"v.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys])
        .where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
        .groupBy(*[F.col(f"b.{k}").alias(k) for k in keys], "_r", "_below")
        .agg(F.sort_array(F.collect_list("_v")).alias("_arr"))
        .select(*keys, "_r", F.element_at("_arr", (F.col("_r") - F.col("_below") + 1).cast("int")).alias("_val"))
    )
    resolved = (
        state.where(F.col("_done"))
        .select(*keys, "_r", F.col("_lo").alias("_val"))
        .unionByName(sorted_vals)
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("_r", "_val"))).alias("_m"))
        .persist()
    )
    resolved.count()

    joined = stats.alias("s").join(
        resolved.alias("m"), on=[F.col(f"s.{k}").eqNullSafe(F.col(f"m.{k}")) for k in keys], how="left"
    )
    cols = []
    for (lo, hi, pos), nm in zip(_positions(probs), names):
        a = F.try_element_at("_m", lo)
        b = F.try_element_at("_m", hi)
        cols.append(F.when(F.col("_n") > 0, a + (pos - lo) * (b - a)).alias(nm))
    return joined.select(*[F.col(f"s.{k}").alias(k) for k in keys], F.col("_n").alias(count_name), *cols)


def exact_median(df: DataFrame, value: str, keys: Sequence[str] = (), name: str = "median", **kw) -> DataFrame:
    """Exact median per group: the mean of the two middle values for an even count."""
    return exact_percentiles(df, value, [0.5], keys, [name], **kw)
