"""Extracts and seeded samples for exploration.

A sample is a feature here, so it carries a row limit. Rows are ranked by a
seeded hash of their own content, which makes the draw independent of the
partitioning and of file order; ``orderBy(...).limit(n)`` becomes a per-task
top-n followed by a merge of at most n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit import preset


def capped_extract(df: DataFrame, n: int = preset.EXTRACT_ROWS) -> DataFrame:
    """At most ``n`` rows, which ones being unspecified (an exploration download)."""
    return df.limit(n)


def seeded_sample(
    df: DataFrame,
    n: int,
    seed: int,
    identity: Sequence[str] | None = None,
    oversample: float = 1.2,
) -> DataFrame:
    """Exactly ``min(n, count)`` rows without replacement, each row equally likely.

    The rank of a row is a 64-bit hash of the seed and its ``identity``
    columns (all columns by default); the sample is the ``n`` rows of smallest
    rank. Rows equal in those columns are interchangeable, so the output
    depends only on the seed and the input multiset, not on partitioning.

    Plan: one count, then a filter keeping rows whose normalised rank is
    below ``oversample * n / count`` (a uniform hash keeps about
    ``oversample * n`` rows, and every one of the ``n`` smallest), then a sort
    of that small set. No task ever merges more than those few rows; if the
    filter kept too few, the threshold is raised and the filter repeated.
    """
    ident = list(identity or df.columns)
    ranked = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in ident]))
    total = df.count()
    want = min(n, total)
    if want == 0:
        return df.limit(0)
    unit = (F.col("_h").cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    share = min(1.0, oversample * want / total)
    while True:
        kept = ranked.where(unit < F.lit(share)) if share < 1.0 else ranked
        kept = kept.persist()
        if share >= 1.0 or kept.count() >= want:
            break
        kept.unpersist()
        share = min(1.0, share * 2)
    return kept.orderBy("_h", *ident).limit(want).drop("_h")
