"""Partitioning helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def spread(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Spreads input that arrives in less than half as many partitions as the cluster has task slots.

    A small table stored as one Parquet row group is read by a single task,
    which then runs every narrow step after it alone. Before heavy per-row
    work (parsing, model passes) such input is hash-partitioned on ``keys``
    (all columns by default) into as many partitions as there are slots; hash
    partitioning is deterministic on retry without the sort a round-robin
    repartition needs. Filters and column pruning still reach the scan beneath
    the repartition.

    Input with more partitions is returned unchanged. Spark packs the files of a
    large table into about one partition per slot, at times a few less, so a large
    table is never shuffled for this.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *(list(keys) if keys else df.columns))
