"""Joins to small lookup tables, broadcast only behind a checked size.

A lookup table (group statistics, grants, a vocabulary) is usually tiny, and
broadcasting it keeps the large side from shuffling. Its size is not bounded by
construction, though, so its bytes are measured first; past the bound the
join falls back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup side, in bytes of its values, that is broadcast to every task.
BROADCAST_BYTES = 128 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its values take at most ``limit`` bytes (one aggregate over it)."""
    sized = [f.name for f in df.schema if isinstance(f.dataType, (T.StringType, T.BinaryType, T.ArrayType, T.MapType, T.StructType))]
    row = F.lit(8 * len(df.columns)).cast("long")
    for name in sized:
        row = row + F.coalesce(F.octet_length(F.col(f"`{name}`").cast("string")), F.lit(0))
    size = df.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(df) if size <= limit else df


def lookup_join(
    big: DataFrame, small: DataFrame, on: list[str] | Column, how: str = "left", *, limit: int = BROADCAST_BYTES
) -> DataFrame:
    """Joins ``big`` to the lookup table ``small``, broadcasting it only if it is small.

    ``small`` is read twice, for its size and for the join; persist it if it is costly to compute.
    """
    out = big.join(broadcast_if_small(small, limit), on=on, how=how)
    if isinstance(on, (str, list)):
        # A join on column names moves the keys first; keep the large side's order.
        keys = [on] if isinstance(on, str) else list(on)
        extra = [] if how in ("left_semi", "semi", "left_anti", "anti") else [c for c in small.columns if c not in keys]
        out = out.select(*big.columns, *extra)
    return out
