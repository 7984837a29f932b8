"""Joining rows with one value per group when a few groups hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with over this share of all rows go by broadcast; there are fewer than 1/share of them.
HOT_SHARE = 0.001


def attach(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups`` (one row per key, ``size`` its number of rows) on ``keys``.

    Rows of hot groups stay where they are and meet their group by broadcast; all others are
    shuffled on their key. ``total`` is the number of rows.
    """
    keys = list(keys)
    hot = F.col(size) > HOT_SHARE * total
    few = F.broadcast(groups.where(hot))
    rest = rows.join(few.select(*keys), keys, "left_anti").join(groups.where(~hot), keys)
    return rows.join(few, keys).unionByName(rest)
