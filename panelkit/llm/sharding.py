"""Assignment of rows to shards through a permutation-filled lookup table.

The table has a prime number of slots. Every shard prefers the slots in an order of
its own: a permutation given by an offset and a step derived from its name. Shards
take turns, each claiming the first free slot of its order, until all slots are
taken. Shares differ by one slot at most, and when a shard is added or removed, most
slots keep their owner, so most rows stay where they are.

Placing a row costs one hash and one lookup in the broadcast table, whatever the
number of shards.
"""

from __future__ import annotations

import xxhash
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime. With 650 shards their shares still differ by less than one percent.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Owner (position in ``shards``) of every slot."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, one at least and no more than slots")
    at = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = [-1] * slots
    claimed = 0
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def place(df: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` (its name) to every row; earlier columns of these names are replaced.

    Rows with the same key share a shard. Rows without a key are spread by all their columns.
    """
    spark = df.sparkSession
    owners = [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, slots))]
    table = spark.createDataFrame(owners, "slot int, shard string")
    rest = [c for c in df.columns if c not in ("slot", "shard")]
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*rest)).otherwise(F.xxhash64(key))
    placed = df.select(*rest, F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*rest, "slot", "shard")  # SLOTS rows


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 8) -> None:
    """Writes one folder per shard, each by ``files_per_shard`` tasks so that a heavy shard is no single task's work."""
    rest = [c for c in placed.columns if c != "shard"]
    part = F.pmod(F.xxhash64(*rest), F.lit(files_per_shard))
    placed.repartition("shard", part).write.partitionBy("shard").parquet(path)
