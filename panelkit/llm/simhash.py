"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

Every document gets a 64-bit fingerprint of its word shingles. Two fingerprints
are linked when they differ in at most ``radius`` (2) bits, and documents form
components over those links.

*Covering masks.* Each bit position gets a random non-zero vector of
``radius + 1`` bits. For each non-zero vector ``v`` of that length a mask keeps
the positions whose vector has an odd inner product with ``v``. Any two
positions are orthogonal to some ``v``, so for every pair within the radius at
least one of the seven masks hides all differing bits, and the pair falls into
the same bucket of that mask's table. This is a guarantee, not a probability.

*Links without pairs.* Two fingerprints at distance 2 or less share a midpoint:
a value at most one bit from each. A fingerprint that has company in a bucket
emits its midpoints over the bits which that mask hides, and the fingerprints at
one midpoint (65 at most) are linked as a star. Work is linear in the number of
fingerprints, also where thousands of them crowd one bucket.

Exact copies share a fingerprint and count as one throughout.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.graph import component_labels, saved

SHINGLE_WORDS = 3
RADIUS = 2
BITS = 64
# Shingle hashes whose bits are counted at once.
COUNT_BLOCK = 1 << 14


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the XXH64 (seed 42) of every ``size``-word shingle, repeats included.

    A-Z is lower-cased. A text with fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= size:
        return digest(b" ".join(words), 42)
    columns = [words[i : len(words) - size + 1 + i] for i in range(size)]
    hashes = [digest(s, 42) for s in map(b" ".join, zip(*columns))]
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), COUNT_BLOCK):
        block = np.array(hashes[i : i + COUNT_BLOCK], dtype=">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """Replaces the text column by its fingerprint as a signed long; the other columns stay."""
    others = [c for c in df.columns if c not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), size) for t in batch.column(len(others))]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], signed], [*others, name])

    schema = df.select(*others, F.lit(0).cast("long").alias(name)).schema
    return df.select(*others, text).mapInArrow(run, schema)


def covering_masks(radius: int = RADIUS, bits: int = BITS, seed: int = 7) -> list[int]:
    """Masks such that any ``radius`` positions are all hidden (zero) in at least one of them."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(bits)]
    random.Random(seed).shuffle(vectors)
    return [
        sum(1 << i for i, m in enumerate(vectors) if (m & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def links(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """Edges (a, b) that connect every two distinct fingerprints within 2 bits of each other.

    ``prints`` has distinct values. Each edge joins a fingerprint to the smallest one at a
    shared midpoint; both are within the radius, and any pair within it is joined so.
    """
    masks = covering_masks(RADIUS)
    tables = F.array(*[F.struct(F.lit(i).alias("mask"), F.col(column).bitwiseAND(F.lit(_signed(m))).alias("kept")) for i, m in enumerate(masks)])
    keyed = prints.select(F.col(column).alias("fp"), F.explode(tables).alias("t")).select("fp", "t.mask", "t.kept")
    crowded = keyed.groupBy("mask", "kept").count().where("count > 1").select("mask", "kept")
    company = keyed.join(crowded, ["mask", "kept"]).select("fp", "mask")

    hidden = [[_signed(1 << i) for i in range(BITS) if not m >> i & 1] for m in masks]
    flips = F.element_at(F.array(*[F.array(*map(F.lit, bits)) for bits in hidden]), F.col("mask") + 1)
    midpoints = F.concat(F.array("fp"), F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit)))
    stars = (
        company.select("fp", F.explode(midpoints).alias("midpoint"))
        .groupBy("midpoint")
        .agg(F.collect_set("fp").alias("members"))  # 65 at most: those within one bit
        .where(F.size("members") > 1)
    )
    return (
        stars.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
        .where("a != b")
        .distinct()
    )


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: key, fingerprint (16 hex digits) and component_id.

    ``component_id`` is the smallest key in the row's component, itself included. Rows without
    words have fingerprint zero and are linked like any other. A null key keeps its row; it
    takes part in linking but never names a component, unless the component has no other key
    (then component_id is null). An empty table gives an empty result.
    """
    prints = saved(fingerprints(df.select(F.col(key).alias("key"), F.col(text).alias("text")), size=size))
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("key").alias("least")))
    members = component_labels(links(distinct.select("fingerprint")))
    labelled = (
        distinct.join(members.select(F.col("node").alias("fingerprint"), "label"), "fingerprint", "left")
        .withColumn("label", F.coalesce("label", "fingerprint"))
    )
    named = labelled.groupBy("label").agg(F.min("least").alias("component_id"))
    owners = labelled.select("fingerprint", "label").join(named, "label").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint", "left").select(
        F.col("key").alias(key),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keeps one row of each component: the one with the smallest key, rows without a key last.

    Rows that repeat a key are told apart by a 128-bit hash of all their columns. Columns and
    their order are those of ``df``.
    """
    hashes = ["_hash_a", "_hash_b"]
    marked = df.select("*", F.xxhash64(*df.columns).alias(hashes[0]), F.xxhash64(F.lit(1), *df.columns).alias(hashes[1]))
    rank = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), *hashes)
    found = near_duplicates(marked.select(rank.alias("_rank"), F.col(text).alias("text")), "_rank", "text")
    keep = found.where(F.col("_rank") == F.col("component_id")).select(*[F.col("_rank")[h].alias(h) for h in hashes])
    # The join brings rows with equal hashes together, so dropping repeats needs no further shuffle.
    return marked.join(keep, hashes, "left_semi").dropDuplicates(hashes).select(*df.columns)
