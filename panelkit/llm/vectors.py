"""Near-duplicate vectors by sorted passes over random projections.

*Passes.* Each pass turns every vector by a few random rotations and notes, for each, the axis
it then lies closest to. Vectors are sorted by these notes, so that similar ones mostly stand
near each other, and each is compared with the few hundred before it. A pair just at the
threshold is missed by one pass with a probability that is measured beforehand; as many passes
run as it takes to miss one pair in a thousand, more for larger tables. Only pairs whose exact
cosine reaches the threshold are linked.

*Links without pairs.* Equal vectors count as one throughout. A pass keeps no pairs, only what
joins each vector to its group. The number of links is counted afterwards within each group:
vectors within half the angle of the group's centre are all linked to each other, and only the
others are compared one by one, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.copies import attach
from panelkit.llm.graph import component_labels, saved

THRESHOLD = 0.95
# Neighbours before a vector, in sorted order, that a pass compares it with.
WINDOW = 512
MISSED = 0.001
# Vectors that are compared at once when links are counted: those away from the centre, and all.
FRINGE_BLOCK, MEMBER_BLOCK = 1024, 8192
# Angles this close to a limit are settled by the exact cosine.
MARGIN = 1e-6


def usable(vector: str) -> Column:
    """Whether a vector has entries, all of them finite."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)
    )


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long vectors as the rows of a matrix of doubles."""
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def units(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; entries are first scaled so that their squares stay in range."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rotations(dims: int, count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(rng.normal(size=(dims, dims)))[0] for _ in range(count)])


def nearest_axis(x: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Number of the axis, of either direction, that each turned row is closest to."""
    turned = x @ rotation
    axis = np.abs(turned).argmax(axis=1)
    return 2 * axis + (turned[np.arange(len(x)), axis] > 0)


def passes_needed(count: int, dims: int, threshold: float, window: int = WINDOW) -> int:
    """Passes after which a pair at the threshold is missed with a probability of MISSED at most.

    Sorted neighbours meet if they agree in as many notes as it takes to tell ``count / window``
    groups apart; how often a pair agrees is measured on random pairs.
    """
    rng = np.random.default_rng(0)
    a, b = units(rng.normal(size=(2000, dims))), rng.normal(size=(2000, dims))
    across = b - (a * b).sum(axis=1, keepdims=True) * a
    if dims > 1:
        b = threshold * a + math.sqrt(1 - threshold**2) * units(across)
    agree = np.mean([nearest_axis(a, r) == nearest_axis(b, r) for r in rotations(dims, 4, 1)]) if dims > 1 else 1.0
    notes = math.ceil(max(0.0, math.log2(count / window)) / math.log2(2 * dims)) if count else 0
    meet = max(agree, 1e-3) ** notes
    return 1 if meet >= 1 - MISSED else math.ceil(math.log(MISSED) / math.log(1 - meet))


def stars(nodes: np.ndarray, x: np.ndarray, fresh: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the rows linked to each other, directly or not, by pairs with one of the last ``fresh`` rows."""
    first = len(x) - fresh
    late, early = np.nonzero(x[first:] @ x.T >= threshold)
    late += first
    late, early = late[early < late], early[early < late]
    root = np.arange(len(x))
    while len(late):
        low = np.minimum(root[late], root[early])
        before = root.copy()
        np.minimum.at(root, late, low)
        np.minimum.at(root, early, low)
        root = root[root]
        if (root == before).all():
            break
    moved = np.flatnonzero(root != np.arange(len(x)))
    return nodes[moved], nodes[root[moved]]


def sorted_pass(distinct: DataFrame, dims: int, seed: int, threshold: float, window: int = WINDOW) -> DataFrame:
    """Edges (a, b) between linked vectors that stand near each other in one sorted order."""
    notes = max(1, int(40 / math.log2(2 * dims)))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = rotations(dims, notes, seed)
        for batch in batches:
            x, place = units(matrix(batch["vector"])), np.zeros(batch.num_rows, np.int64)
            for turn in turns:
                place = place * (2 * dims) + nearest_axis(x, turn)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], ["node", "vector", "place"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), 0
        nodes, x, tail = np.empty(0, np.int64), np.empty((0, dims)), []
        for batch in batches:
            for start in range(0, batch.num_rows, window):
                rows = batch.slice(start, window)
                nodes, x = np.append(nodes, rows["node"].to_numpy()), np.vstack([x, units(matrix(rows["vector"]))])
                a, b = stars(nodes, x, rows.num_rows, threshold)
                yield edge_rows(a, b, kind)
                nodes, x = nodes[-window:], x[-window:]
                # Rows near either end also have neighbours in the next partition.
                ends = seam_rows(rows, part, seen)
                seen += rows.num_rows
                head = max(0, window - ends["rank"][0].as_py())
                yield ends.slice(0, head)
                tail = [*tail, ends.slice(head)]
                while len(tail) > 1 and sum(t.num_rows for t in tail[1:]) >= window:
                    tail.pop(0)
        yield from tail

    kind = distinct.schema["vector"].dataType
    schema = f"a long, b long, part int, rank long, node long, vector {kind.simpleString()}"
    placed = distinct.select("node", "vector").mapInArrow(order, f"node long, vector {kind.simpleString()}, place long")
    by = ["place", F.xxhash64("node")]
    found = saved(placed.repartitionByRange(*by).sortWithinPartitions(*by).select("node", "vector").mapInArrow(compare, schema))

    ends = found.where("node is not null")
    sizes = sorted((r["part"], r["n"]) for r in ends.groupBy("part").agg((F.max("rank") + 1).alias("n")).collect())
    edges = found.where("a is not null").select("a", "b")
    if len(sizes) < 2:
        return edges
    starts = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    offsets = distinct.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, start long")
    block = F.floor((F.col("start") + F.col("rank")) / window)
    seams = ends.join(F.broadcast(offsets), "part").select(
        F.explode(F.array(block, block - 1)).alias("seam"), "node", "vector"
    )

    def across(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        a, b = stars(table["node"].to_numpy(), units(matrix(table["vector"].combine_chunks())), table.num_rows, threshold)
        return pa.table({"a": a, "b": b})

    return edges.union(seams.groupBy("seam").applyInArrow(across, "a long, b long"))


def edge_rows(a: np.ndarray, b: np.ndarray, kind) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_type

    none = [pa.nulls(len(a), t) for t in (pa.int32(), pa.int64(), pa.int64(), to_arrow_type(kind))]
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), *none], ["a", "b", "part", "rank", "node", "vector"])


def seam_rows(rows: pa.RecordBatch, part: int, first: int) -> pa.RecordBatch:
    n = rows.num_rows
    none = pa.nulls(n, pa.int64())
    columns = [none, none, pa.array(np.full(n, part, np.int32)), pa.array(np.arange(first, first + n)), rows["node"], rows["vector"]]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "part", "rank", "node", "vector"])


def centres(members: DataFrame) -> DataFrame:
    """(label, centre, members): the sum of each group's unit vectors, and how many there are."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                labels, at = np.unique(batch["label"].to_numpy(), return_inverse=True)
                total = np.zeros((len(labels), len(batch["vector"][0])))
                np.add.at(total, at, units(matrix(batch["vector"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels), pa.array(list(total), pa.list_(pa.float64())), pa.array(np.bincount(at))], ["label", "total", "members"]
                )

    partial = members.select("label", "vector").mapInArrow(sums, "label long, total array<double>, members long")
    entries = partial.select("label", "members", F.posexplode("total").alias("at", "x"))
    summed = entries.groupBy("label", "at").agg(F.sum("x").alias("x"), F.sum("members").alias("members"))
    # One entry per dimension is gathered, whatever the group's size.
    return summed.groupBy("label").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda e: e["x"]).alias("centre"), F.max("members").alias("members")
    )


def link_counts(members: DataFrame, total: int, threshold: float) -> DataFrame:
    """(node, links): rows whose vector is linked to that of the node, its own copies included but for one.

    ``members`` has (node, label, copies, vector) for every vector that is linked to another.
    """
    kind = members.schema["vector"].dataType.simpleString()
    half = math.cos(math.acos(threshold) / 2 - MARGIN)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inner = np.zeros(batch.num_rows, bool)
            if batch.num_rows:
                middle = matrix(batch["centre"])
                length = np.linalg.norm(middle, axis=1)
                length[length == 0] = np.inf
                inner = (units(matrix(batch["vector"])) * middle).sum(axis=1) >= half * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(inner)], ["node", "label", "copies", "vector", "inner"])

    middles = saved(centres(members))
    near = attach(members, middles, ["label"], "members", total).select("node", "label", "copies", "vector", "centre")
    placed = saved(near.mapInArrow(split, f"node long, label long, copies long, vector {kind}, inner boolean"))
    groups = saved(placed.groupBy("label").agg(
        F.count("*").alias("members"),
        F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("inner_copies"),
        F.count_if(~F.col("inner")).alias("outer"),
    ))
    sized = attach(placed, groups, ["label"], "members", total)
    own = sized.select("node", (F.when(F.col("inner"), F.col("inner_copies")).otherwise(F.col("copies")) - 1).alias("links"))

    # Every vector away from the centre meets every member of its group in one pair of blocks.
    rows, columns = F.ceil(F.col("outer") / FRINGE_BLOCK), F.ceil(F.col("members") / MEMBER_BLOCK)
    at = F.xxhash64("node")
    open_groups = sized.where("outer > 0")
    pairs = ["label", "row", "column", "node", "copies", "vector", "inner", "asks"]
    asking = open_groups.where(~F.col("inner")).select(
        "*", F.pmod(at, rows).alias("row"), F.explode(F.sequence(F.lit(0).cast("long"), columns - 1)).alias("column"), F.lit(True).alias("asks")
    )
    asked = open_groups.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), rows - 1)).alias("row"), F.pmod(at, columns).alias("column"), F.lit(False).alias("asks")
    )

    def count(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        x, nodes, copies = units(matrix(table["vector"].combine_chunks())), table["node"].to_numpy(), table["copies"].to_numpy()
        asks, inner = table["asks"].to_numpy(), table["inner"].to_numpy()
        outer = np.flatnonzero(asks)
        all_members = np.flatnonzero(~asks)
        linked = x[outer] @ x[all_members].T >= threshold
        linked &= nodes[outer][:, None] != nodes[all_members]
        core = inner[all_members]
        return pa.table({
            "node": np.append(nodes[outer], nodes[all_members][core]),
            "links": np.append(linked @ copies[all_members], copies[outer] @ linked[:, core]),
        })

    compared = asking.select(*pairs).union(asked.select(*pairs)).groupBy("label", "row", "column").applyInArrow(count, "node long, links long")
    return own.union(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: key, n_links, component_id and kept.

    Vectors are linked when their cosine, in double precision, is ``threshold`` or more. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest key reachable by links,
    the row's own included, and ``kept`` says whether it is the row's own. Vectors that are null,
    empty or zero, hold null or non-finite entries, or are not as long as most are linked with
    nothing. A row without a key takes part but names no component; ``kept`` is false for it. Rows
    that repeat a key keep one result each. An empty table gives an empty result.
    """
    kind = df.schema[vector].dataType.simpleString()
    rows = df.select(F.col(key).alias("key"), F.col(vector).cast(kind if kind == "array<float>" else "array<double>").alias("vector"))
    good = usable("vector") & F.exists("vector", lambda x: x != 0)
    lengths = rows.where(good).groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims, total = (lengths["dims"], lengths["count"]) if lengths else (1, 0)
    good &= F.size("vector") == dims

    hashes = ["hash_a", "hash_b"]
    hashed = rows.where(good).select("key", "vector", F.xxhash64("vector").alias("hash_a"), F.xxhash64(F.lit(1), "vector").alias("hash_b"))
    distinct = saved(
        hashed.groupBy(*hashes, "vector").agg(F.min("key").alias("least"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    count = distinct.count()
    edges = None
    for seed in range(passes_needed(count, dims, threshold)):
        found = saved(sorted_pass(distinct, dims, seed, threshold))
        edges = found if edges is None else edges.union(found)
    labels = saved(component_labels(edges.distinct()).withColumnRenamed("label", "group"))
    members = distinct.join(labels, "node").select("node", F.col("group").alias("label"), "copies", "vector")
    counts = link_counts(members, count, threshold)
    groups = (
        distinct.select(*hashes, "node", "least", "copies").join(labels, "node", "left").join(counts, "node", "left")
        .withColumn("group", F.coalesce("group", "node"))
    )
    groups = saved(groups)
    names = groups.groupBy("group").agg(F.min("least").alias("component_id"), F.count("*").alias("nodes"))
    named = attach(groups, names, ["group"], "nodes", count).select(
        *hashes, "copies", "component_id", F.coalesce("links", F.col("copies") - 1).alias("n_links")
    )
    linked = attach(hashed.select("key", *hashes), named, hashes, "copies", total).select("key", "n_links", "component_id")
    alone = rows.where(~good).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(
        F.col("key").alias(key), "n_links", "component_id", F.coalesce(F.col("key") == F.col("component_id"), F.lit(False)).alias("kept")
    )
