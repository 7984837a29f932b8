"""Saved intermediate tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import shared_root

# Every round at least halves the distance to the smallest label along a path.
MAX_ROUNDS = 200


def saved(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the cluster's shared checkpoint folder and reads it back.

    Later steps start from the files, so a lost executor never repeats the work before them.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of the edges (a, b): label is the component's smallest node.

    Alternates two contractions until nothing changes: each node's larger neighbours are linked
    to its smallest neighbour, then its smaller ones are. Both keep components whole, and edges
    end as stars around the smallest node. Rows are grouped by node with partial aggregation;
    neighbours are never gathered, so a node with very many of them is no hot spot.
    """
    edges = saved(edges.select("a", "b"))
    before = None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        edges = _contract(both, larger=True)
        edges = saved(_contract(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("label", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(roots)


def _contract(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's larger (or smaller) neighbours, and for the latter itself, to its smallest."""
    least = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    joined = edges.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b"))
        )
    return moved.where("a != b").distinct()
