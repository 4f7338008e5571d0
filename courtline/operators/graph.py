"""Linked groups of a graph stored as a table of edges, whatever one node's share of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import checkpoint_root

#: A key is hot when it has more than one part in so many of all rows.
HOT_PARTS = 1000
#: So few rows are one task's work at most, even if they all have one key.
TASK_ROWS = 1_000_000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, count: str, total: int) -> DataFrame:
    """``rows`` joined with one row for each ``key``, where ``count`` is the number of
    rows that have the key, of about ``total``.

    The rows of a hot key would meet in one task. There can be few such keys (so many as
    ``HOT_PARTS`` for each ``total`` of rows), so they are broadcast and their rows stay
    where they are; all others are shuffled.
    """
    if total <= TASK_ROWS:
        return rows.join(per_key, key)
    hot = F.broadcast(per_key.where(F.col(count) > total / HOT_PARTS))
    usual = per_key.where(F.col(count) <= total / HOT_PARTS)
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(usual, key))


def _star(edges: DataFrame, total: int) -> DataFrame:
    """Link the larger ends around each node, and the node, to the smallest end."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"),
                                   F.count(F.lit(1)).alias("n"))
    return join_per_key(edges, least, "a", "n", total).drop("n")


def linked_groups(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the undirected edges (a, b); a component is
    named by its smallest id. Edges from a node to itself and repeated edges do no
    harm, and no edges give no rows.

    Large-star and small-star steps alternate until each node is linked to its
    component's smallest one: a number of rounds that grows with the logarithm of
    the graph. Edges are checkpointed in each round and never leave the executors.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("a", "b").checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links = (edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_star(both, state[0]).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _star(large, state[0]).select(F.explode(F.array("a", "b")).alias("a"),
                                              F.col("least").alias("b"))
        links = small.where(F.col("a") != F.col("b")).distinct().checkpoint()
    return (nodes.join(links.withColumnRenamed("a", "id"), "id", "left")
            .select("id", F.coalesce("b", "id").alias("component")))
