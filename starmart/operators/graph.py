"""Graph algorithms on edge DataFrames: connected components and PageRank.

Both iterate DataFrame rounds (joins and aggregations), cut the lineage with a
reliable ``checkpoint()`` into the cluster's checkpoint folder each round, and
never collect more than a scalar per round to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct (u, v) pairs with u < v; self-loops dropped."""
    return (edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")).distinct())


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each node with the least node of its connected component.

    ``edges`` has columns ``src`` and ``dst``; ``nodes`` has column ``id`` of the
    same orderable type. Uses alternating large-star and small-star rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which converge in O(log^2 n) rounds even on long chains, where plain label
    propagation needs as many rounds as the graph's diameter. Each round is
    two aggregations and two joins over the edge set; the edge set only shrinks
    towards one star per component.
    """
    e = _undirected(edges).checkpoint()
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of x to the least node of x's neighbourhood.
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
            e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.where(F.col("y") > F.col("x")).join(least, "x").select(F.col("y").alias("a"), F.col("m").alias("b"))
        e1 = (large.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
              .where(F.col("u") != F.col("v")).distinct())
        # Small star: link x and its smaller neighbours to the least of them.
        low = e1.groupBy(F.col("v").alias("x")).agg(F.min("u").alias("m"))
        small = e1.join(low, e1["v"] == low["x"]).select(F.col("u").alias("a"), F.col("m").alias("b")) \
                  .unionByName(low.select(F.col("x").alias("a"), F.col("m").alias("b")))
        e2 = (small.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
              .where(F.col("u") != F.col("v")).distinct()).checkpoint()
        e = e2
        # Converged when the edges form stars: every leaf has one centre and no centre is a leaf.
        # Both conditions are checked in one job.
        multi_parent = e.groupBy("v").count().where(F.col("count") > 1).select(F.lit(1).alias("x"))
        centre_is_leaf = e.select("u").distinct().join(e.select(F.col("v").alias("u")).distinct(), "u") \
                          .select(F.lit(1).alias("x"))
        if multi_parent.unionByName(centre_is_leaf).limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.select(F.col("v").alias("id"), F.col("u").alias("component"))
    return nodes.select("id").distinct().join(parent, "id", "left") \
                .select("id", F.coalesce("component", "id").alias("component"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tol: float = 1e-9,
             max_iter: int = 500) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    rank(v) = (1-d)/N + d * (sum over u->v of rank(u)/outdeg(u) + D/N), with D
    the rank held by nodes without out-edges. Iterates until the largest
    relative change of a rank falls below ``tol``; ranks sum to 1.
    """
    ids = nodes.select("id").distinct()
    n = ids.count()
    if n == 0:
        return ids.select("id", F.lit(None).cast("double").alias("rank"))
    e = edges.select("src", "dst").distinct()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()
    base = ids.join(outdeg.select(F.col("src").alias("id"), F.lit(False).alias("_out")), "id", "left") \
              .select("id", F.col("_out").isNull().alias("dangling")).checkpoint()
    ranks = base.select("id", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        contrib = weighted.join(ranks.select(F.col("id").alias("src"), "rank"), "src") \
                          .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        new = base.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", "dangling",
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"))
        new = new.checkpoint()
        stats = new.join(ranks.select("id", F.col("rank").alias("old")), "id").agg(
            F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old")).alias("delta"),
            F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dm")).first()
        ranks, dangling_mass = new, stats["dm"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank did not converge in {max_iter} iterations")
    return ranks.select("id", "rank")
