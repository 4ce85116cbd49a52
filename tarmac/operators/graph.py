"""Iterative graph algorithms over an edge DataFrame.

Each algorithm is a loop of joins and aggregations on Spark; the driver only
sees one or two scalars per iteration (convergence tests).  The edge list is
deduplicated and materialised once, and every iteration's state is
checkpointed to the session's shared checkpoint folder, which cuts lineage and
lets a lost executor's work be re-read instead of recomputed from the raw input.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.relational import checkpointed, compacted


_materialise = checkpointed


def directed_edges(df: DataFrame, src: str, dst: str, drop_self_loops: bool = True) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with both ends present."""
    edges = df.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
    if drop_self_loops:
        edges = edges.where(F.col(src) != F.col(dst))
    return edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def shortest_hops(spark: SparkSession, edges: DataFrame, source: str) -> DataFrame:
    """Breadth-first search: fewest edges from ``source`` to every reachable node.

    ``edges`` has columns ``src`` and ``dst``.  Returns ``node, hops`` with the
    source itself at hops 0.  Each round expands only the newest frontier and
    removes nodes already reached, so the total work is proportional to the
    edges, and the loop ends when a round reaches nothing new.
    """
    edges = _materialise(edges.select("src", "dst").distinct())
    reached = _materialise(spark.createDataFrame([(source, 0)], "node string, hops int"))
    frontier = reached
    for depth in count(1):
        step = (
            frontier.join(edges, frontier["node"] == edges["src"])
            .select(edges["dst"].alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("hops", F.lit(depth))
        )
        frontier = _materialise(step)
        if frontier.isEmpty():
            break
        reached = _materialise(reached.unionByName(frontier))
    return reached


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Undirected connected components by minimum-label propagation.

    ``nodes`` has ``node`` (isolated nodes included); ``edges`` has ``src, dst``.
    Every node starts with its own label and repeatedly takes the smallest label
    among itself and its neighbours; after at most diameter + 1 rounds each node
    carries the smallest node of its component.  Returns ``node, component,
    component_size``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = compacted(both.distinct())
    labels = compacted(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        offered = links.join(labels, links["src"] == labels["node"]).select(links["dst"].alias("node"), "label", F.lit(None).alias("previous"))
        own = labels.select("node", "label", F.col("label").alias("previous"))
        both = own.unionByName(offered).coalesce(links.rdd.getNumPartitions())
        updated = compacted(both.groupBy("node").agg(F.min("label").alias("label"), F.min("previous").alias("previous")))
        labels = updated.select("node", "label")
        if updated.where("label != previous").isEmpty():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "component_size")


def pagerank(
    spark: SparkSession,
    nodes: DataFrame,
    weighted_edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread evenly.

    ``nodes`` has ``node``; ``weighted_edges`` has ``src, dst, weight`` (no
    self-loops).  Iterates ``r(v) = (1-d)/N + d * (sum_a r(a) w(a,v)/W(a) + D/N)``,
    where ``D`` is the rank held by nodes without out-edges, until the largest
    relative change falls below ``tolerance``.  Ranks sum to 1.
    """
    nodes = _materialise(nodes.select("node").distinct())
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = weighted_edges.groupBy("src").agg(F.sum("weight").alias("total"))
    transitions = _materialise(
        weighted_edges.join(out_weight, "src").select(
            "src", "dst", (F.col("weight") / F.col("total")).alias("share")
        )
    )
    has_out = _materialise(out_weight.select(F.col("src").alias("node")))
    ranks = _materialise(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.join(has_out, "node", "left_anti").agg(F.sum("rank")).first()[0] or 0.0
    while True:
        inflow = (
            transitions.join(ranks, transitions["src"] == ranks["node"])
            .groupBy(transitions["dst"].alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        teleport = (1.0 - damping) / n + damping * dangling / n
        updated = _materialise(
            nodes.join(inflow, "node", "left").select(
                "node", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")
            )
        )
        stats = (
            updated.join(ranks.withColumnRenamed("rank", "previous"), "node")
            .join(has_out.withColumn("_out", F.lit(True)), "node", "left")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")).alias("change"),
                F.sum(F.when(F.col("_out").isNull(), F.col("rank"))).alias("dangling"),
            )
            .first()
        )
        ranks = updated
        dangling = stats["dangling"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            break
    return ranks
