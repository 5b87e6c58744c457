"""The route network: airports as nodes, flown (origin, destination) pairs as edges.

Graph algorithms run as iterated DataFrame joins over the edge list: each
round is one join and one aggregation, and lineage is cut every few rounds
with a reliable checkpoint. The number of rounds is the graph's depth (BFS,
components) or the iterations needed for PageRank to converge, not the
number of legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from punctual.session import cut_lineage


def route_edges(facts: DataFrame) -> DataFrame:
    """Directed edges with their leg counts: (src, dst, legs)."""
    return facts.groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst")).agg(
        F.count(F.lit(1)).alias("legs")
    )


def airports(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("airport")).union(edges.select(F.col("dst").alias("airport"))).distinct()


def busiest_origin(facts: DataFrame) -> DataFrame:
    """The origin with the most legs, ties by smallest code (one row)."""
    return (
        facts.groupBy("origin")
        .agg(F.count(F.lit(1)).alias("legs"))
        .agg(F.min_by("origin", F.struct(-F.col("legs"), F.col("origin"))).alias("airport"))
    )


def hops_from(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest legs from ``source`` (one row: airport) to every reachable airport."""
    links = cut_lineage(edges.select("src", "dst").distinct())
    reached = cut_lineage(source.select("airport", F.lit(0).alias("hops")))
    frontier = reached
    depth = 0
    while True:
        depth += 1
        nxt = (
            frontier.join(links, frontier["airport"] == links["src"])
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(depth).alias("hops"))
        )
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            return reached
        reached = cut_lineage(reached.unionByName(nxt))
        frontier = nxt


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components: each airport labelled with the smallest code in its component."""
    und = cut_lineage(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    )
    labels = cut_lineage(airports(edges).select("airport", F.col("airport").alias("component")))
    while True:
        proposed = (
            labels.join(und, labels["airport"] == und["src"])
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.min("component").alias("candidate"))
        )
        updated = labels.join(proposed, "airport", "left").select(
            "airport",
            F.when(F.col("candidate") < F.col("component"), F.col("candidate"))
            .otherwise(F.col("component"))
            .alias("component"),
            (F.col("candidate") < F.col("component")).alias("moved"),
        )
        updated = cut_lineage(updated)
        if updated.where("moved").isEmpty():
            break
        labels = updated.select("airport", "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("int").alias("size"))
    return labels.join(sizes, "component").select("airport", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_iter: int = 1000,
             check_every: int = 5) -> DataFrame:
    """Weighted PageRank with dangling-node mass spread evenly; scores sum to 1.

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b)/out(a) + sum_{a dangling} r(a)/N).

    Each round is one join of the ranks with the weighted edge list and one
    aggregation. Dangling airports send their rank along an edge with no
    destination; that NULL group's total is the mass spread over all nodes,
    added with a window over the per-airport rows (one row per airport). The
    previous ranks are read once per round, so the plan grows linearly until
    it is checkpointed. Iterates until the L1 change over a block of rounds
    falls below ``tol``. Without edges there are no ranks.
    """
    nodes = cut_lineage(airports(edges))
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("rank_pos"))
    out = edges.groupBy("src").agg(F.sum("legs").alias("out_legs"))
    weights = edges.join(out, "src").select("src", "dst", (F.col("legs") / F.col("out_legs")).alias("w"))
    dangling = nodes.join(out.select(F.col("src").alias("airport")), "airport", "left_anti").select(
        F.col("airport").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(1.0).alias("w")
    )
    links = cut_lineage(weights.unionByName(dangling))
    # Every node receives at least a zero inflow, so it is present each round.
    zero = nodes.select(F.col("airport").alias("dst"), F.lit(0.0).alias("flow"))
    everyone = Window.partitionBy()
    ranks = cut_lineage(nodes.select("airport", F.lit(1.0 / n).alias("score")))
    done = 0
    while done < max_iter:
        previous = ranks
        for _ in range(check_every):
            flows = (
                ranks.join(links, ranks["airport"] == links["src"])
                .select("dst", (F.col("score") * F.col("w")).alias("flow"))
                .unionByName(zero)
                .groupBy("dst")
                .agg(F.sum("flow").alias("inflow"))
            )
            lost = F.sum(F.when(F.col("dst").isNull(), F.col("inflow")).otherwise(0.0)).over(everyone)
            ranks = (
                flows.select("dst", "inflow", lost.alias("lost"))
                .where(F.col("dst").isNotNull())
                .select(
                    F.col("dst").alias("airport"),
                    (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("inflow") + F.col("lost") / F.lit(n))).alias(
                        "score"
                    ),
                )
            )
        ranks = cut_lineage(ranks)
        done += check_every
        delta = (
            ranks.join(previous.withColumnRenamed("score", "prev"), "airport")
            .agg(F.sum(F.abs(F.col("score") - F.col("prev"))))
            .first()[0]
        )
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {delta} after {done} rounds")
    w = Window.orderBy(F.col("score").desc(), F.col("airport"))
    scored = ranks.select("airport", (F.col("score") / F.sum("score").over(everyone)).alias("score"))
    return scored.withColumn("rank_pos", F.row_number().over(w).cast("int"))
