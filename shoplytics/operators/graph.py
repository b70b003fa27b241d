"""Iterative graph algorithms on edge-list DataFrames.

Each iteration is a join of the edge list with the current node values and a
grouped aggregate, so work is spread by node id and no vertex or component is
ever held by one task. The node values are checkpointed after every iteration
to the shared folder, which keeps plans short and lets a lost
executor be recovered from the last iteration instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.sources.storage import cut_lineage, drop_cut


def undirected(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """Both directions of each edge as (src, dst[, weight])."""
    w = [F.col(weight).alias("weight")] if weight else []
    forward = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), *w)
    backward = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), *w)
    return forward.unionByName(backward)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    `nodes` has column `id`; `edges` has `src`, `dst` in both directions. Each
    round takes the smallest label among a node and its neighbours, then jumps
    each label to its own label (pointer jumping), which shortens long chains
    to logarithmically many rounds. Runs until no label changes.
    """
    edges = cut_lineage(edges.select("src", "dst"))
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")))
    while True:
        offered = edges.join(labels.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")
        ).agg(F.min("label").alias("_offer"))
        stepped = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("_offer", "label")).alias("label")
        )
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = (
            jumped.join(labels.withColumnRenamed("label", "_old"), "id")
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        drop_cut(labels)
        labels = jumped
        if changed == 0:
            drop_cut(edges)
            return labels


def weighted_pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 200,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank where a node passes rank to neighbours in proportion to edge weight.

    `edges` has `src`, `dst`, `weight` (both directions for an undirected
    graph) and every node has an outgoing edge. Solves
    r(v) = (1 - d)/N + d · Σ_u r(u) · w(u, v) / W(u) by power iteration until
    the largest relative change of a score over `checkpoint_every` iterations
    falls below `tolerance`; the error left is then below tolerance · d / (1 - d)
    of each score. Raises if `max_iterations` do not reach that.
    """
    edges = cut_lineage(edges.select("src", "dst", "weight"))
    nodes = cut_lineage(nodes.select("id"))
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = cut_lineage(
        edges.join(out_weight, "src").select(
            "src", "dst", (F.col("weight") / F.col("_w")).alias("_p")
        )
    )
    ranks = cut_lineage(nodes.select("id", F.lit(1.0 / n).alias("rank")))
    base = (1.0 - damping) / n
    done = 0
    while done < max_iterations:
        # A few iterations are planned lazily, then written once and compared with
        # the previous checkpoint: fewer jobs, and lineage stays a few joins long.
        current = ranks
        for _ in range(min(checkpoint_every, max_iterations - done)):
            flows = transitions.join(current.withColumnRenamed("id", "src"), "src").groupBy(
                F.col("dst").alias("id")
            ).agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
            current = nodes.join(flows, "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("rank")
            )
            done += 1
        current = cut_lineage(current)
        change = (
            current.join(ranks.withColumnRenamed("rank", "_old"), "id")
            .agg(F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")))
            .collect()[0][0]
        )
        drop_cut(ranks)
        ranks = current
        if change is None or change < tolerance:
            return ranks
    raise RuntimeError(f"PageRank has not converged after {done} iterations: change {change}")
