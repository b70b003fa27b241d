"""The co-purchase graph: products are nodes, and each pair of products bought
in the same basket is an edge weighted by the number of such baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.graph import connected_components, undirected, weighted_pagerank
from shoplytics.plans.recommend import pair_counts


def co_purchase_graph(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes with `id`, edges with `src`, `dst`, `weight` in both directions)."""
    pairs = pair_counts(purchases)
    edges = undirected(pairs, "prod_a", "prod_b", "pair_count")
    nodes = edges.select(F.col("src").alias("id")).distinct()
    return nodes, edges


def co_purchase_pagerank(purchases: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of every product in the co-purchase graph (scores sum to 1)."""
    nodes, edges = co_purchase_graph(purchases)
    ranks = weighted_pagerank(nodes, edges.withColumn("weight", F.col("weight").cast("double")), damping)
    return ranks.select(F.col("id").alias("product_id"), F.col("rank").alias("pagerank"))


def co_purchase_components(purchases: DataFrame) -> DataFrame:
    """Each product's connected component (its smallest product id) and the component's size."""
    nodes, edges = co_purchase_graph(purchases)
    labels = connected_components(nodes, edges.select("src", "dst"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("product_id"), F.col("label").alias("component_id"), "component_size"
    )
