"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from hazeline.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component` representative.

    Each iteration maps a node to the first node of its neighbourhood in hash order, then merges nodes
    with the same representative. The graph shrinks by a constant factor, so even a long path takes only
    O(log n) iterations. Both sides of each join come from a shuffle, so adaptive query execution (AQE)
    handles the skew from high-degree nodes.
    """
    remaining_edges = _normalize_edges(
        edges.select("a", "b").union(edges.select("b", "a"))
    )
    mappings = []
    while not remaining_edges.isEmpty():
        representative = F.min(
            least(
                _hash_order_key("a", len(mappings)), _hash_order_key("b", len(mappings))
            )
        )
        mapping = checkpoint(
            remaining_edges.groupBy(col("a").alias("node")).agg(
                representative["node"].alias("name")
            )
        )
        relabelled = remaining_edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        remaining_edges = _normalize_edges(relabelled.select("new_a", "new_b"))
        mappings.append(mapping)

    labels = remaining_edges.toDF("node", "component").limit(0)
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("name", "component"), "name", "left")
        labels = joined.select("node", coalesce("component", "name").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return checkpoint(edges.toDF("a", "b").filter(col("a") != col("b")).distinct())


def _hash_order_key(node_column: str, iteration: int) -> Column:
    return struct(
        xxhash64(lit(iteration), node_column).alias("place"),
        col(node_column).alias("node"),
    )
