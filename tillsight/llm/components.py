"""Connected components for skewed graphs, where a few high-degree nodes may account for most edges."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tillsight.runtime import Materializer, broadcast_if_small, scratch_tables


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node picks its smallest neighbour as its parent. The edge to the parent is redirected to
    the grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, 2019). This converges to
    star graphs in at most O(log^2 n) iterations. The only per-node aggregate is a minimum, and every iteration is
    materialized.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_canonicalize_edges(edges))
        changed = not edges.isEmpty()
        while changed:
            parents = broadcast_if_small(
                checkpoint(edges.groupBy("high").agg(F.min("low").alias("parent")))
            )
            low_parents = parents.select(
                col("high").alias("low"), col("parent").alias("low_parent")
            )
            joined = edges.join(parents, "high").join(low_parents, "low", "left")
            is_parent_edge, metrics = col("low") == col("parent"), Observation()
            observed = joined.observe(
                metrics,
                count_if(~is_parent_edge | col("low_parent").isNotNull()).alias(
                    "moved"
                ),
            )
            endpoints = (
                when(is_parent_edge, col("high")).otherwise(col("parent")),
                coalesce("low_parent", "low"),
            )
            edges = checkpoint(
                _canonicalize_edges(observed.select(*endpoints).toDF("a", "b"))
            )
            changed = metrics.get["moved"]
        return materializer(edges.toDF("node", "root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    ).distinct()


def with_root(
    df: DataFrame, roots: DataFrame, node_column: str, output_column: str
) -> DataFrame:
    """Set ``output_column`` to the component root of ``node_column``, defaulting to the node itself."""
    root_lookup = broadcast_if_small(roots).toDF("_node", "_root")
    joined = df.join(root_lookup, col(node_column) == col("_node"), "left")
    return joined.withColumn(output_column, coalesce("_root", node_column)).drop(
        "_node", "_root"
    )
