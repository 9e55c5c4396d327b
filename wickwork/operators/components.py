"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    struct,
)

from wickwork.operators.skew import skew_aware_join
from wickwork.sinks.folders import delete_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its component, returned as `root`.

    Input edges must be distinct, with `node` > `root`. The minimum nodes have no output row of
    their own. The iteration count grows logarithmically with graph size, and the edges of a
    high-degree node stay distributed across tasks.
    """
    previous_edges = []
    while True:
        node_stats = materialize(_node_stats(edges))
        # Converged once the graph is a star forest: any node with a root has no other edge.
        if node_stats.filter(col("least").isNotNull() & (col("degree") > 1)).isEmpty():
            delete_materialized(node_stats)
            return edges
        edges = materialize(_small_star(_large_star(edges, node_stats)))
        delete_materialized(node_stats, *previous_edges)
        previous_edges = [edges]


def _node_stats(edges: DataFrame) -> DataFrame:
    """Return each node (as `root`) with its degree and the minimum of its smaller neighbours."""
    as_node = struct(col("node").alias("root"), col("root").alias("least"))
    as_root = struct("root", lit(None).alias("least"))
    return (
        edges.select(inline(array(as_node, as_root)))
        .groupBy("root")
        .agg(F.min("least").alias("least"), count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = skew_aware_join(
        edges, node_stats, "root", weight="degree", identity="node"
    )
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(min_neighbours, "node")
        .select(
            explode(array("node", "root")).alias("node"), col("least").alias("root")
        )
        .filter(col("node") != col("root"))
        .distinct()
    )
