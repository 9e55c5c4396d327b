"""Aggregate the intervals that contain each query point, using a segment tree."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    when,
)


def aggregate_covering_spans(
    points: DataFrame,
    spans: DataFrame,
    key: str,
    aggregates: Sequence[Column],
    last_point: int,
) -> DataFrame:
    """Return one row per distinct key and point, with aggregates over the spans that contain it.

    `points` has an `at` column ranging from 1 to `last_point`. `spans` holds half-open intervals
    [`start`, `stop`), where a null `stop` means unbounded. `aggregates` must support
    re-aggregation, as `sum("n").alias("n")` does.

    Uses a segment tree whose nodes cover ranges of length 1, 2, 4 and so on. Each span is
    decomposed into a few nodes, and each point is joined to the node containing it at each level.
    Work per span is therefore logarithmic in its length rather than linear in the points it covers.
    """
    num_levels = max(last_point.bit_length(), 1)
    first_leaf = 1 << num_levels

    def get_node_id(position: Column) -> Column:
        return call_function("shiftright", position + first_leaf, col("_level"))

    # At each level, select the span's boundary nodes whose parents it does not fully cover.
    left = get_node_id(col("start") - 1) + 1
    right = get_node_id(col("stop"))
    boundary_nodes = array(when(left % 2 == 1, left), when(right % 2 == 1, right - 1))
    level = explode(lit(list(range(num_levels))))
    node_aggregates = (
        spans.withColumn("stop", coalesce("stop", lit(first_leaf)))
        .withColumn("_level", level)
        .filter(left < right)
        .withColumn("_cell", explode(boundary_nodes))
        .dropna(subset=["_cell"])
        .groupBy("_cell", key)
        .agg(*aggregates)
    )
    return (
        points.withColumn("_level", level)
        .withColumn("_cell", get_node_id(col("at")))
        .join(node_aggregates, ["_cell", key], "left")
        .groupBy("at", key)
        .agg(*aggregates)
    )
