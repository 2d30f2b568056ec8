"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.llm.frames import save
from wardgrid.operators.staging import observe


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's minimum node, `other`. Minimum nodes get no row.

    `edges` has the same two columns and should already be materialized with `save`. The iteration
    count is logarithmic in the longest path. Neighbors are only ever aggregated, and adaptive query
    execution can split the single join if it is skewed, so nodes may have any degree.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbor = F.col("least")
    for is_large_star in cycle([True, False]):
        symmetric_edges = edges.select(node, other).union(edges.select(other, node))
        neighbor_stats, metrics = observe(
            symmetric_edges.groupBy(node).agg(
                F.min(other).alias("least"), F.max(other).alias("most")
            ),
            save,
            unsettled=F.count_if(
                (min_neighbor < node) & (min_neighbor < F.col("most"))
            ),
        )
        if not metrics["unsettled"]:
            return neighbor_stats.filter(min_neighbor < node).select(
                node, min_neighbor.alias("other")
            )
        joined_df = symmetric_edges.join(neighbor_stats, "node")
        if is_large_star:
            new_edges = joined_df.filter(other > node).select(
                other, F.least(node, min_neighbor)
            )
        else:
            source_node = F.when(other == min_neighbor, node).otherwise(other)
            new_edges = joined_df.filter(other < node).select(source_node, min_neighbor)
        edges = save(new_edges.toDF("node", "other").distinct())
