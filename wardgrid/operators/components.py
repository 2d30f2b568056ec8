"""Connected-component labelling of grid cells."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import explode_rows
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.staging import stage, stage_with_metrics

# Four of a cell's eight neighbours; edges are undirected, so the rest are covered by symmetry.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))
# Log2 side lengths of the nested square blocks. The last covers all 16-bit coordinates.
BLOCK_BITS = (8, 12, 16)


def label_components(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `component` id shared by all 8-connected cells within a group.

    Components are merged within small blocks first, then across block boundaries within ever larger
    ones. A task handles one block's edges at a time, and a path of any length needs at most three
    passes.
    """
    cells = stage(cells.withColumn("component", _block_id("row_no", "clm_no", 0)))
    edges, metrics = stage_with_metrics(
        _build_edges(cells, keys), used=F.collect_set("bits")
    )
    for bits in sorted(metrics["used"]):
        roots = measure(_merge_blocks(edges.filter(F.col("bits") == bits), keys))

        def relabel(df: DataFrame) -> DataFrame:
            joined = join_lookup(df, roots, [*keys, "component"], "left")
            return joined.withColumn("component", F.coalesce("root", "component")).drop(
                "root"
            )

        cells = relabel(cells)
        if bits < max(metrics["used"]):
            boundary_edges = relabel(edges.filter(F.col("bits") > bits))
            reversed_edges = boundary_edges.withColumns(
                {"component": F.col("other"), "other": F.col("component")}
            )
            edges = stage(relabel(reversed_edges).distinct())
    return cells


def _block_id(row: str, column: str, bits: int) -> Column:
    """Return the id of the block with side length 2**`bits` that contains a position."""
    block_row, block_col = (
        F.shiftright(F.col(name).cast("long") + (1 << 15), bits)
        for name in (row, column)
    )
    return block_row * (1 << 17) + block_col


def _build_edges(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the edges between adjacent cells, each with the smallest block containing both."""
    neighbours = explode_rows(
        {
            "to_row": F.col("row_no") + row_offset,
            "to_column": F.col("clm_no") + col_offset,
        }
        for row_offset, col_offset in FORWARD_NEIGHBOUR_OFFSETS
    )
    common_blocks = []
    for bits in BLOCK_BITS:
        block = _block_id("row_no", "clm_no", bits)
        block_struct = F.struct(F.lit(bits).alias("bits"), block.alias("block"))
        common_blocks.append(
            F.when(block == _block_id("to_row", "to_column", bits), block_struct)
        )
    existing_cells = cells.select(*keys, F.col("component").alias("other"))
    return (
        cells.select("*", neighbours)
        .withColumns(
            {
                "other": _block_id("to_row", "to_column", 0),
                "shared": F.coalesce(*common_blocks),
            }
        )
        .select(*keys, "component", "other", "shared.*")
        .join(existing_cells.hint("merge"), [*keys, "other"], "left_semi")
    )


def _merge_blocks(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map every `component` that appears in `edges` to its `root` within the block."""

    def merge_block(block: pa.Table) -> pa.Table:
        endpoints = np.stack([block["component"].to_numpy(), block["other"].to_numpy()])
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[_find_component_roots(indices.reshape(2, -1), len(nodes))]
        key_columns = {key: pa.repeat(block[key][0], len(nodes)) for key in keys}
        return pa.table({**key_columns, "component": nodes, "root": roots})

    schema = edges.select(*keys, "component", F.col("other").alias("root")).schema
    return edges.groupBy(*keys, "block").applyInArrow(merge_block, schema.toNullable())


def _find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest node index in each node's component, by hooking and pointer jumping."""
    root = np.arange(node_count)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root
