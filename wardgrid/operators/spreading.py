"""Spread values to adjacent hours and neighbouring cells using weighted kernels.

Weights are integers, which keeps sums exact and results independent of row order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import explode_rows

# Maps the (row, column) offset from the source cell to the target cell's weight.
Kernel = Mapping[tuple[int, int], int]


def ring_kernel(weights: Sequence[int], open_south: bool = False) -> Kernel:
    """Build a kernel of concentric square rings, with one weight per ring from the centre outwards.

    With `open_south`, the southern edge of each ring is excluded except for its corners.
    """
    offsets = range(1 - len(weights), len(weights))
    return {
        (row, column): weights[max(abs(row), abs(column))]
        for row in offsets
        for column in offsets
        if not (open_south and column < -abs(row))
    }


def spread_over_cells(df: DataFrame, kernel: Kernel) -> DataFrame:
    """Explode each row to every `row_no` and `clm_no` the kernel covers, adding `cell_weight`.

    The output includes positions that have no grid cell; an equi-join with the cells drops them.
    """
    offsets = explode_rows(
        {"_rows": row_offset, "_columns": column_offset, "cell_weight": weight}
        for (row_offset, column_offset), weight in kernel.items()
    )
    target_position = {
        "row_no": F.expr("row_no + _rows"),
        "clm_no": F.expr("clm_no + _columns"),
    }
    return (
        df.select("*", offsets).withColumns(target_position).drop("_rows", "_columns")
    )


def spread_over_hours(df: DataFrame, weights: Mapping[int, int]) -> DataFrame:
    """Explode each row to the `hour_no` at every offset, adding `hour_offset` and `hour_weight`."""
    offsets = explode_rows(
        {"hour_offset": offset, "hour_weight": weight}
        for offset, weight in weights.items()
    )
    return df.select("*", offsets).withColumn(
        "hour_no", F.expr("hour_no + hour_offset")
    )
