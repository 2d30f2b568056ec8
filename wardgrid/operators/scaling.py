"""Min-max scaling within groups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import ColumnOrName, as_column, fast_round
from wardgrid.operators.joins import join_lookup

# Relative floating-point error between means of equal values. It must not be scaled to full range.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinMaxScale:
    """Maps a group's minimum `value` to 0 and its maximum to `top`.

    If all values in the group are equal, the result is `flat`. Null values stay null.
    """

    value: ColumnOrName
    top: float
    flat: float | None = None
    decimals: int | None = None

    def between(self, min_value: ColumnOrName, max_value: ColumnOrName) -> Column:
        """Return the value scaled by the given minimum and maximum."""
        value, min_value, max_value = map(as_column, (self.value, min_value, max_value))
        value_range = max_value - min_value
        # Divide first so that each group's maximum maps to exactly `top`.
        scaled = float(self.top) * F.try_divide(value - min_value, value_range)
        if self.decimals is not None:
            scaled = fast_round(scaled, self.decimals)
        has_range = value_range > ROUNDING_TOLERANCE * F.greatest(
            F.abs(min_value), F.abs(max_value)
        )
        return F.when(has_range, scaled).when(
            value.isNotNull(), F.lit(self.flat).cast("double")
        )


def compute_min_max(
    rows: DataFrame, keys: Sequence[str], **values: ColumnOrName
) -> DataFrame:
    """Return one row per group with `<name>_min` and `<name>_max` for each value."""
    agg_exprs = []
    for name, value in values.items():
        agg_exprs.append(F.min(value).cast("double").alias(f"{name}_min"))
        agg_exprs.append(F.max(value).cast("double").alias(f"{name}_max"))
    return rows.groupBy(*keys).agg(*agg_exprs)


def rescale(rows: DataFrame, keys: Sequence[str], **scales: MinMaxScale) -> DataFrame:
    """Add one min-max scaled column per keyword argument.

    The bounds are aggregated and joined back, because a window would sort each group in a single
    task. `rows` is evaluated twice, so stage it first unless it is cheap and deterministic.
    """
    bounds = compute_min_max(
        rows, keys, **{name: scale.value for name, scale in scales.items()}
    )
    scaled = {
        name: scale.between(f"{name}_min", f"{name}_max")
        for name, scale in scales.items()
    }
    output_cols = dict.fromkeys([*rows.columns, *scales])
    return (
        join_lookup(rows, bounds, keys, "left").withColumns(scaled).select(*output_cols)
    )
