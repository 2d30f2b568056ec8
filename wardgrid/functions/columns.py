"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Floating-point sums depend on row order, but are stable to this many decimal places.
STABLE_DECIMALS = 9


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per mapping of literals or columns."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return F.inline(F.array(*structs))


def fast_round(value: ColumnOrName, decimals: int) -> Column:
    """Round a double like `F.round`, but without its slow conversion through a decimal string.

    Falls back to `F.round` for values that are close to a tie or too large to round reliably.
    """
    scaled = as_column(value) * 10.0**decimals
    nearest = F.rint(scaled)
    use_fast_path = (
        (F.abs(scaled - nearest) < 0.499)
        & (F.abs(scaled) < 1e12)
        & F.lit(0 <= decimals <= 22)
    )
    # Adding zero normalises -0.0 to 0.0.
    return F.when(use_fast_path, nearest / 10.0**decimals + 0.0).otherwise(
        F.round(value, decimals)
    )


def round_off_noise(value: ColumnOrName) -> Column:
    """Round off floating-point summation error that could break a tie or change later rounding."""
    return F.round(value, STABLE_DECIMALS)


def weighted_mean(value: ColumnOrName, weight: ColumnOrName = "weight") -> Column:
    """Compute a mean with integer weights, summing decimals so the result is independent of row order."""
    weighted_value = as_column(value).cast("decimal(22, 12)") * as_column(weight).cast(
        "decimal(14, 0)"
    )
    return F.sum(weighted_value).cast("double") / F.sum(weight)
