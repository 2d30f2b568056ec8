"""Subgroup aggregations over complete groups that a task holds in a single Arrow table."""

from collections.abc import Iterator, Mapping, Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of rows a task buffers before processing the groups that are complete.
ROWS_PER_BATCH = 30_000


class Aggregate(NamedTuple):
    """The mean or maximum of a column's non-null values, as a double."""

    function: Literal["avg", "max"]
    column: str

    def by_part(self, rows: pa.Table, group_ids: pa.Array) -> pa.Array:
        """Return the aggregates indexed by group ID, with null for groups that have no values."""
        values = rows[self.column].combine_chunks()
        is_valid = pc.and_(values.is_valid(), group_ids.is_valid())
        valid_ids = group_ids.filter(is_valid).to_numpy()
        values = values.filter(is_valid).to_numpy()
        counts = np.bincount(valid_ids, minlength=(pc.max(group_ids).as_py() or 0) + 1)
        if self.function == "avg":
            result = np.bincount(valid_ids, values, len(counts)) / np.maximum(counts, 1)
        else:
            result = np.full(len(counts), -np.inf)
            with np.errstate(invalid="ignore"):
                np.maximum.at(result, valid_ids, values)
        return pa.array(result, mask=counts == 0)


# Maps subgroup keys to named aggregates. An empty key tuple aggregates over the whole group.
Aggregates = Mapping[tuple[str, ...], Mapping[str, Aggregate]]


def factorize_keys(rows: pa.Table, keys: Sequence[str]) -> pa.Array:
    """Encode each row's keys as a dense integer group ID, or null if any key is null."""
    group_ids = None
    for key in keys:
        values = rows[key].combine_chunks()
        if pa.types.is_floating(values.type):
            # Match Spark's grouping semantics: -0.0 equals 0.0, and all NaNs are equal.
            values = pc.if_else(pc.is_nan(values), np.nan, pc.add(values, 0.0))
        if group_ids is not None:
            values = pc.add(
                pc.multiply(group_ids, len(rows)), values.dictionary_encode().indices
            )
        group_ids = values.dictionary_encode().indices.cast(pa.int64())
    return group_ids


def argsort_by_keys(rows: pa.Table, keys: Sequence[str]) -> pa.Array:
    """Return the indices that stably sort the rows by `keys`, with nulls first as in Spark."""
    if not keys:
        return pa.array(np.arange(len(rows)))
    return pc.sort_indices(
        rows, [(key, "ascending") for key in keys], null_placement="at_start"
    )


def aggregated(rows: pa.Table, keys: Sequence[str], aggregates: Aggregates) -> pa.Table:
    """Append each row's subgroup aggregates as new columns.

    The summation order matches that of successive window functions, coarsest grouping first.
    """
    output_cols = [
        *rows.column_names,
        *(name for specs in aggregates.values() for name in specs),
    ]
    for subgroup_keys, specs in sorted(
        aggregates.items(), key=lambda item: len(item[0])
    ):
        rows = rows.take(argsort_by_keys(rows, subgroup_keys))
        group_ids = factorize_keys(rows, [*keys, *subgroup_keys])
        for name, aggregate in specs.items():
            rows = rows.append_column(
                name, aggregate.by_part(rows, group_ids).take(group_ids)
            )
    return rows.select(output_cols)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], group_id_col: str
) -> Iterator[pa.Table]:
    """Combine batches sorted ascending by `group_id_col` into tables that never split a group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BATCH:
            table = pa.Table.from_batches(buffer)
            group_ids = table[group_id_col].to_numpy()
            if last_group_start := int(np.searchsorted(group_ids, group_ids[-1])):
                yield table.slice(0, last_group_start).combine_chunks()
                buffer = table.slice(last_group_start).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer).combine_chunks()
