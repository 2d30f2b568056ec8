"""Helpers for building small test DataFrames and comparing results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wardgrid.definitions import load_sql_definition
from wardgrid.session import MAX_BROADCAST_BYTES, MAX_GROUP_POINTS, MAX_GROUP_ROWS
from wardgrid.sources.tables import Table

# Low limits that force small tables through the code paths for hot keys and large lookup tables.
TINY_LIMITS_CONF = {
    MAX_BROADCAST_BYTES.key: -1,
    MAX_GROUP_ROWS.key: 40,
    MAX_GROUP_POINTS.key: 36,
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def make_df(
    spark: SparkSession, table: Table, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with the table's schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        [[row.get(c) for c in table.columns] for row in rows], table.ddl
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


class PlanNode(NamedTuple):
    """An executed plan node with its ancestors' names, output row count and input file count."""

    text: str
    above: tuple[str, ...]
    rows: int
    files: int


def find_executed_nodes(
    df: DataFrame, name_prefix: str, substring: str = ""
) -> list[PlanNode]:
    """Run a query and return the plan nodes that match a name prefix and contain `substring`."""

    def walk(node, ancestors: tuple[str, ...]) -> Iterator[PlanNode]:
        node_name = node.nodeName()
        metrics = node.metrics()
        child_seq = node.children()
        children = [child_seq.apply(i) for i in range(child_seq.size())]
        if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
            children = [
                node.plan() if node_name.endswith("QueryStage") else node.executedPlan()
            ]
        if node_name.startswith(name_prefix) and substring in (
            text := node.verboseStringWithOperatorId()
        ):
            counts = (metrics.get(key) for key in ("numOutputRows", "numFiles"))
            yield PlanNode(
                text,
                ancestors,
                *(n.get().value() if n.isDefined() else 0 for n in counts),
            )
        for child in children:
            yield from walk(child, (*ancestors, node_name))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan(), ()))


def run_sql(
    folder: str | Path, statement: str, **extra_tables: pa.Table | pd.DataFrame
) -> pa.Table:
    """Run a SQL statement in DuckDB over the Parquet files in `folder` and any extra tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def run_sql_definition(folder: str | Path, name: str) -> pd.DataFrame:
    """Run the named SQL definition and return the result as a pandas DataFrame."""
    return run_sql(folder, load_sql_definition(name)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by `tolerance`."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float scalar columns, then by floats cast to float32 to ignore rounding noise."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = column.cast(pa.float32())
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
