"""Skew-aware grouping: regular groups fit in one task, while hot groups must stay distributed."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.parts import Aggregates, aggregated, rebatch_by_group
from wardgrid.operators.staging import stage, stage_with_metrics
from wardgrid.session import (
    MAX_GROUP_ROWS,
    run_concurrently,
    task_count,
    get_task_count,
)

# Target rows per bundle of small groups, and the minimum bundles per task for load balancing.
BUNDLE_ROWS = 2_000
BUNDLES_PER_TASK = 32


@dataclass(frozen=True)
class Groups:
    """Per-group row counts of a DataFrame, computed once and reused by later steps."""

    keys: tuple[str, ...]
    sizes: DataFrame
    largest: int
    total: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "Groups":
        """Count the rows in each group. The grouping keys must not be null."""
        sizes, metrics = stage_with_metrics(
            df.groupBy(*keys).count(), largest=F.max("count"), total=F.sum("count")
        )
        return cls(tuple(keys), sizes, metrics["largest"] or 0, metrics["total"] or 0)

    def split(self, df: DataFrame, max_rows: int) -> tuple[DataFrame, DataFrame | None]:
        """Split `df` into regular groups of up to `max_rows` and staged hot groups (None if none)."""
        if self.largest <= max_rows:
            return df, None
        hot_keys = measure(
            self.sizes.filter(F.col("count") > max_rows).select(*self.keys)
        )
        regular_df = join_lookup(df, hot_keys, self.keys, "left_anti")
        return regular_df, stage(join_lookup(df, hot_keys, self.keys, "left_semi"))

    def apply(
        self,
        df: DataFrame,
        keys: Sequence[str],
        func: Callable[[pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply `func` to each subgroup that `keys` define within the regular groups.

        Sending a small group to Python costs more than processing it, so groups are sent in bundles.
        """

        def process_bundle(bundle: pa.Table) -> pa.Table:
            indexed = bundle.select(keys).append_column(
                "row", pa.array(range(len(bundle)))
            )
            subgroups = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "list")]
            )
            return pa.concat_tables(
                func(bundle.take(indices.values)) for indices in subgroups["row_list"]
            )

        num_tasks = task_count(df.sparkSession)
        num_bundles = max(BUNDLES_PER_TASK * num_tasks, self.total // BUNDLE_ROWS)
        return (
            df.withColumn("_bundle", F.pmod(F.xxhash64(*keys), num_bundles))
            .repartition(num_tasks, "_bundle")
            .groupBy("_bundle")
            .applyInArrow(
                lambda bundle: process_bundle(bundle.drop_columns("_bundle")),
                schema.toNullable(),
            )
        )

    def map_whole(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
    ) -> DataFrame:
        """Apply `func` to Arrow tables of bounded size, each holding many complete regular groups.

        Rows are sorted by a single numeric hash, which lets Spark use radix sort.
        """

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in rebatch_by_group(batches, "_group"):
                yield from func(table.drop_columns("_group")).to_batches()

        return (
            df.repartition(get_task_count(df.sparkSession, self.total), *self.keys)
            .withColumn("_group", F.xxhash64(*self.keys))
            .sortWithinPartitions("_group")
            .mapInArrow(process_partition, schema.toNullable())
        )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Count `df` and repartition it by `keys`, ahead of an aggregation with few rows per group.

    Such an aggregation gains little from map-side partial aggregation, which would hold an entire
    file split in memory. In a well-compressed table that is many millions of rows.
    """
    return df.repartition(get_task_count(df.sparkSession, df.count()), *keys)


def add_group_aggregates(
    df: DataFrame, groups: Groups, aggregates: Aggregates
) -> DataFrame:
    """Add aggregates to each row, computed over the rows of its group with the same subgroup keys.

    Rows with a null subgroup key get nulls. Regular groups need one shuffle and one sort for all
    subgroupings. Hot groups use partial aggregation, and the results are joined back.
    """
    regular_df, hot_df = groups.split(df, MAX_GROUP_ROWS.of(df.sparkSession))
    placeholder_cols = {
        name: F.lit(0.0) for columns in aggregates.values() for name in columns
    }
    add_aggregates = partial(aggregated, keys=groups.keys, aggregates=aggregates)
    regular_df = groups.map_whole(
        regular_df, add_aggregates, regular_df.withColumns(placeholder_cols).schema
    )
    if hot_df is None:
        return regular_df
    return regular_df.unionByName(
        join_group_aggregates(hot_df, groups.keys, aggregates)
    )


def join_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Aggregates
) -> DataFrame:
    """Join aggregates onto the staged rows of groups that are too large for one task."""

    def aggregate_by(subkeys: tuple[str, ...]) -> DataFrame:
        agg_exprs = (
            F.call_function(func, F.col(column).cast("double")).alias(name)
            for name, (func, column) in aggregates[subkeys].items()
        )
        return df.groupBy(*keys, *subkeys).agg(*agg_exprs)

    jobs = [partial(measure, aggregate_by(subkeys)) for subkeys in aggregates]
    joined = df
    for subkeys, lookup in zip(aggregates, run_concurrently(df.sparkSession, *jobs)):
        joined = join_lookup(joined, lookup, [*keys, *subkeys], "left")
    return joined
