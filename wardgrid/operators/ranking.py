"""Row numbering and ranking that avoid sorting an unbounded group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardgrid.operators.groups import Groups
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.staging import stage
from wardgrid.session import MAX_GROUP_ROWS

# monotonically_increasing_id stores the row's index within its partition in the lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers, starting at 1.

    Range partitions are sorted in parallel, and each is offset by the total size of the preceding
    ones. Only the partition sizes are collected to the driver.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    partitioned = stage(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns({"_range": F.spark_partition_id(), "_place": row_index})
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number = F.get(F.lit(list(offsets)), "_range") + F.col("_place")
    return partitioned.withColumn(output_col, row_number).drop("_range", "_place")


def rank_within_groups(
    df: DataFrame, groups: Groups, order_col: str, id_col: str
) -> DataFrame:
    """Add `group_size` and `rank`, which is 1 plus the group's row count with a lower `order_col`.

    The key, order and ID columns must not be null. `id_col` must be unique within a group, so that
    even a very large set of tied rows can be distributed across tasks.
    """
    keys = groups.keys
    regular_rows, skewed_rows = groups.split(df, MAX_GROUP_ROWS.of(df.sparkSession))
    group_window = Window.partitionBy(*keys)
    ranked = regular_rows.withColumns(
        {
            "rank": F.rank().over(group_window.orderBy(order_col)).cast("bigint"),
            "group_size": F.count("*").over(group_window),
        }
    )
    if skewed_rows is None:
        return ranked
    numbered = add_row_numbers(skewed_rows, [*keys, order_col, id_col], "_serial")
    tie_starts = numbered.groupBy(*keys, order_col).agg(
        F.min("_serial").alias("_tie_start")
    )
    group_stats = numbered.groupBy(*keys).agg(
        F.min("_serial").alias("_start"), F.count("*").alias("group_size")
    )
    return ranked.unionByName(
        join_lookup(
            join_lookup(numbered, tie_starts, [*keys, order_col]), group_stats, keys
        )
        .withColumn("rank", F.col("_tie_start") - F.col("_start") + 1)
        .drop("_serial", "_tie_start", "_start")
    )
