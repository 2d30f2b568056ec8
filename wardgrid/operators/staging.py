"""Materialise a DataFrame once for several consumers, collecting metrics in the same pass."""

import logging
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns
from wardgrid.session import new_scratch_path, get_shared_folder

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def observe(
    rows: DataFrame,
    action: Callable[[DataFrame], Result],
    label: str | None = None,
    **aggregates: Column,
) -> tuple[Result, dict[str, Any]]:
    """Run `action` on `rows` and evaluate `aggregates` in the same pass.

    If a `label` is given, row and null counts are also logged, without an extra pass.
    """
    should_log = label is not None and log.isEnabledFor(logging.INFO)
    if should_log:
        aggregates["_rows"] = F.count("*")
        aggregates["_nulls"] = F.array(
            *(F.count("*") - F.count(name) for name in rows.columns)
        )
    if not aggregates:
        return action(rows), {}
    observation = Observation()
    result = action(rows.observe(observation, *alias_columns(aggregates)))
    metrics = observation.get
    if should_log:
        null_counts = dict(zip(rows.columns, metrics["_nulls"]))
        log.info("%s: %d rows, nulls %s", label, metrics["_rows"], null_counts)
    return result, metrics


def stage_with_metrics(
    rows: DataFrame, label: str | None = None, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and evaluate `aggregates` in the same pass."""
    get_shared_folder(rows.sparkSession)
    return observe(rows, lambda df: df.checkpoint(), label, **aggregates)


def stage(rows: DataFrame, label: str | None = None) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so the data survives executor loss."""
    return stage_with_metrics(rows, label)[0]


def stage_partitions(
    rows: DataFrame, partition_expr: Column, num_partitions: int
) -> list[DataFrame]:
    """Stage `rows` in one pass, partitioned by a 0-based index so each can be read separately."""
    if num_partitions <= 1:
        return [stage(rows) for _ in range(num_partitions)]
    partitioned = rows.withColumn("_part", partition_expr)
    path = new_scratch_path(rows.sparkSession)
    partitioned.write.partitionBy("_part").parquet(path)
    staged = rows.sparkSession.read.schema(partitioned.schema).parquet(path)
    return [
        staged.filter(F.col("_part") == index).drop("_part")
        for index in range(num_partitions)
    ]
