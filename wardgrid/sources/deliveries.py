"""Incremental, exactly-once merges of deliveries (batches of rows) into a stored table.

A merge rewrites only the affected partitions. These are first copied to a backup table, which is
kept until the delivery is committed. After a failure at any point, the table can therefore be
rolled back and the merge retried.
"""

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.session import MAX_GROUP_ROWS, get_task_count
from wardgrid.sources.store import Store
from wardgrid.sources.tables import Table


@dataclass(frozen=True)
class IncrementalTable:
    """A table with a single partition column, and the logic for merging deliveries into it.

    `combine` receives the union of existing and incoming rows, with null for columns missing from
    the delivery. If a delivery can affect existing rows outside its own partitions, `reached`
    selects those rows.

    If the groups in `combine` are small, set `keys` to its grouping keys within a partition. Rows
    are then shuffled only once, into bounded-size range partitions that are combined and written.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]
    reached: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    keys: tuple[str, ...] = ()

    @property
    def backup(self) -> Table:
        """The backup table. A `placeholder` row records each affected partition, even if empty."""
        ddl = f"{self.table.ddl}, placeholder boolean, delivery string"
        return Table(f"{self.table.name}_backup", ddl, partition_by=("delivery",))

    @property
    def part(self) -> str:
        return self.table.partition_by[0]

    def merged(self, store: Store) -> set[str]:
        """Roll back any interrupted merge and return the IDs of the committed deliveries."""
        committed_ids = store.finished(self.table.name)
        for (delivery_id,) in store.partitions(self.backup):
            if delivery_id not in committed_ids:
                backup_df = store.read(self.backup)
                self._rewrite(
                    store,
                    self._part_sizes(backup_df),
                    backup_df.filter("placeholder IS NULL"),
                )
            store.drop(self.backup, {(delivery_id,)})
        return committed_ids

    def merge(
        self,
        store: Store,
        incoming_df: DataFrame,
        delivery_id: str,
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge `incoming_df` into the table, unless `delivery_id` is already committed.

        `enrich` adds columns that are expensive to compute and not needed to count the rows.
        """
        if delivery_id in self.merged(store):
            return
        existing_df = store.read(self.table)
        affected_df = incoming_df.select(self.part)
        if self.reached is not None:
            affected_df = affected_df.union(
                self.reached(existing_df, incoming_df).select(self.part)
            )
        partition_sizes = self._part_sizes(affected_df)
        partitions = list(partition_sizes)
        if not partitions:
            return
        placeholders_df = store.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(partitions)).alias(self.part),
            F.lit(True).alias("placeholder"),
        )
        backup_df = existing_df.filter(F.col(self.part).isin(partitions))
        backup_df = backup_df.unionByName(placeholders_df, allowMissingColumns=True)
        store.replace(
            self.backup,
            backup_df.withColumn("delivery", F.lit(delivery_id)),
            arranged=True,
        )

        snapshot_df = (
            store.read(self.backup)
            .filter("placeholder IS NULL")
            .select(self.table.columns)
        )
        union_df = snapshot_df.unionByName(
            enrich(incoming_df), allowMissingColumns=True
        )
        if self.keys:
            union_df = self._in_ranges(
                union_df, snapshot_df.count() + sum(partition_sizes.values())
            )
        self._rewrite(
            store, partitions, self.combine(union_df), arranged=bool(self.keys)
        )
        store.finish(self.table.name, delivery_id)
        store.drop(self.backup, {(delivery_id,)})

    def _part_sizes(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.part).count().collect())

    def _in_ranges(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition by range. Each range writes its own files, so small inputs get few ranges."""
        spark = df.sparkSession
        num_partitions = min(
            get_task_count(spark, row_count),
            math.ceil(row_count / MAX_GROUP_ROWS.of(spark)),
        )
        return df.repartitionByRange(num_partitions, self.part, *self.keys)

    def _rewrite(
        self,
        store: Store,
        partitions: Collection[str],
        df: DataFrame,
        arranged: bool = False,
    ) -> None:
        written_partitions = store.replace(self.table, df, arranged)
        store.drop(
            self.table, {(partition,) for partition in partitions} - written_partitions
        )
