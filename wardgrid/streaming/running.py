"""Read incoming files as a stream and apply each micro-batch to the store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.columns import ColumnOrName
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.store import Store
from wardgrid.sources.tables import Table

# Length of the yyyyMMdd prefix used as the partition value for each period granularity.
PERIOD_DIGITS = {"day": 8, "month": 6}


def period_partitioned_table(name: str, ddl: str) -> Table:
    """Define a table partitioned by `period`, so each period can be overwritten independently."""
    return Table(name, f"{ddl}, period string", partition_by=("period",))


def read_file_stream(
    spark: SparkSession,
    path: str | PathLike,
    table: Table,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(str(path))


@dataclass(frozen=True)
class Sink:
    """The target store, trigger and partitioning for streaming queries.

    `every` is the trigger interval, such as '5 minutes'; if unset, a stream processes the
    available data and stops. `period` is the partition granularity: 'day', or 'month' for
    low-volume feeds where daily partitions would produce small files. A table's granularity
    cannot be changed later.
    """

    store: Store
    every: str | None = None
    period: str = "day"

    def period_of(self, day: ColumnOrName) -> Column:
        """Derive the `period` partition column from a yyyyMMdd date."""
        return F.substring(day, 1, PERIOD_DIGITS[self.period]).alias("period")

    def follow(
        self,
        stream: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch and its batch ID.

        A restart may replay the last batch. The checkpoint is stored alongside the tables, so
        that neither can outlive the other.
        """
        task = f"{table.name}-period"
        if conflicting_periods := self.store.finished(task) - {self.period}:
            raise ValueError(
                f"{table.name} is partitioned by {conflicting_periods.pop()}, not {self.period}"
            )
        self.store.finish(task, self.period)
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation", f"{self.store.location}/_streams/{table.name}"
            )
            .trigger(**trigger)
            .start()
        )

    def keep(
        self,
        stream: DataFrame,
        target: IncrementalTable,
        prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        complete: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> StreamingQuery:
        """Start a query that applies `prepare` to each micro-batch and merges it into `target`.

        Prefer `complete` for transformations that only add columns; see `IncrementalTable.merge`.
        """

        def merge_batch(batch: DataFrame, batch_id: int) -> None:
            target.merge(self.store, prepare(batch), str(batch_id), complete)
            table_name = target.table.name
            self.store.forget(
                table_name, self.store.finished(table_name) - {str(batch_id)}
            )

        return self.follow(stream, target.table, merge_batch)
