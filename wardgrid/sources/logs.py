"""Append-only tables with tiered compaction, so a write's cost depends on the batch size alone.

Each batch writes its own segment within each period. Once a period has enough segments at one
level, they are compacted into a single segment at the next level. Both write amplification and
the number of segments per period therefore grow logarithmically with the number of batches.
"""

from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardgrid.operators.staging import stage
from wardgrid.sources.store import Partition, Store
from wardgrid.sources.tables import Table

SEGMENTS_PER_LEVEL = 8


class Segment(NamedTuple):
    """A period's batches from `first` to `last` inclusive, compacted `level` times."""

    first: int
    last: int
    level: int

    @classmethod
    def named(cls, name: str) -> "Segment":
        return (
            cls(*map(int, name.split("-")))
            if "-" in name
            else cls(int(name), int(name), 0)
        )

    @property
    def name(self) -> str:
        return "-".join(map(str, self)) if self.level else str(self.first)

    def replaces(self, other: "Segment") -> bool:
        return self.level > other.level and self.first <= other.first <= self.last


@dataclass(frozen=True)
class Log:
    """An append-only table partitioned by `period` and `batch`. `resolve` drops superseded rows."""

    table: Table
    resolve: Callable[[DataFrame], DataFrame]

    @classmethod
    def of(cls, name: str, ddl: str, resolve: Callable = lambda rows: rows) -> "Log":
        ddl = f"{ddl}, period string, batch string"
        return cls(Table(name, ddl, partition_by=("period", "batch")), resolve)

    def append(
        self, store: Store, rows: DataFrame, batch_id: int | None = None
    ) -> list[str]:
        """Append a batch and return the periods written. `batch_id` defaults to the next ID.

        Retrying the latest batch is safe: only earlier ones are compacted, so it overwrites itself.
        """
        live_segments, obsolete_partitions = self._segments(store)
        if batch_id is None:
            batch_id = 1 + max(
                (
                    segment.last
                    for segments in live_segments.values()
                    for segment in segments
                ),
                default=-1,
            )
        store.drop(self.table, obsolete_partitions)
        self._compact(store, live_segments, batch_id)
        written_partitions = store.replace(
            self.table, rows.withColumn("batch", F.lit(batch_id))
        )
        return sorted(period for period, _ in written_partitions)

    def read(
        self,
        store: Store,
        periods: Collection[str] | None = None,
        without: int | None = None,
    ) -> DataFrame:
        """Read the resolved rows of `periods`, or of all periods by default.

        Pass the latest batch ID as `without` to exclude that batch.
        """
        df = store.read(self.table)
        if periods is not None:
            df = df.filter(F.col("period").isin(list(periods)))
        if without is not None:
            df = df.filter(F.col("batch") != str(without))
        if obsolete_keys := [
            "/".join(partition) for partition in self._segments(store)[1]
        ]:
            df = df.filter(~F.concat_ws("/", "period", "batch").isin(obsolete_keys))
        return self.resolve(df.drop("batch"))

    def _segments(
        self, store: Store
    ) -> tuple[dict[str, list[Segment]], set[Partition]]:
        """Return live segments by period, and partitions left over by an interrupted compaction."""
        all_segments = defaultdict(list)
        live_segments = defaultdict(list)
        obsolete_partitions = set()
        for period, name in store.partitions(self.table):
            all_segments[period].append(Segment.named(name))
        for period, segments in all_segments.items():
            for segment in sorted(segments):
                if any(other.replaces(segment) for other in segments):
                    obsolete_partitions.add((period, segment.name))
                else:
                    live_segments[period].append(segment)
        return live_segments, obsolete_partitions

    def _compact(
        self,
        store: Store,
        live_segments: dict[str, list[Segment]],
        current_batch_id: int,
    ) -> None:
        compaction_plan = []
        for period, segments in live_segments.items():
            for level in {segment.level for segment in segments}:
                candidates = [
                    segment
                    for segment in segments
                    if segment.level == level and segment.last < current_batch_id
                ]
                if len(candidates) >= SEGMENTS_PER_LEVEL:
                    merged_segment = Segment(
                        candidates[0].first, candidates[-1].last, level + 1
                    )
                    compaction_plan += [
                        (period, segment.name, merged_segment.name)
                        for segment in candidates
                    ]
                    break
        if not compaction_plan:
            return
        plan_df = store.spark.createDataFrame(
            compaction_plan, "period string, batch string, merged string"
        )
        df = store.read(self.table).filter(
            F.col("period").isin([entry[0] for entry in compaction_plan])
        )
        df = df.join(F.broadcast(plan_df), ["period", "batch"], "left_semi").drop(
            "batch"
        )
        target_segments_df = plan_df.select(
            "period", F.col("merged").alias("batch")
        ).distinct()
        store.replace(
            self.table,
            stage(self.resolve(df).join(F.broadcast(target_segments_df), "period")),
        )
        store.drop(self.table, {entry[:2] for entry in compaction_plan})
