"""Mirrors of source tables, updated incrementally by reading only the files that have changed.

A mirror is split into units, such as one district and month. A load adds its own partitions to the
units that it has rows for. It then writes a new manifest, which lists the loaded files and the row
count per day, district and load. Marking the load as finished commits that manifest. Readers see
only the partitions in the committed manifest, so an interrupted load has no visible effect.

Every row stores the ID of its source file. When a file is replaced or deleted, the load rewrites
the remaining rows of the affected partitions into its own, and the old partitions are dropped.
Units with many partitions have their small ones compacted in the same way.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.operators.staging import stage
from wardgrid.session import run_concurrently, unsorted_write_session
from wardgrid.sources.files import (
    FILE_COLUMNS,
    NO_FILE_ID,
    file_id,
    file_id_filter,
    list_files,
)
from wardgrid.sources.reading import (
    DataSource,
    Sources,
    file_location,
    read,
    filter_by_district,
)
from wardgrid.sources.store import Partition, Store, build_partition_predicate
from wardgrid.sources.tables import Table

log = logging.getLogger(__name__)

# Maximum files or units written per Spark job, which bounds the work lost on failure.
FILES_PER_LOAD = 10_000
UNITS_PER_WRITE = 2_000
# Compact a unit's small partitions once it has this many partitions.
LOADS_PER_UNIT = 8
# The `load_no` of units written by a full copy.
WHOLE_UNIT = "0"


class MirrorChanges(NamedTuple):
    """IDs of files to load, IDs of files whose stored rows are stale, and those rows' months."""

    arrived: Sequence[int] = ()
    gone: Sequence[int] = ()
    months: Sequence[str] = ()


@dataclass(frozen=True)
class Mirror:
    """The storage layout and update logic for the mirror of a source table.

    `derived` maps extra string columns to SQL expressions, which may use a row's day and district.
    `unit` lists the ones that partition the mirror, month first; files are sorted by the others.
    `in_months` builds a predicate that selects the source rows for given values of that month.
    """

    name: str
    source: Table
    derived: Mapping[str, str]
    unit: tuple[str, ...]
    in_months: Callable[[Collection[str]], Column]

    @property
    def month(self) -> Column:
        return F.col(self.unit[0])

    @property
    def table(self) -> Table:
        derived_ddl = "".join(f"{name} string, " for name in self.derived)
        return replace(
            self.source,
            name=self.name,
            ddl=f"{self.source.ddl}, {derived_ddl}file_id bigint, load_no string",
            partition_by=(*self.unit, "load_no"),
            cluster_by=tuple(name for name in self.derived if name not in self.unit),
        )

    @property
    def files(self) -> Table:
        """The manifest table of loaded files. `whole` is false for a partially loaded file."""
        ddl = f"{FILE_COLUMNS}, months array<string>, whole boolean, as_of string"
        return Table(f"{self.name}_files", ddl, partition_by=("as_of",))

    @property
    def days(self) -> Table:
        """The manifest table of row counts per day, district and load."""
        day = self.source.day
        ddl = (
            f"{day} string, gu_cd string, load_no string, row_cnt bigint, as_of string"
        )
        return Table(f"{self.name}_days", ddl, partition_by=("as_of",))

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the derived columns to any DataFrame that has day and district columns."""
        return rows.withColumns(
            {name: F.expr(sql) for name, sql in self.derived.items()}
        )

    def source_rows(self, spark: SparkSession, data: DataSource) -> DataFrame:
        """Read the source and conform it to the mirror's schema, with a null `load_no`."""
        file_id_col = (
            file_id() if file_location(data, self.source) else F.lit(NO_FILE_ID)
        )
        df = read(spark, data, self.source).select("*", file_id_col.alias("file_id"))
        return self.table.conform(self.placed(df).withColumn("load_no", F.lit(None)))

    def counted(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Aggregate `row_cnt` by day, district, load and any additional `keys`."""
        grouped = rows.groupBy(self.source.day, "gu_cd", "load_no", *keys)
        weight = "row_cnt" if "row_cnt" in rows.columns else F.lit(1)
        return grouped.agg(F.sum(weight).alias("row_cnt"))

    def units(self, store: Store) -> set[Partition]:
        return {partition[:-1] for partition in store.partitions(self.table)}

    def as_of(self, store: Store) -> int | None:
        """Return the version of the committed manifest, or None if there is none."""
        return max(map(int, store.finished(self.name)), default=None)

    def manifest(self, store: Store, part: Table, version: int) -> DataFrame:
        return store.read(part).filter(F.col("as_of") == str(version)).drop("as_of")

    def changes(
        self, store: Store, listing_df: DataFrame, version: int
    ) -> MirrorChanges:
        """Diff the source's file listing against the given manifest version."""
        loaded_df = self.manifest(store, self.files, version).select(
            "file_id", "months", "whole"
        )
        joined_df = listing_df.join(loaded_df, "file_id", "full")
        changed_files = joined_df.filter(
            "file_path IS NULL OR whole IS NOT TRUE"
        ).collect()
        new_files = [row for row in changed_files if row.file_path is not None]
        stale_files = [row for row in changed_files if row.whole is not None]
        return MirrorChanges(
            [row.file_id for row in sorted(new_files, key=lambda row: row.file_path)],
            [row.file_id for row in stale_files],
            sorted({month for row in stale_files for month in row.months or ()}),
        )

    def compare(
        self, store: Store, sources: Sources, months: Collection[str] | None = None
    ) -> tuple[DataFrame, set[Partition]]:
        """Return the source and mirror row counts, and the units whose totals differ.

        Used for sources that are not file-based, which must be append-only. Reads the day and
        district columns for the given months, or for all months by default.
        """
        source_df = self.source_rows(store.spark, sources)
        mirror_df = filter_by_district(
            store.read(self.table), self.table, sources.districts
        )
        if months is not None:
            source_df = source_df.filter(self.in_months(months))
            mirror_df = mirror_df.filter(self.month.isin(*months))
        counts_df = stage(self.placed(self.counted(source_df.union(mirror_df))))
        count_diff = F.sum(F.expr("if(load_no IS NULL, row_cnt, -row_cnt)")).alias(
            "balance"
        )
        mismatches = (
            counts_df.groupBy(*self.unit)
            .agg(count_diff)
            .filter("balance != 0")
            .collect()
        )
        return counts_df, {row[:-1] for row in mismatches}

    def update(self, store: Store, data: DataSource) -> Sequence[int]:
        """Sync the mirror with the source and return the IDs of the files that were loaded."""
        sources = replace(Sources.of(data), district=None)
        source_df = self._rows_to_write(store, sources)
        path = file_location(sources, self.source)
        if path is None:
            self.replace_units(store, sources, self.compare(store, sources)[1])
            return ()
        listing_df = list_files(store.spark, path)
        changes = self.changes(store, listing_df, self.adopt(store, sources))
        log.info(
            "%s: %d files came, %d went",
            self.name,
            len(changes.arrived),
            len(changes.gone),
        )
        sizes = self._tidy(store)
        first, *rest = list(batched(changes.arrived, FILES_PER_LOAD)) or [()]
        for batch in filter(
            any, [changes._replace(arrived=first), *map(MirrorChanges, rest)]
        ):
            self._load(
                store,
                source_df,
                listing_df,
                batch,
                _select_partitions_to_compact(sizes),
            )
            sizes = self._tidy(store)
        return changes.arrived

    def replace_units(
        self, store: Store, data: DataSource, units: Collection[Partition]
    ) -> None:
        """Fully reload units, regardless of their files. Invalidates the manifest until `adopt`."""
        for batch in map(set, batched(sorted(units), UNITS_PER_WRITE)):
            self._tidy(store)
            store.forget(self.name, store.finished(self.name))
            df = self._rows_to_write(store, data).withColumn(
                "load_no", F.lit(WHOLE_UNIT)
            )
            df = df.filter(self.in_months({month for month, *_ in batch}))
            df = df.filter(build_partition_predicate(self.unit, batch))
            if existing := {
                part for part in store.partitions(self.table) if part[:-1] in batch
            }:
                store.drop(self.table, existing - store.replace(self.table, df))
            else:
                store.write(self.table, df)

    def adopt(self, store: Store, data: DataSource) -> int | None:
        """Return the manifest version, first building one for units fully copied from files."""
        path = file_location(data, self.source)
        version = self.as_of(store)
        if (
            version is not None
            or path is None
            or Sources.of(data).districts is not None
        ):
            return version
        self._tidy(store)
        load_numbers = {
            int(partition[-1]) for partition in store.partitions(self.table)
        }
        if load_numbers:
            stored, days = self._contents(store.read(self.table))
            expected = self.source_rows(store.spark, data).groupBy("file_id").count()
            expected = list_files(store.spark, path).join(expected, "file_id", "left")
            files = expected.join(stored, "file_id", "full").selectExpr(
                "*", "count <=> rows AS whole"
            )
            self._write_manifest(store, max(load_numbers), files, days)
        store.finish(self.name, str(max(load_numbers, default=0)))
        return self.as_of(store)

    def _rows_to_write(self, store: Store, data: DataSource) -> DataFrame:
        """Read the source to write. Tasks get few units, so only clustered tables need a sort."""
        spark = (
            store.spark
            if self.table.cluster_by
            else unsorted_write_session(store.spark)
        )
        return self.source_rows(spark, data)

    def _load(
        self,
        store: Store,
        rows: DataFrame,
        listing_df: DataFrame,
        changes: MirrorChanges,
        to_compact: set[Partition],
    ) -> None:
        version = self.as_of(store)
        partition_cols = self.table.partition_by
        stored = store.read(self.table)
        is_stale = file_id_filter(changes.gone)
        load_no = str(version + 1)
        affected = (
            stored.filter(self.month.isin(*changes.months) & is_stale)
            .select(*partition_cols)
            .distinct()
        )
        superseded = build_partition_predicate(
            partition_cols, to_compact | set(map(tuple, affected.collect()))
        )
        rows = rows.filter(file_id_filter(changes.arrived)).union(
            stored.filter(superseded).filter(~is_stale)
        )
        store.write(self.table, rows.withColumn("load_no", F.lit(load_no)))

        files, days = self._contents(
            store.read(self.table).filter(F.col("load_no") == load_no)
        )
        files = listing_df.filter(file_id_filter(changes.arrived)).join(
            files, "file_id", "left"
        )
        old_files = self.manifest(store, self.files, version).filter(~is_stale)
        old_days = self.placed(self.manifest(store, self.days, version)).filter(
            f"NOT {superseded}"
        )
        files = old_files.unionByName(
            files.drop("rows").withColumn("whole", F.lit(True))
        )
        self._write_manifest(
            store, load_no, files, old_days.select(days.columns).union(days)
        )
        store.finish(self.name, load_no)

    def _contents(self, mirror_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-file statistics (`months` and `rows`) and daily row counts for mirror rows."""
        counts_df = stage(self.counted(mirror_df, "file_id"))
        aggs = F.collect_set(self.month).alias("months"), F.sum("row_cnt").alias("rows")
        return self.placed(counts_df).groupBy("file_id").agg(*aggs), self.counted(
            counts_df
        )

    def _write_manifest(
        self, store: Store, version: int | str, *manifest_dfs: DataFrame
    ) -> None:
        versioned = (df.withColumn("as_of", F.lit(version)) for df in manifest_dfs)
        writes = (
            partial(store.replace, *args)
            for args in zip((self.files, self.days), versioned)
        )
        run_concurrently(store.spark, *writes)

    def _tidy(self, store: Store) -> dict[Partition, int]:
        """Drop data not referenced by the committed manifest and return partition row counts."""
        version, sizes = self.as_of(store), {}
        if version is not None:
            days = self.placed(self.manifest(store, self.days, version))
            totals = days.groupBy(*self.table.partition_by).sum("row_cnt").collect()
            sizes = {row[:-1]: row[-1] for row in totals}
            store.forget(self.name, store.finished(self.name) - {str(version)})
            store.drop(self.table, store.partitions(self.table) - sizes.keys())
        for manifest_table in (self.files, self.days):
            store.drop(
                manifest_table, store.partitions(manifest_table) - {(str(version),)}
            )
        return sizes


def _select_partitions_to_compact(sizes: Mapping[Partition, int]) -> set[Partition]:
    """Select partitions to compact in units that have reached `LOADS_PER_UNIT` partitions.

    A unit's largest partitions are skipped while each has more rows than all smaller ones combined.
    """
    partitions_by_unit = defaultdict(list)
    to_compact = set()
    for partition in sorted(sizes, key=sizes.get):
        partitions_by_unit[partition[:-1]].append(partition)
    for candidates in partitions_by_unit.values():
        if len(candidates) >= LOADS_PER_UNIT:
            while candidates and sizes[candidates[-1]] > sum(
                map(sizes.get, candidates[:-1])
            ):
                candidates.pop()
            to_compact.update(candidates)
    return to_compact
