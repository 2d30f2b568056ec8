"""Read a source table through its mirror, including source changes made since the last load.

For a file-based source, the file listing is compared with the manifest once per run. Unchanged
files are never opened; only new files are read from the source. For any other source, row counts
are compared with the mirror once per month and run, and mismatched units are read from the source.

Both approaches yield an index of each district's days and the partitions that contain them. A query
filters this index, and dynamic partition pruning restricts its scan to the matching partitions.
"""

import threading
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import any_of
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.staging import stage
from wardgrid.sources.files import file_id_filter, list_files
from wardgrid.sources.mirrors import WHOLE_UNIT, Mirror
from wardgrid.sources.reading import (
    RowFilter,
    DataSource,
    Sources,
    file_location,
    filter_by_district,
)
from wardgrid.sources.store import Store, build_partition_predicate


def with_mirrors(data: DataSource, store: Store, mirrors: Iterable[Mirror]) -> Sources:
    """Return sources that read through each of the given mirrors that exists in the store."""
    sources = Sources.of(data)
    readers = {
        mirror.source.name: MirrorReader(mirror, store)
        for mirror in mirrors
        if mirror.source.name not in sources.frames and store.has(mirror.table)
    }
    return replace(sources, copies={**sources.copies, **readers})


class MirrorScanResult(NamedTuple):
    """The result of comparing a mirror with its source.

    `days` lists the days with data by `load_no`. `late` is a predicate for rows that must be read
    from the source, and `void` is a predicate for stale rows in the mirror.
    """

    days: DataFrame
    late: Column
    void: Column


class MirrorReader:
    """Reads a mirror, caching its comparison with the source for the duration of one run."""

    def __init__(self, mirror: Mirror, store: Store) -> None:
        self.mirror, self.store = mirror, store
        self._lock = threading.Lock()
        self._by_path: dict[str, MirrorScanResult] = {}
        # Scan results keyed by district selection, then by the set of months counted together.
        self._by_months: dict[tuple | None, dict[frozenset, MirrorScanResult]] = (
            defaultdict(dict)
        )

    def days(self, sources: Sources, months: Collection[str]) -> DataFrame:
        """Return at least one row for each day and district with data in the given months."""
        days_df = self._findings(sources, months).days.filter(
            self.mirror.month.isin(*months)
        )
        return filter_by_district(days_df, self.mirror.source, sources.districts)

    def rows(
        self, sources: Sources, months: Collection[str], row_filter: RowFilter
    ) -> DataFrame:
        """Return a superset of the rows in `months` whose day and district pass `row_filter`."""
        mirror = self.mirror
        scan = self._findings(sources, months)
        partition_key = F.concat_ws("/", *mirror.table.partition_by).alias("partition")
        lookup = row_filter(self.days(sources, months)).select(
            mirror.month, "load_no", partition_key
        )
        lookup = measure(lookup.distinct(), months=F.collect_set(mirror.month))
        # Late-arriving days have a null `load_no`. Filter them out only here, because dynamic
        # partition pruning requires a comparison predicate on the filtering side of the join.
        lookup = replace(
            lookup, rows=lookup.rows.filter(F.col("load_no") >= WHOLE_UNIT)
        )
        in_months = mirror.month.isin(*lookup.measured["months"])
        mirror_df = filter_by_district(
            self.store.read(mirror.table), mirror.table, sources.districts
        )
        mirror_df = mirror_df.filter(in_months & ~scan.void).select("*", partition_key)
        source_df = mirror.source_rows(self.store.spark, sources).filter(
            mirror.in_months(months)
        )
        pruned_df = join_lookup(mirror_df, lookup, ["partition"], "left_semi").drop(
            "partition"
        )
        return pruned_df.unionByName(source_df.filter(scan.late))

    def _findings(self, sources: Sources, months: Collection[str]) -> MirrorScanResult:
        with self._lock:
            path = file_location(sources, self.mirror.source)
            if (
                path
                and path not in self._by_path
                and self.mirror.as_of(self.store) is not None
            ):
                self._by_path[path] = self._listed(
                    replace(sources, district=None), path
                )
            if path in self._by_path:
                return self._by_path[path]
            cache = self._by_months[sources.districts]
            if uncached_months := frozenset(months).difference(*cache):
                cache[uncached_months] = self._counted(sources, uncached_months)
            day_dfs, late_filters, stale_filters = zip(*cache.values())
            return MirrorScanResult(
                reduce(DataFrame.union, day_dfs),
                any_of(late_filters),
                any_of(stale_filters),
            )

    def _listed(self, sources: Sources, path: str) -> MirrorScanResult:
        mirror = self.mirror
        store = self.store
        version = self.mirror.as_of(self.store)
        source_df = mirror.source_rows(store.spark, sources)
        changes = mirror.changes(store, list_files(store.spark, path), version)
        is_late = file_id_filter(changes.arrived)
        is_stale = file_id_filter(changes.gone)
        days_df = mirror.manifest(store, mirror.days, version)
        if any(changes):
            stale_df = store.read(mirror.table).filter(
                mirror.month.isin(*changes.months) & is_stale
            )
            stale_df = mirror.counted(stale_df).withColumn("row_cnt", -F.col("row_cnt"))
            days_df = days_df.union(mirror.counted(source_df.filter(is_late))).union(
                stale_df
            )
            days_df = stage(mirror.counted(days_df).filter("row_cnt > 0"))
        return MirrorScanResult(mirror.placed(days_df), is_late, is_stale)

    def _counted(self, sources: Sources, months: Collection[str]) -> MirrorScanResult:
        counts_df, stale_units = self.mirror.compare(self.store, sources, months)
        is_stale = F.expr(build_partition_predicate(self.mirror.unit, stale_units))
        is_late = self.mirror.in_months({month for month, *_ in stale_units}) & is_stale
        return MirrorScanResult(
            counts_df.filter(is_stale == F.isnull("load_no")), is_late, F.lit(False)
        )
