"""Shared job context: argument validation, input resolution, publishing and retention."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.periods import check_day, shift_day
from wardgrid.jobs.population import with_history_sources
from wardgrid.jobs.reports import with_calendar_source
from wardgrid.operators.rollup import DISTRICT, NEIGHBOURHOOD
from wardgrid.operators.staging import stage
from wardgrid.session import run_concurrently
from wardgrid.sources.marts import (
    CAMERA_COUNTS,
    CAMERA_NEIGHBOURHOOD_MART,
    TRAINING_SET,
)
from wardgrid.sources.reading import (
    DataSource,
    Districts,
    MissingInput,
    Sources,
    UnknownDistrict,
    find_empty_sources,
    read,
    read_cells,
    require_rows,
    filter_by_district,
)
from wardgrid.sources.store import Store, StoreLike
from wardgrid.sources.tables import GRID_CELLS, LABELLED_HOURS, SAFETY_MART, Table

log = logging.getLogger(__name__)

# Marts retain the run day and the previous day.
RETENTION_DAYS = 2
# Maps inputs of downstream jobs to the stored tables that override them once written.
SUPERSEDED_BY = {
    LABELLED_HOURS: TRAINING_SET,
    SAFETY_MART: SAFETY_MART,
    CAMERA_NEIGHBOURHOOD_MART: CAMERA_NEIGHBOURHOOD_MART,
}


def get_last_expired_day(run_day: str) -> str:
    """Return the most recent day outside the mart retention window."""
    return shift_day(run_day, days=-RETENTION_DAYS)


def publish_day(
    store: Store,
    mart: Table,
    df: DataFrame,
    run_day: str,
    whole_day: bool = False,
    scope: Collection[str] | None = None,
) -> None:
    """Overwrite the run day's partitions for the districts in `df`, then drop their expired partitions.

    If `whole_day` is set or the mart is not partitioned by district, the run day's other partitions
    are also dropped, except for districts outside `scope`. Nothing is dropped until the new rows
    have been written.
    """

    def in_scope(district: list[str]) -> bool:
        return scope is None or set(district) <= set(scope)

    written_partitions = store.replace(mart, df)
    is_partitioned_by_district = "gu_cd" in mart.partition_by
    districts = (
        {partition[1:] for partition in written_partitions}
        if is_partitioned_by_district
        else {()}
    )
    stale_partitions = {
        (day, *district)
        for day, *district in store.partitions(mart) - written_partitions
        if (day <= get_last_expired_day(run_day) and tuple(district) in districts)
        or (
            day == run_day
            and (whole_day or not is_partitioned_by_district)
            and in_scope(district)
        )
    }
    store.drop(mart, stale_partitions)


def delete_expired_days(store: Store, mart: Table, run_day: str) -> None:
    """Drop a mart's expired partitions in all districts, including those no longer published."""
    store.drop(
        mart,
        {
            partition
            for partition in store.partitions(mart)
            if partition[0] <= get_last_expired_day(run_day)
        },
    )


@dataclass(frozen=True)
class Run:
    """Execution context for a single job run."""

    spark: SparkSession
    sources: Sources
    day: str
    store: Store

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        data: DataSource,
        run_day: str,
        store: StoreLike,
        district: Districts = None,
    ) -> "Run":
        """Validate the arguments and resolve upstream job outputs. Raises ValueError for invalid arguments."""
        check_day(run_day)
        sources = Sources.of(data)
        if district is not None:
            sources = replace(sources, district=district)
        if sources.districts is not None:
            known_districts = (
                read_cells(spark, sources).select("gu_cd").distinct().collect()
            )
            if unknown_districts := set(sources.districts) - {
                row.gu_cd for row in known_districts
            }:
                raise UnknownDistrict(
                    f"No cells in district {', '.join(sorted(unknown_districts))}"
                )
        opened_store = Store.open(spark, store)
        overrides = {
            source.name: opened_store.read(table)
            for source, table in SUPERSEDED_BY.items()
            if source.name not in sources.frames and opened_store.has(table)
        }
        if opened_store.has(CAMERA_COUNTS):
            overrides[GRID_CELLS.name] = _with_camera_counts(
                read(spark, sources, GRID_CELLS), opened_store
            )
        sources = with_calendar_source(
            with_history_sources(sources, opened_store), opened_store
        )
        return cls(spark, sources.with_frames(**overrides), run_day, opened_store)

    def require(self, *tables: Table, own: bool = False) -> None:
        """Raise MissingInput if any of the source tables is empty.

        If a table is empty only for the selected districts, log a warning, or raise if `own` is set.
        """
        require_rows(self.spark, self.sources, *tables)
        if self.sources.districts and (
            empty_sources := find_empty_sources(self.spark, self.sources, *tables)
        ):
            message = f"No rows in {', '.join(empty_sources)} for {', '.join(self.sources.districts)}"
            if own:
                raise MissingInput(message)
            log.warning("%s", message)

    def require_day(self, mart: Table) -> DataFrame:
        """Return a mart's rows for the run day. Raises MissingInput if there are none."""
        df = read(self.spark, self.sources, mart).filter(F.col("stdr_de") == self.day)
        if df.isEmpty():
            raise MissingInput(f"No rows of {self.day} in {mart.name}")
        return df

    def saved(self, table: Table) -> DataFrame:
        """Read a stored table for this run's districts. Raises MissingInput if it was never written."""
        if not self.store.has(table):
            raise MissingInput(
                f"No job has written {table.name} to {self.store.database} yet"
            )
        return filter_by_district(self.store.read(table), table, self.sources.districts)

    def save(self, table: Table, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the table's data for this run's districts with `df`, and read it back."""
        if self.sources.districts is None:
            self.store.replace_all(table, df, arranged)
        else:
            written_partitions = self.store.replace(table, df, arranged)
            self.store.drop(
                table,
                {(district,) for district in self.sources.districts}
                - written_partitions,
            )
        return self.saved(table)

    def publish(self, mart: Table, df: DataFrame, whole_day: bool = False) -> DataFrame:
        """Publish the run day's rows, and read them back."""
        if self.sources.districts is not None and "gu_cd" not in mart.partition_by:
            raise ValueError(
                f"{mart.name} can only be published for all districts together"
            )
        publish_day(self.store, mart, df, self.day, whole_day, self.sources.districts)
        return self.saved(mart).filter(F.col("stdr_de") == self.day)

    def publish_areas(
        self, rollup_df: DataFrame, neighbourhood_mart: Table, district_mart: Table
    ) -> None:
        """Publish each level of a rollup to its mart."""
        staged_df = stage(rollup_df.withColumn("stdr_de", F.lit(self.day)), "areas")
        area_level = F.col("area_level")
        run_concurrently(
            self.spark,
            lambda: self.publish(
                neighbourhood_mart, staged_df.filter(area_level == NEIGHBOURHOOD)
            ),
            lambda: self.publish(
                district_mart, staged_df.filter(area_level == DISTRICT)
            ),
        )


def _with_camera_counts(cells_df: DataFrame, store: Store) -> DataFrame:
    counts_df = store.read(CAMERA_COUNTS).select(
        "grid_id", F.col("cctv_co").alias("refreshed")
    )
    joined_df = cells_df.join(counts_df, "grid_id", "left")
    return joined_df.withColumn("cctv_co", F.coalesce("refreshed", "cctv_co"))
