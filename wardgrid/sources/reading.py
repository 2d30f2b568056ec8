"""Read the source tables with their declared schemas."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from os import PathLike
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.codes import check_district, district_code_of
from wardgrid.functions.columns import any_of
from wardgrid.functions.periods import Period
from wardgrid.functions.times import (
    to_epoch_hour,
    matches_months_or_dates,
    try_parse_date,
    try_parse_hour,
)
from wardgrid.session import run_concurrently
from wardgrid.sources.database import Database
from wardgrid.sources.tables import GRID_CELLS, SAFETY_MART, Table


class MissingInput(LookupError):
    """Raised when a table, day or model required by a job is missing."""


class UnknownDistrict(MissingInput, ValueError):
    """Raised when a requested district has no grid cells."""


# A few prefix filters can be pushed down to the scan. Many form a deep, slow per-row expression.
MAX_PREFIXES = 16
# A single district code, a tuple of codes, or None for all districts.
Districts = str | tuple[str, ...] | None
# Filters a DataFrame using only its day and district columns.
RowFilter = Callable[[DataFrame], DataFrame]


class SourceReplica(Protocol):
    """A replica of a source table, laid out so that reading selected months is cheaper."""

    def days(self, sources: "Sources", months: Collection[str]) -> DataFrame:
        """Return at least one row for each day and district with data in the given months."""

    def rows(
        self, sources: "Sources", months: Collection[str], row_filter: RowFilter
    ) -> DataFrame:
        """Return a superset of the rows in the given months that pass `row_filter`."""


@dataclass(frozen=True)
class Sources:
    """The source tables' location: a directory with one `<table>.parquet` each, or a database.

    `district` restricts every table to the given districts. `frames` overrides tables by name with
    DataFrames, and `copies` maps table names to replicas from which periods are cheaper to read.
    """

    location: str | PathLike | Database | None = None
    district: Districts = None
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    copies: Mapping[str, SourceReplica] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for district in self.districts or ():
            check_district(district)

    @property
    def districts(self) -> tuple[str, ...] | None:
        is_normalized = self.district is None or isinstance(self.district, tuple)
        return self.district if is_normalized else (self.district,)

    @classmethod
    def of(cls, data: "Data") -> "Sources":
        return data if isinstance(data, Sources) else cls(data)

    def with_frames(self, **frames: DataFrame) -> "Sources":
        return replace(self, frames={**self.frames, **frames})


# The type of the `data` argument of every query and job.
DataSource = str | PathLike | Database | Sources


def read(spark: SparkSession, data: DataSource, table: Table) -> DataFrame:
    """Read a source table. Filters and projections on the result are pushed down to the scan."""
    sources = Sources.of(data)
    if table.name in sources.frames:
        df = table.conform(sources.frames[table.name])
    elif isinstance(sources.location, Database):
        df = sources.location.read(spark, table, sources.districts)
    elif sources.location is None:
        raise MissingInput(f"No location or frame is given for {table.name}")
    else:
        df = load_path(
            spark.read.format("parquet").schema(table.ddl), file_location(data, table)
        )
    return filter_by_district(df, table, sources.districts)


def file_location(data: DataSource, table: Table) -> str | None:
    """Return the path of a source table, or None if it comes from a DataFrame or a database."""
    sources = Sources.of(data)
    is_file_based = table.name not in sources.frames and isinstance(
        sources.location, str | PathLike
    )
    return f"{sources.location}/{table.name}.parquet" if is_file_based else None


def load_path(reader: DataFrameReader, path: str | PathLike) -> DataFrame:
    """Load the files at `path`. Raises MissingInput if the path does not exist."""
    try:
        return reader.load(str(path))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            raise MissingInput(f"Nothing is at {path}") from exc
        raise


def read_periods(
    spark: SparkSession,
    data: DataSource,
    table: Table,
    periods: Sequence[Period],
    row_filter: RowFilter = lambda df: df,
) -> DataFrame:
    """Read the rows in `periods` that pass `row_filter`, pruning the scan if a replica is used."""

    def apply_filters(df: DataFrame) -> DataFrame:
        return row_filter(_filter_by_periods(df, table, periods))

    sources = Sources.of(data)
    if replica := sources.copies.get(table.name):
        return apply_filters(
            replica.rows(sources, _distinct_months(periods), apply_filters).select(
                table.columns
            )
        )
    return apply_filters(read(spark, sources, table))


def read_days(
    spark: SparkSession, data: DataSource, table: Table, periods: Sequence[Period]
) -> DataFrame:
    """Return the day and district pairs with data in `periods`, possibly with duplicates.

    Uses the replica's metadata if the table has a replica.
    """
    sources = Sources.of(data)
    replica = sources.copies.get(table.name)
    days_df = (
        replica.days(sources, _distinct_months(periods))
        if replica
        else read(spark, sources, table)
    )
    return _filter_by_periods(days_df, table, periods).select(table.day, table.area)


def read_calendar_dates(
    spark: SparkSession, data: DataSource, table: Table, dates: Collection[str]
) -> DataFrame:
    """Read the rows of any year whose month and day start with one of `dates` (MM or MMdd).

    The day is not otherwise validated. Replicas store these characters in the `month_day` column.
    """

    def filter_by_dates(df: DataFrame) -> DataFrame:
        return df.filter(any_of(map(F.col("month_day").startswith, dates)))

    sources = Sources.of(data)
    if replica := sources.copies.get(table.name):
        months = {date[:2] for date in dates}
        return filter_by_dates(replica.rows(sources, months, filter_by_dates)).select(
            table.columns
        )
    return read(spark, sources, table).filter(matches_months_or_dates(table.day, dates))


def _filter_by_periods(
    df: DataFrame, table: Table, periods: Sequence[Period]
) -> DataFrame:
    return df.filter(any_of(period.holds(table.day) for period in periods))


def _distinct_months(periods: Sequence[Period]) -> set[str]:
    return {day[:6] for period in periods for day in period.days()}


def filter_by_district(
    df: DataFrame, table: Table, districts: Sequence[str] | None
) -> DataFrame:
    """Filter the table's rows to the given districts. None keeps all rows."""
    if districts is None or table.area is None:
        return df
    area_col = F.col(table.area)
    if table.area == "admd_cd":
        if len(districts) <= MAX_PREFIXES:
            return df.filter(any_of(map(area_col.startswith, districts)))
        area_col = district_code_of()
    return df.filter(area_col.isin(list(districts)))


def find_empty_sources(
    spark: SparkSession, data: DataSource, *tables: Table
) -> list[str]:
    """Return the names of the tables that have no rows in the districts of `data`."""
    checks = (read(spark, data, table).isEmpty for table in tables)
    return [
        table.name
        for table, empty in zip(tables, run_concurrently(spark, *checks))
        if empty
    ]


def require_rows(spark: SparkSession, data: DataSource, *tables: Table) -> None:
    """Raise MissingInput listing any tables that are empty across all districts."""
    if empty_tables := find_empty_sources(
        spark, replace(Sources.of(data), district=None), *tables
    ):
        raise MissingInput(f"No rows in {', '.join(empty_tables)}")


def read_cells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Read the grid cells, adding the district code and casting positions to int for arithmetic."""
    positions = {name: F.col(name).cast("int") for name in ("row_no", "clm_no")}
    return read(spark, data, GRID_CELLS).withColumns(
        {"gu_cd": district_code_of(), **positions}
    )


def read_safety_day(spark: SparkSession, data: DataSource, day: str) -> DataFrame:
    """Read the published safety index for one day."""
    return read(spark, data, SAFETY_MART).filter(F.col("stdr_de") == day)


def filter_valid_time_reports(reports_df: DataFrame) -> DataFrame:
    """Keep reports with a valid date and hour, adding `stdr_tm` and the epoch hour `hour_no`."""
    return (
        reports_df.withColumn("stdr_tm", try_parse_hour("rcp_tm"))
        .withColumn("hour_no", to_epoch_hour(try_parse_date("rcp_de"), "stdr_tm"))
        .filter("hour_no IS NOT NULL")
    )
