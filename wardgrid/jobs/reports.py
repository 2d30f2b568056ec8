"""Load emergency reports: validate them, upsert the latest versions, and partition them by date."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.functions.codes import is_urgent
from wardgrid.functions.periods import RUN_DAY, training_window
from wardgrid.functions.times import matches_months_or_dates
from wardgrid.plans.cameras.factors import report_months
from wardgrid.plans.quality.reports import validate_reports
from wardgrid.session import run_concurrently
from wardgrid.sources.logs import Log
from wardgrid.sources.mirrors import Mirror
from wardgrid.sources.reading import DataSource, Sources, read, read_calendar_dates
from wardgrid.sources.serving import with_mirrors
from wardgrid.sources.store import Store, StoreLike
from wardgrid.sources.tables import POLICE_REPORTS, Table

VALID_REPORTS = Table("valid_reports", POLICE_REPORTS.ddl, partition_by=("gu_cd",))
INVALID_REPORTS = Table(
    "invalid_reports", f"{POLICE_REPORTS.ddl}, reason string", partition_by=("reason",)
)
# Columns that break ties, in priority order, between report versions with the same `load_ts`.
TIE_BREAKERS = (
    "incd_emr_cd",
    "rcp_de",
    "rcp_tm",
    "mtr_no",
    "admd_cd",
    "gu_cd",
    "incd_ass_nm",
    "ass_cl_nm",
)


def report_validation(
    spark: SparkSession, data: DataSource, store: StoreLike = None
) -> DataFrame:
    """Store the valid reports, and quarantine the invalid ones with their rejection reason.

    Returns the quarantined reports with the columns that were validated.
    """
    store = Store.open(spark, store)
    validated_df = validate_reports(spark, data)
    run_concurrently(
        spark,
        lambda: store.replace_all(VALID_REPORTS, validated_df.filter("reason IS NULL")),
        lambda: store.replace_all(
            INVALID_REPORTS, validated_df.filter("reason IS NOT NULL")
        ),
    )
    return store.read(INVALID_REPORTS).drop("incd_ass_nm", "ass_cl_nm", "load_ts")


def _get_latest_versions(reports: DataFrame) -> DataFrame:
    """Return the latest version of each report.

    Spark keeps only each task's top-ranked version before the shuffle, so duplicates cause no skew.
    """
    sort_cols = F.desc("load_ts"), *map(F.asc_nulls_last, TIE_BREAKERS)
    row_num = F.row_number().over(Window.partitionBy("rcp_no").orderBy(*sort_cols))
    return reports.withColumn("place", row_num).filter("place = 1").drop("place")


# A correction can change any column, including the date, so all versions share one period.
REPORT_VERSIONS = Log.of("report_versions", POLICE_REPORTS.ddl, _get_latest_versions)


def upsert_reports(store: Store, reports: DataFrame, batch_id: str) -> None:
    """Upsert one batch of reports. Batches are idempotent and can be applied in any order.

    The write is append-only. Superseded versions are dropped on read and during compaction.
    """
    task_name = REPORT_VERSIONS.table.name
    if batch_id not in store.finished(task_name):
        REPORT_VERSIONS.append(
            store, _get_latest_versions(reports).withColumn("period", F.lit("all"))
        )
        store.finish(task_name, batch_id)


def current_reports(store: Store) -> DataFrame:
    """Read the latest version of each report."""
    return REPORT_VERSIONS.read(store).drop("period")


def report_upsert(
    spark: SparkSession, data: DataSource, store: StoreLike = None
) -> DataFrame:
    """Update the current reports table, upserting one batch per year of `load_ts`.

    A year that is unchanged since it was last merged is skipped. Returns the updated table.
    """
    store = Store.open(spark, store)
    reports = read(spark, data, POLICE_REPORTS)
    yearly_stats = (
        reports.groupBy(F.year("load_ts")).agg(F.count("*"), F.max("load_ts")).collect()
    )
    for year, row_cnt, max_load_ts in sorted(yearly_stats):
        start, end = (
            F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
        )
        batch_df = reports.filter(
            (F.col("load_ts") >= start) & (F.col("load_ts") < end)
        )
        upsert_reports(store, batch_df, f"{max_load_ts:%Y%m%d%H%M%S}-{row_cnt}")
    return current_reports(store)


# The partition value for reports whose date has no valid month.
UNKNOWN_MONTH = "none"


def _month_filter(months: Collection[str]) -> Column:
    return (
        F.lit(True)
        if UNKNOWN_MONTH in months
        else matches_months_or_dates("rcp_de", months)
    )


# Partitioned by month of year, and sorted within each file by day of year.
REPORT_CALENDAR = Mirror(
    "report_calendar",
    POLICE_REPORTS,
    derived={
        "month": f"nvl(regexp_substr(substr(rcp_de, 5, 2), '0[1-9]|1[0-2]'), '{UNKNOWN_MONTH}')",
        "month_day": "substr(rcp_de, 5, 4)",
    },
    unit=("month",),
    in_months=_month_filter,
)


def load_report_calendar(
    spark: SparkSession, data: DataSource, store: StoreLike = None
) -> Store:
    """Incrementally load all reports into the calendar table, which is organized by month and day.

    Rows are stored unchanged, including duplicates and malformed dates. Files that are already
    loaded are skipped. Jobs on the same store then scan only the months or day they need per year.
    """
    store = Store.open(spark, store)
    REPORT_CALENDAR.update(store, data)
    return store


def with_calendar_source(data: DataSource, store: Store) -> Sources:
    """Return sources that serve report reads by month or date from the calendar table."""
    return with_mirrors(data, store, [REPORT_CALENDAR])


def compute_calendar_totals(
    spark: SparkSession, data: DataSource, store: Store, run_day: str = RUN_DAY
) -> DataFrame:
    """Compute control totals per district and day, for each job's input and the full calendar."""
    sources = with_calendar_source(data, store)

    def read_dates(*dates: str) -> DataFrame:
        return read_calendar_dates(spark, sources, POLICE_REPORTS, dates)

    dfs_by_name = {
        "hazard": read_dates(*training_window(run_day).months()).filter(
            "length(rcp_de) = 8"
        ),
        "camera": read_dates(*report_months(run_day)).filter("length(rcp_de) = 8"),
        "statistics": read_dates(run_day[4:]),
        "all": store.read(REPORT_CALENDAR.table).select(POLICE_REPORTS.columns),
    }
    labeled_dfs = (
        df.withColumn("read_name", F.lit(name)) for name, df in dfs_by_name.items()
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .groupBy("read_name", "gu_cd", "rcp_de")
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("rcp_no").alias("report_cnt"),
            F.count_if(is_urgent()).alias("urgent_cnt"),
        )
    )
