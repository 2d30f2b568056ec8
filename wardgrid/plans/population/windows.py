"""Lookback windows over the population data used by the jobs.

District data can arrive late or not at all, so each window falls back, per district, to the same
date range in the latest year that has any rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns, explode_rows
from wardgrid.functions.periods import BASE_YEAR, RUN_DAY, training_window
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.lookback import (
    Lookback,
    build_latest_period_filter,
    year_offset,
)
from wardgrid.operators.staging import stage
from wardgrid.session import run_concurrently
from wardgrid.sources.reading import (
    DataSource,
    Sources,
    read_cells,
    read_days,
    read_periods,
)
from wardgrid.sources.tables import FLOATING_POP, WOMEN_POP, Table

WOMEN_LABELS = Lookback("women_labels", first=(1, 0))
WOMEN_HISTORY = Lookback("women_history", first=(2, 0), last=(1, 1))
WOMEN_SCORING = Lookback("women_scoring", first=(1, 13))
FLOW_CAMERA = Lookback("flow_camera", first=(3, 0))
FLOW_PATROL = Lookback("flow_patrol", first=(2, 0))
FEEDS = {
    WOMEN_LABELS: WOMEN_POP,
    WOMEN_HISTORY: WOMEN_POP,
    WOMEN_SCORING: WOMEN_POP,
    FLOW_CAMERA: FLOATING_POP,
    FLOW_PATROL: FLOATING_POP,
}


def window_rows(
    spark: SparkSession, data: DataSource, window: Lookback, run_day: str
) -> DataFrame:
    """Read the window's rows from each district's latest year with data, adding `year_offset`.

    For a stored feed, only the months of the selected year are read for each district.
    """
    feed = FEEDS[window]
    periods = window.periods(run_day)
    period_filter = build_latest_period_filter(
        read_days(spark, data, feed, periods), ["gu_cd"], periods
    )
    return read_periods(spark, data, feed, periods, period_filter)


def read_window_cells(
    spark: SparkSession, data: DataSource, window: Lookback, run_day: str
) -> DataFrame:
    """Return the distinct `grid_id` and `gu_cd` pairs in a window, scanning its feed only once."""
    if FEEDS[window].name in Sources.of(data).copies:
        return (
            window_rows(spark, data, window, run_day)
            .select("gu_cd", "grid_id")
            .distinct()
        )
    periods = window.periods(run_day)
    df = read_periods(spark, data, FEEDS[window], periods)
    cells = stage(
        df.groupBy("grid_id", "gu_cd").agg(F.min(year_offset(periods)).alias("year"))
    )
    latest_years = cells.groupBy("gu_cd").agg(F.min("year").alias("year"))
    return join_lookup(cells, latest_years, ["gu_cd", "year"], "left_semi").drop("year")


def base_rows(
    spark: SparkSession, data: DataSource, run_day: str, base_year: int
) -> DataFrame:
    """Read the floating population for the training window's months in the base year."""
    return read_periods(
        spark, data, FLOATING_POP, training_window(run_day).months_in(base_year)
    )


def population_window_days(
    spark: SparkSession,
    data: DataSource,
    run_day: str = RUN_DAY,
    base_year: int = BASE_YEAR,
) -> DataFrame:
    """Compute control totals per window, district and day, using the same readers as the jobs."""
    readers = {
        window.name: partial(window_rows, spark, data, window, run_day)
        for window in FEEDS
    }
    readers["flow_base"] = partial(base_rows, spark, data, run_day, base_year)
    agg_exprs = {
        "row_cnt": F.count("*"),
        "cell_cnt": F.count_distinct("grid_id"),
        "people_sum": F.sum("people"),
    }
    window_totals = (
        df.withColumnsRenamed({"fpop_co": "people", "pcel_tmzn_fml_co": "people"})
        .groupBy("gu_cd", "stdr_de")
        .agg(*alias_columns(agg_exprs))
        .select("gu_cd", F.lit(name).alias("window_name"), "stdr_de", *agg_exprs)
        for name, df in zip(readers, run_concurrently(spark, *readers.values()))
    )
    # Use an inner join: Spark would push a semi join below the aggregates and run it on every row.
    districts = read_cells(spark, data).select("gu_cd").distinct()
    return reduce(DataFrame.unionByName, window_totals).join(districts, "gu_cd")


def population_lookback_windows(
    spark: SparkSession, data: DataSource, run_day: str = RUN_DAY
) -> DataFrame:
    """Return the selected year offset, date range and row count for every district and window."""
    counts = (
        _count_rows_by_year(spark, data, feed, run_day)
        for feed in (WOMEN_POP, FLOATING_POP)
    )
    latest_years = (
        reduce(DataFrame.unionByName, counts)
        .groupBy("gu_cd", "window_name")
        .agg(
            F.min("year_offset").alias("year_offset"),
            F.min_by("row_cnt", "year_offset").alias("row_cnt"),
        )
    )
    windows = explode_rows(
        {
            "window_name": window.name,
            "starts": [period.first for period in window.periods(run_day)],
            "ends": [period.last for period in window.periods(run_day)],
        }
        for window in FEEDS
    )
    district_windows = (
        read_cells(spark, data).select("gu_cd").distinct().select("gu_cd", windows)
    )
    return district_windows.join(latest_years, ["gu_cd", "window_name"], "left").select(
        *("gu_cd", "window_name", "year_offset"),
        F.get("starts", "year_offset").alias("start_de"),
        F.get("ends", "year_offset").alias("end_de"),
        F.coalesce("row_cnt", F.lit(0)).alias("row_cnt"),
    )


def _count_rows_by_year(
    spark: SparkSession, data: DataSource, feed: Table, run_day: str
) -> DataFrame:
    """Count rows per district, window and year, sharing one daily aggregation across windows."""
    periods_by_window = {
        window.name: window.periods(run_day)
        for window in FEEDS
        if FEEDS[window] == feed
    }
    windows = explode_rows(
        {"window_name": name, "year_offset": year_offset(periods)}
        for name, periods in periods_by_window.items()
    )
    return (
        read_periods(
            spark,
            data,
            feed,
            [period for periods in periods_by_window.values() for period in periods],
        )
        .groupBy("gu_cd", "stdr_de")
        .count()
        .select("gu_cd", "count", windows)
        .filter("year_offset IS NOT NULL")
        .groupBy("gu_cd", "window_name", "year_offset")
        .agg(F.sum("count").alias("row_cnt"))
    )
