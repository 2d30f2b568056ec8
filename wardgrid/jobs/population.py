"""Load the population history tables and incrementally maintain the flow profile."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns
from wardgrid.functions.periods import Period, check_month
from wardgrid.functions.times import month_of, weekday
from wardgrid.operators.lookback import in_any_period
from wardgrid.session import run_concurrently
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.files import file_id_filter
from wardgrid.sources.mirrors import Mirror
from wardgrid.sources.reading import DataSource, Sources, read
from wardgrid.sources.serving import with_mirrors
from wardgrid.sources.store import Store, StoreLike
from wardgrid.sources.tables import FLOATING_POP, WOMEN_POP, Table

log = logging.getLogger(__name__)

# A load unit is one (month, district) partition. Rows with a null code get the district 'none'.
LOAD_UNIT_COLUMNS = {
    "stdr_ym": "left(stdr_de, 6)",
    "district": "coalesce('gu' || gu_cd, 'none')",
}
# A batch ID concatenates the batch's months and must fit the directory name length limit.
MONTHS_PER_DELIVERY = 24


def _month_filter(months: Collection[str]) -> Column:
    return in_any_period([_months_to_period(month, month) for month in sorted(months)])


HISTORY_BY_FEED = {
    feed: Mirror(
        f"{feed.name}_history",
        feed,
        LOAD_UNIT_COLUMNS,
        tuple(LOAD_UNIT_COLUMNS),
        _month_filter,
    )
    for feed in (FLOATING_POP, WOMEN_POP)
}


def backfill_population(
    spark: SparkSession,
    data: DataSource,
    store: StoreLike = None,
    most_units: int | None = None,
) -> Store:
    """Backfill both population feeds into tables partitioned by month and district.

    A load unit appears in the catalog only once it is fully written, and later runs skip it.
    `most_units` limits the units loaded per call, to spread a long backfill over several nights.
    Once a feed is complete, its source files are recorded as loaded.
    """
    store = Store.open(spark, store)

    def load_missing_units(history: Mirror, limit: int | None = None) -> int:
        units = (
            history.source_rows(spark, data)
            .select(*LOAD_UNIT_COLUMNS)
            .distinct()
            .collect()
        )
        missing = sorted(set(map(tuple, units)) - history.units(store))
        to_load = missing[:limit]
        history.replace_units(store, data, to_load)
        if to_load == missing:
            history.adopt(store, data)
        log.info(
            "%s: loaded %d of %d units", history.source.name, len(to_load), len(units)
        )
        return len(to_load)

    if most_units is None:
        run_concurrently(
            spark,
            *(
                partial(load_missing_units, history)
                for history in HISTORY_BY_FEED.values()
            ),
        )
        return store
    for history in HISTORY_BY_FEED.values():
        if most_units != 0:
            most_units -= load_missing_units(history, most_units)
    return store


def load_population(
    spark: SparkSession, data: DataSource, store: Store
) -> dict[Table, Sequence[int]]:
    """Incrementally update both population history tables, reading only new and replaced files.

    Rows from replaced or removed files are deleted from the store. If a feed is not file-based,
    the units whose row counts differ are reloaded. Returns the IDs of the files read per feed.
    """
    load_tasks = (
        partial(history.update, store, data) for history in HISTORY_BY_FEED.values()
    )
    return dict(zip(HISTORY_BY_FEED, run_concurrently(spark, *load_tasks)))


def read_population_history(store: Store) -> DataFrame:
    """Union both history tables, adding `source_table` and renaming each count to `people`."""
    return _union_feed_results(store, lambda rows: rows)


def _union_feed_results(
    store: Store, query: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `query` to each history table before the union, so aggregates run in the scan stage."""
    feed_dfs = (
        query(
            store.read(history.table).withColumnRenamed(feed.columns[-1], "people")
        ).withColumn("source_table", F.lit(feed.name))
        for feed, history in HISTORY_BY_FEED.items()
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def compute_load_totals(
    store: Store, files_read: Mapping[Table, Sequence[int]]
) -> DataFrame:
    """Compute control totals per unit after a load, including the rows that the load read."""
    is_loaded = file_id_filter(
        [file_id for file_ids in files_read.values() for file_id in file_ids]
    )
    metrics = {
        "row_cnt": F.count("*"),
        "loaded_rows": F.count_if(is_loaded),
        "people_sum": F.sum("people"),
    }
    group_cols = "gu_cd", "stdr_ym"
    totals = _union_feed_results(
        store, lambda rows: rows.groupBy(*group_cols).agg(*alias_columns(metrics))
    )
    return totals.select("source_table", *group_cols, *metrics)


def with_history_sources(data: DataSource, store: Store) -> Sources:
    """Return sources that serve date-range reads of each loaded feed from its history table."""
    return with_mirrors(data, store, HISTORY_BY_FEED.values())


def _months_to_period(first_month: str, last_month: str) -> Period:
    return Period(f"{first_month}01", f"{last_month}31")


def _aggregate_flow_profile(rows: DataFrame) -> DataFrame:
    """Sum new rows (non-null `stdr_de`) first, so a stored sum is rounded only once per merge."""
    stored_sum, new_sum = (
        F.zeroifnull(F.sum(F.when(null_check("stdr_de"), F.col("fpop_sum"))))
        for null_check in (F.isnull, F.isnotnull)
    )
    return rows.groupBy("grid_id", "stdr_tm", "day_nm").agg(
        F.sum("row_cnt").alias("row_cnt"),
        (stored_sum + new_sum).alias("fpop_sum"),
        F.max("fpop_max").alias("fpop_max"),
    )


FLOW_PROFILE = IncrementalTable(
    Table(
        "flow_profile",
        "grid_id string, stdr_tm string, day_nm string, row_cnt bigint, fpop_sum double,"
        " fpop_max double",
        partition_by=("day_nm",),
    ),
    _aggregate_flow_profile,
    keys=("grid_id", "stdr_tm"),
)


def merge_flow_months(
    spark: SparkSession,
    data: DataSource,
    store: Store,
    first: str,
    last: str | None = None,
) -> None:
    """Merge complete yyyyMM months into the stored profile, reading only those months' rows.

    Months that are already merged are skipped, so the call is idempotent.
    A month with no rows yet is not recorded, and can be retried once its data arrives.
    """
    first, last = check_month(first), check_month(last or first)
    merged_months = {
        month
        for batch_id in FLOW_PROFILE.merged(store)
        for month in batch_id.split("_")
    }
    rows = read(spark, data, FLOATING_POP).dropna(subset=["grid_id", "fpop_co"])
    rows = rows.filter(
        _months_to_period(first, last).holds() & ~_month_filter(merged_months)
    )
    months = sorted(
        row[0] for row in rows.select(month_of("stdr_de")).distinct().collect()
    )
    counts = rows.select(
        *("stdr_de", "grid_id", "stdr_tm"),
        weekday("stdr_de").cast("string").alias("day_nm"),
        F.lit(1).alias("row_cnt"),
        *(F.col("fpop_co").alias(name) for name in ("fpop_sum", "fpop_max")),
    )
    for month_batch in batched(months, MONTHS_PER_DELIVERY):
        FLOW_PROFILE.merge(
            store, counts.filter(_month_filter(month_batch)), "_".join(month_batch)
        )


def stored_flow_profile(store: Store) -> DataFrame:
    """Return the mean and maximum population per cell, hour and weekday over all merged months."""
    return store.read(FLOW_PROFILE.table).select(
        *("grid_id", "stdr_tm"),
        F.col("day_nm").cast("int"),
        "row_cnt",
        (F.col("fpop_sum") / F.col("row_cnt")).alias("fpop_mean"),
        "fpop_max",
    )
