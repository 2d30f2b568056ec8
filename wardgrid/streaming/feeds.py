"""Streaming tables built from the forecast and population feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.operators.joins import join_lookup, measure
from wardgrid.plans.safety.weather import issue
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.store import Store
from wardgrid.sources.tables import WEATHER_FORECASTS
from wardgrid.streaming.running import Sink, period_partitioned_table

FORECAST_KEYS = ("frcst_de", "frcst_time", "frcst_dta_ty", "admd_cd")
CELL_HOUR_KEYS = ("stdr_de", "stdr_tm", "grid_id")
AREA_HOUR_KEYS = ("stdr_de", "stdr_tm", "admd_cd")
FEED_COUNT_COLUMNS = {"people": "fpop_co", "women": "pcel_tmzn_fml_co"}


def _get_latest_forecasts(rows: DataFrame) -> DataFrame:
    # This is a sort-based aggregate. Grouping by period first avoids a second sort on write.
    latest = rows.groupBy("period", *FORECAST_KEYS).agg(F.max(issue()).alias("issue"))
    return latest.select("*", "issue.*")


def _aggregate_population(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*AREA_HOUR_KEYS, "period").agg(
        F.sum("row_cnt").alias("row_cnt"),
        F.sum("fpop_sum").alias("fpop_sum"),
        F.max("fpop_max").alias("fpop_max"),
    )


def _aggregate_women_share(rows: DataFrame) -> DataFrame:
    total_columns = [
        f"{feed}_{suffix}" for feed in FEED_COUNT_COLUMNS for suffix in ("sum", "cnt")
    ]
    return (
        rows.groupBy(*CELL_HOUR_KEYS, "period")
        .agg(*(F.sum(name).alias(name) for name in total_columns))
        .withColumns(
            {
                feed: F.col(f"{feed}_sum") / F.col(f"{feed}_cnt")
                for feed in FEED_COUNT_COLUMNS
            }
        )
        .withColumn("women_share", F.try_divide("women", "people"))
    )


LATEST_FORECAST = IncrementalTable(
    period_partitioned_table("latest_forecast", WEATHER_FORECASTS.ddl),
    _get_latest_forecasts,
    keys=FORECAST_KEYS,
)
NEIGHBOURHOOD_POPULATION = IncrementalTable(
    period_partitioned_table(
        "neighbourhood_population",
        "stdr_de string, stdr_tm string, admd_cd string, row_cnt bigint, fpop_sum double,"
        " fpop_max double",
    ),
    _aggregate_population,
    keys=AREA_HOUR_KEYS,
)
WOMEN_SHARE = IncrementalTable(
    period_partitioned_table(
        "women_share",
        "stdr_de string, stdr_tm string, grid_id string, people double, women double,"
        " women_share double, people_sum double, people_cnt bigint, women_sum double,"
        " women_cnt bigint",
    ),
    _aggregate_women_share,
    keys=CELL_HOUR_KEYS,
)


def keep_latest_forecast(sink: Sink, forecasts: DataFrame) -> StreamingQuery:
    """Start a stream that upserts the latest issue of each forecast.

    An older issue that arrives out of order has no effect.
    """
    rows = forecasts.filter("admd_cd IS NOT NULL").select(
        "*", sink.period_of("frcst_de")
    )
    return sink.keep(rows, LATEST_FORECAST)


def keep_neighbourhood_population(
    sink: Sink, counts: DataFrame, cells: DataFrame
) -> StreamingQuery:
    """Start a stream that maintains hourly population totals per neighbourhood.

    Unmatched cells are aggregated under a null neighbourhood.
    """
    neighbourhoods = measure(cells.select("grid_id", "admd_cd"))
    rows = counts.select(
        *CELL_HOUR_KEYS,
        sink.period_of("stdr_de"),
        F.lit(1).alias("row_cnt"),
        *(F.col("fpop_co").alias(name) for name in ("fpop_sum", "fpop_max")),
    )

    def add_neighbourhood(batch: DataFrame) -> DataFrame:
        return join_lookup(batch, neighbourhoods, ["grid_id"], "left")

    return sink.keep(rows, NEIGHBOURHOOD_POPULATION, complete=add_neighbourhood)


def keep_women_share(sink: Sink, people: DataFrame, women: DataFrame) -> StreamingQuery:
    """Start a stream that maintains the share of women per cell and hour.

    Either feed may lag behind the other.
    """
    people_rows, women_rows = (
        rows.dropna(subset=["grid_id", count_column]).select(
            *CELL_HOUR_KEYS,
            sink.period_of("stdr_de"),
            F.col(count_column).alias(f"{feed}_sum"),
            F.lit(1).alias(f"{feed}_cnt"),
        )
        for rows, (feed, count_column) in zip(
            (people, women), FEED_COUNT_COLUMNS.items()
        )
    )
    return sink.keep(
        people_rows.unionByName(women_rows, allowMissingColumns=True), WOMEN_SHARE
    )


def latest_forecast(store: Store) -> DataFrame:
    """Return the latest issue received for each forecast."""
    return store.read(LATEST_FORECAST.table).drop("period")


def neighbourhood_population(store: Store) -> DataFrame:
    """Return the current hourly population totals per neighbourhood."""
    return store.read(NEIGHBOURHOOD_POPULATION.table).drop("period")


def women_share(store: Store) -> DataFrame:
    """Return the share of women for the cell-hours present in both feeds."""
    matched = store.read(WOMEN_SHARE.table).dropna(subset=list(FEED_COUNT_COLUMNS))
    return matched.select(*CELL_HOUR_KEYS, *FEED_COUNT_COLUMNS, "women_share")
