"""Run a named stream on a directory of incoming files."""

from pyspark.sql import SparkSession

from wardgrid.sources import tables
from wardgrid.sources.reading import DataSource, Sources, read
from wardgrid.sources.store import Store
from wardgrid.streaming import alerts, counts, episodes, feeds, hazard, ingest
from wardgrid.streaming.running import Sink, read_file_stream

# Stream name -> (start function, streaming source tables, static lookup tables).
STREAMS = {
    "report-log": (ingest.ingest_reports, [tables.POLICE_REPORTS], []),
    "call-counts": (counts.keep_call_counts, [tables.POLICE_REPORTS], []),
    "live-hazard": (
        hazard.keep_live_hazard,
        [tables.POLICE_REPORTS],
        [tables.GRID_CELLS],
    ),
    "episodes": (episodes.keep_episodes, [tables.POLICE_REPORTS], [tables.GRID_CELLS]),
    "station-alerts": (
        alerts.keep_station_alerts,
        [tables.POLICE_REPORTS],
        [tables.STATION_AREAS],
    ),
    "latest-forecast": (feeds.keep_latest_forecast, [tables.WEATHER_FORECASTS], []),
    "population": (
        feeds.keep_neighbourhood_population,
        [tables.FLOATING_POP],
        [tables.GRID_CELLS],
    ),
    "women-share": (
        feeds.keep_women_share,
        [tables.FLOATING_POP, tables.WOMEN_POP],
        [],
    ),
}


def run_stream(
    spark: SparkSession,
    store: Store,
    stream: str,
    arrivals: str,
    data: DataSource | None = None,
    every: str | None = None,
    period: str = "day",
) -> None:
    """Run a stream that incrementally updates a table from incoming files.

    Files are read from `<arrivals>/<table>`. `data` provides the cell or station lookup tables,
    if the stream needs them.
    """
    start_query, source_tables, lookup_tables = STREAMS[stream]
    streams = [
        read_file_stream(spark, f"{arrivals}/{table.name}", table)
        for table in source_tables
    ]
    lookups = [read(spark, Sources.of(data), table) for table in lookup_tables]
    start_query(Sink(store, every, period), *streams, *lookups).awaitTermination()
