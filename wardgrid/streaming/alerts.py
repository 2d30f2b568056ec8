"""Streaming alerts for stations whose urgent calls reach or exceed their number of patrol cars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.codes import is_urgent
from wardgrid.functions.times import split_epoch_hour, epoch_hour_to_day
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.staging import stage_with_metrics
from wardgrid.plans.patrol.stations import served_neighbourhoods
from wardgrid.sources.logs import Log
from wardgrid.sources.reading import Sources, filter_valid_time_reports
from wardgrid.sources.store import Store
from wardgrid.streaming.running import Sink

ALERT_HOURS = 4
WINDOW_KEYS = ("plbx_nm", "first_hour", "period")


def _get_latest_counts(alerts: DataFrame) -> DataFrame:
    """Return the latest count per window, which is the maximum because counts never decrease."""
    return alerts.groupBy(*WINDOW_KEYS).agg(
        F.max("urgent_cnt").alias("urgent_cnt"),
        F.min("ptr_vhcl_co").alias("ptr_vhcl_co"),
    )


STATION_CALLS = Log.of(
    "station_calls", "plbx_nm string, ptr_vhcl_co int, first_hour int, rcp_no bigint"
)
STATION_ALERTS = Log.of(
    "station_alerts",
    "plbx_nm string, first_hour int, urgent_cnt bigint, ptr_vhcl_co int",
    _get_latest_counts,
)


def keep_station_alerts(
    sink: Sink, reports: DataFrame, areas: DataFrame
) -> StreamingQuery:
    """Maintain the four-hour sliding windows in which a station's urgent calls reach its car count.

    Distinct counts are not additive, so each window's calls are appended to a log, and only the
    windows affected by a micro-batch are recomputed from that log.
    """
    store = sink.store
    coverage_df = served_neighbourhoods(
        store.spark, Sources(frames={"station_areas": areas})
    )
    stations = measure(coverage_df.filter("ptr_vhcl_co IS NOT NULL"))
    window_starts = F.explode(
        F.sequence(F.col("hour_no") - (ALERT_HOURS - 1), "hour_no")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_df = join_lookup(batch_df, stations, ["admd_cd"]).withColumn(
            "first_hour", window_starts
        )
        staged_df, hour_range = stage_with_metrics(
            calls_df.select(
                *STATION_CALLS.table.columns[:-2],
                sink.period_of(epoch_hour_to_day("first_hour"))
            ),
            first=F.min("first_hour"),
            last=F.max("first_hour"),
        )
        periods = STATION_CALLS.append(store, staged_df, batch_id)
        alerts_df = (
            STATION_CALLS.read(store, periods)
            .filter(
                F.col("first_hour").between(hour_range["first"], hour_range["last"])
            )
            .join(
                staged_df.select(*WINDOW_KEYS).distinct(),
                list(WINDOW_KEYS),
                "left_semi",
            )
            .groupBy(*WINDOW_KEYS)
            .agg(
                F.count_distinct("rcp_no").alias("urgent_cnt"),
                F.min("ptr_vhcl_co").alias("ptr_vhcl_co"),
            )
            .filter("urgent_cnt >= ptr_vhcl_co")
        )
        STATION_ALERTS.append(store, alerts_df, batch_id)

    return sink.follow(
        filter_valid_time_reports(reports.filter(is_urgent())),
        STATION_ALERTS.table,
        process_batch,
    )


def station_alerts(store: Store) -> DataFrame:
    """Read the current alerts, with one row per station and window."""
    start_cols = split_epoch_hour("first_hour", "start")
    return STATION_ALERTS.read(store).select(
        "plbx_nm", *start_cols, "urgent_cnt", "ptr_vhcl_co"
    )
