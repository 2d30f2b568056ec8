"""Episodes: runs of consecutive hours in each of which a cell had a call."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.codes import is_urgent
from wardgrid.functions.times import split_epoch_hour, epoch_hour_to_day
from wardgrid.operators.staging import stage
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.reading import filter_valid_time_reports
from wardgrid.sources.store import Store
from wardgrid.streaming.running import Sink, period_partitioned_table

# Maximum duration of a short episode, and the partition value used for all longer episodes.
SHORT_EPISODE_HOURS = 24
LONG_EPISODE_PERIOD = "long"


def _merge_episodes(pieces: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent intervals into episodes.

    Each cell has at most two intervals per hour of the periods read, which bounds the window size.
    """
    cell_window = Window.partitionBy("grid_id").orderBy("first_hour")
    prev_max_hour = F.max("last_hour").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_long = F.col("last_hour") - F.col("first_hour") >= SHORT_EPISODE_HOURS
    return (
        pieces.withColumn("after_gap", F.col("first_hour") > prev_max_hour + 1)
        .withColumn("episode", F.count_if("after_gap").over(cell_window))
        .groupBy("grid_id", "episode")
        .agg(
            F.min("first_hour").alias("first_hour"),
            *(F.max(name).alias(name) for name in ("last_hour", "last_period")),
            *(F.sum(name).alias(name) for name in ("report_cnt", "urgent_cnt")),
        )
        .withColumn(
            "period",
            F.when(is_long, LONG_EPISODE_PERIOD).otherwise(F.col("last_period")),
        )
    )


def _find_affected_periods(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the periods of stored episodes that overlap or are adjacent to the new hours."""
    nearby_periods = hours.select(F.explode("nearby_periods")).distinct().collect()
    new_hours = hours.select(
        F.col("grid_id").alias("cell"), F.col("first_hour").alias("hour")
    )
    join_condition = F.expr(
        "grid_id = cell AND hour BETWEEN first_hour - 1 AND last_hour + 1"
    )
    short_episodes = stored.filter(
        F.col("period").isin([row[0] for row in nearby_periods])
    )
    # Any batch can make an episode long, so always include the long-episode partition.
    long_period = stored.sparkSession.range(1, numPartitions=1).select(
        F.lit(LONG_EPISODE_PERIOD)
    )
    return (
        short_episodes.join(new_hours, join_condition, "left_semi")
        .select("period")
        .union(long_period)
    )


# Short episodes are partitioned by the period of their last hour, so a call can affect at most
# three of those partitions, however late it arrives. Long episodes are rare and share a
# dedicated partition.
EPISODES = IncrementalTable(
    period_partitioned_table(
        "episodes",
        "last_hour int, grid_id string, first_hour int, report_cnt bigint, urgent_cnt bigint,"
        " last_period string",
    ),
    _merge_episodes,
    _find_affected_periods,
)


def keep_episodes(sink: Sink, reports: DataFrame, cells: DataFrame) -> StreamingQuery:
    """Start a stream that maintains each cell's episodes.

    A late-arriving call that fills the gap between two episodes merges them.
    """
    hour = F.col("hour_no")
    nearby_periods = [
        sink.period_of(epoch_hour_to_day(hour + offset))
        for offset in (-1, 0, SHORT_EPISODE_HOURS)
    ]

    def build_hourly_intervals(batch: DataFrame) -> DataFrame:
        return stage(
            batch.groupBy("mtr_no", "hour_no")
            .agg(
                F.count("*").alias("report_cnt"),
                F.count_if(is_urgent()).alias("urgent_cnt"),
            )
            .join(cells.select("mtr_no", "grid_id"), "mtr_no")
            .select(
                *("grid_id", "report_cnt", "urgent_cnt"),
                *(hour.alias(name) for name in ("first_hour", "last_hour")),
                sink.period_of(epoch_hour_to_day(hour)),
                sink.period_of(epoch_hour_to_day(hour)).alias("last_period"),
                F.array(*nearby_periods).alias("nearby_periods"),
            )
        )

    return sink.keep(
        filter_valid_time_reports(reports), EPISODES, build_hourly_intervals
    )


def episodes(store: Store) -> DataFrame:
    """Return the current episodes with their start time, duration and call counts."""
    return store.read(EPISODES.table).select(
        "grid_id",
        *split_epoch_hour("first_hour", "start"),
        (F.col("last_hour") - F.col("first_hour") + 1).alias("hour_cnt"),
        *("report_cnt", "urgent_cnt"),
    )
