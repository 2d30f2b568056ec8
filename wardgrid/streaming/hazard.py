"""Streaming hazard scores per cell and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.codes import district_code_of
from wardgrid.functions.times import (
    split_epoch_hour,
    epoch_hour_to_day,
    epoch_hour_to_hour,
)
from wardgrid.operators.spreading import spread_over_hours
from wardgrid.operators.staging import stage
from wardgrid.plans.safety.hazard import (
    HOUR_WEIGHTS,
    in_important_hours,
    urgency_factor,
    weighted_calls,
)
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.reading import filter_valid_time_reports
from wardgrid.sources.store import Store
from wardgrid.streaming.running import Sink, period_partitioned_table

# Column prefix of each hour that contributes to a score, keyed by target hour minus source hour.
SOURCE_HOUR_OFFSETS = {1: "earlier", 0: "own", -1: "later"}


def _aggregate_hazard(rows: DataFrame) -> DataFrame:
    def weighted_contribution(offset: int, prefix: str) -> Column:
        is_important = in_important_hours(epoch_hour_to_hour(F.col("hour_no") - offset))
        base_score = weighted_calls(
            f"{prefix}_calls", is_important, f"{prefix}_urgency"
        )
        return F.zeroifnull(base_score) * HOUR_WEIGHTS[offset]

    score = (
        sum(weighted_contribution(*source) for source in SOURCE_HOUR_OFFSETS.items())
        / HOUR_WEIGHTS[0]
    )
    return (
        rows.groupBy("hour_no", "grid_id", "period")
        .agg(
            *(
                F.sum(f"{prefix}_calls").alias(f"{prefix}_calls")
                for prefix in SOURCE_HOUR_OFFSETS.values()
            ),
            *(
                F.max(f"{prefix}_urgency").alias(f"{prefix}_urgency")
                for prefix in SOURCE_HOUR_OFFSETS.values()
            ),
        )
        .withColumn("hazard_score", score)
    )


# Each row also stores the calls of both adjacent hours, so its score never depends on another row.
LIVE_HAZARD = IncrementalTable(
    period_partitioned_table(
        "live_hazard",
        "hour_no int, grid_id string, hazard_score double, earlier_calls bigint, own_calls bigint,"
        " later_calls bigint, earlier_urgency int, own_urgency int, later_urgency int",
    ),
    _aggregate_hazard,
)


def keep_live_hazard(
    sink: Sink, reports: DataFrame, cells: DataFrame
) -> StreamingQuery:
    """Start a stream that maintains the hazard score per cell and hour.

    Each hour also contributes to both adjacent hours at half weight.
    """
    cell_lookup = cells.select("mtr_no", "grid_id", district_code_of().alias("gu_cd"))
    offset_columns = {
        f"{prefix}_{name}": F.when(F.col("hour_offset") == offset, F.col(name))
        for offset, prefix in SOURCE_HOUR_OFFSETS.items()
        for name in ("calls", "urgency")
    }

    def spread_to_adjacent_hours(batch: DataFrame) -> DataFrame:
        hourly_calls = (
            batch.groupBy("mtr_no", "gu_cd", "hour_no")
            .agg(F.count("*").alias("calls"), F.max(urgency_factor()).alias("urgency"))
            .join(cell_lookup, ["mtr_no", "gu_cd"])
        )
        rows = spread_over_hours(stage(hourly_calls), HOUR_WEIGHTS).withColumns(
            offset_columns
        )
        return rows.select(
            "hour_no",
            "grid_id",
            *offset_columns,
            sink.period_of(epoch_hour_to_day("hour_no")),
        )

    return sink.keep(
        filter_valid_time_reports(reports), LIVE_HAZARD, spread_to_adjacent_hours
    )


def live_hazard(store: Store) -> DataFrame:
    """Return the current score and call count for each cell-hour with any hazard.

    The call count excludes calls from adjacent hours.
    """
    return store.read(LIVE_HAZARD.table).select(
        *split_epoch_hour("hour_no"),
        "grid_id",
        F.zeroifnull("own_calls").alias("report_cnt"),
        "hazard_score",
    )
