"""Streaming counts of emergency calls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.codes import is_urgent
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.reading import filter_valid_time_reports
from wardgrid.sources.store import Store
from wardgrid.streaming.running import Sink, period_partitioned_table


def _aggregate_call_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("stdr_de", "stdr_tm", "admd_cd", "incd_ass_nm", "period").agg(
        *(F.max(name).alias(name) for name in ("gu_cd", "ass_cl_nm")),
        *(F.sum(name).alias(name) for name in ("dcr_co", "urgent_cnt")),
    )


CALL_COUNTS = IncrementalTable(
    period_partitioned_table(
        "call_counts",
        "stdr_de string, stdr_tm int, admd_cd string, incd_ass_nm string, gu_cd string,"
        " ass_cl_nm string, dcr_co bigint, urgent_cnt bigint",
    ),
    _aggregate_call_counts,
)


def keep_call_counts(sink: Sink, reports: DataFrame) -> StreamingQuery:
    """Maintain hourly total and urgent call counts by neighbourhood and raw incident type."""
    calls_df = filter_valid_time_reports(reports).select(
        F.col("rcp_de").alias("stdr_de"),
        *("stdr_tm", "admd_cd", "incd_ass_nm", "gu_cd", "ass_cl_nm"),
        F.lit(1).alias("dcr_co"),
        F.when(is_urgent(), 1).otherwise(0).alias("urgent_cnt"),
        sink.period_of("rcp_de"),
    )
    return sink.keep(calls_df, CALL_COUNTS)


def call_counts(store: Store) -> DataFrame:
    """Read the current call counts."""
    return store.read(CALL_COUNTS.table).drop("period")
