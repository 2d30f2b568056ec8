"""Streaming ingestion of emergency reports."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardgrid.functions.columns import all_of
from wardgrid.functions.times import format_day, try_parse_date
from wardgrid.operators.staging import stage_with_metrics
from wardgrid.plans.quality.reports import time_rejection_reason
from wardgrid.session import run_concurrently
from wardgrid.sources.logs import Log
from wardgrid.sources.store import Store
from wardgrid.sources.tables import POLICE_REPORTS
from wardgrid.streaming.running import Sink

# Accepted reports are partitioned by the period of the call, rejected ones by that of the load.
REPORT_LOG = Log.of("report_log", POLICE_REPORTS.ddl)
REPORT_QUARANTINE = Log.of("report_quarantine", f"{POLICE_REPORTS.ddl}, reason string")
# A report counts as late if it is loaded at least this many days after the call.
MAX_LATENESS_DAYS = 2


def ingest_reports(sink: Sink, reports: DataFrame) -> StreamingQuery:
    """Append reports with a valid date and hour to the log, and quarantine the rest.

    Exact duplicates are stored once, however far apart they arrive. Corrections are not exact
    duplicates, so they are retained.
    """
    day = F.when(F.isnull("reason"), F.col("rcp_de")).otherwise(format_day("load_ts"))
    validated = reports.withColumn("reason", time_rejection_reason()).select(
        "*", sink.period_of(day)
    )

    def append_batch(batch: DataFrame, number: int) -> None:
        rows, metrics = stage_with_metrics(
            batch.distinct(), periods=F.collect_set("period")
        )
        append_to_log = partial(
            _append_deduplicated, sink.store, metrics["periods"], number
        )
        run_concurrently(
            sink.store.spark,
            lambda: append_to_log(REPORT_LOG, rows.filter("reason IS NULL")),
            lambda: append_to_log(REPORT_QUARANTINE, rows.filter("reason IS NOT NULL")),
        )

    return sink.follow(validated, REPORT_LOG.table, append_batch)


def _append_deduplicated(
    store: Store, periods: list[str], number: int, log: Log, rows: DataFrame
) -> None:
    """Append the rows that no other batch has already written to the log.

    Each batch writes its own segments, so replaying it is idempotent. Duplicates share the same
    `load_ts`, so only stored rows within the batch's `load_ts` range, or with a null one, are read.
    """
    min_ts, max_ts = rows.agg(
        *(agg_fn("load_ts").cast("string") for agg_fn in (F.min, F.max))
    ).first()
    in_range = F.col("load_ts").between(
        *(F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
    )
    existing = log.read(store, periods, without=number).filter(
        in_range | F.isnull("load_ts")
    )
    is_duplicate = all_of(
        rows[name].eqNullSafe(existing[name]) for name in POLICE_REPORTS.columns
    )
    log.append(store, rows.join(existing, is_duplicate, "left_anti"), number)


def read_daily_reports(sink: Sink, day: str) -> DataFrame:
    """Return the accepted reports for one day, reading only the partition for its period."""
    in_period = F.col("period") == sink.period_of(F.lit(day))
    daily_reports = REPORT_LOG.read(sink.store).filter(
        in_period & (F.col("rcp_de") == day)
    )
    return daily_reports.select(POLICE_REPORTS.columns)


def ingest_summary(store: Store) -> DataFrame:
    """Count stored rows, distinct reports and late rows by status, raw district and load date."""
    accepted, rejected = (
        log.read(store).select(F.lit(status).alias("status"), *POLICE_REPORTS.columns)
        for status, log in (("accepted", REPORT_LOG), ("rejected", REPORT_QUARANTINE))
    )
    delay_days = F.datediff(F.to_date("load_ts"), try_parse_date("rcp_de"))
    return (
        accepted.unionByName(rejected)
        .groupBy("status", "gu_cd", format_day("load_ts").alias("load_de"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("rcp_no").alias("report_cnt"),
            F.count_if(
                (F.col("status") == "accepted") & (delay_days >= MAX_LATENESS_DAYS)
            ).alias("late_cnt"),
        )
    )
