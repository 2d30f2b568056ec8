"""Tests that each stream matches its SQL definition regardless of arrival order and restarts."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_same_rows, make_df, collect_sorted, run_sql
from wardgrid.definitions import load_sql_definition
from wardgrid.sources.tables import GRID_CELLS, POLICE_REPORTS
from wardgrid.streaming import alerts, counts, episodes, feeds, hazard, ingest
from wardgrid.streaming.running import Sink, read_file_stream
from wardgrid.streaming.service import STREAMS, run_stream

QUERIES_BY_STREAM = {
    "report-log": (ingest.ingest_summary, "ingest_summary"),
    "call-counts": (counts.call_counts, "call_counts"),
    "live-hazard": (hazard.live_hazard, "live_hazard"),
    "episodes": (episodes.episodes, "episodes"),
    "station-alerts": (alerts.station_alerts, "station_alerts"),
    "latest-forecast": (feeds.latest_forecast, "newest_forecasts"),
    "population": (feeds.neighbourhood_population, "neighbourhood_population"),
    "women-share": (feeds.women_share, "women_share"),
}


def fail_before_commit(monkeypatch) -> None:
    """Fail a micro-batch after it is processed but before it commits, so a restart replays it."""
    original_follow = Sink.follow

    def patched_follow(sink, stream, table, apply):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise InterruptedError

        return original_follow(sink, stream, table, apply_then_fail)

    monkeypatch.setattr(Sink, "follow", patched_follow)


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_sql_with_out_of_order_and_replayed_batches(
    spark, town, store, tmp_path, monkeypatch, stream
):
    def write_batch(batch_index: int) -> None:
        for table in STREAMS[stream][1]:
            arrow_table = pq.read_table(town / f"{table.name}.parquet")
            shuffled_indices = np.random.default_rng(1).permutation(len(arrow_table))
            (tmp_path / table.name).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::2]),
                tmp_path / table.name / f"{batch_index}.parquet",
            )

    def run() -> None:
        run_stream(spark, store, stream, tmp_path, town, period="month")

    write_batch(0)
    run()
    write_batch(1)
    expect_failure = pytest.raises(StreamingQueryException, match="Interrupted")
    with monkeypatch.context() as patch, expect_failure:
        fail_before_commit(patch)
        run()
    run()
    read_result, definition_name = QUERIES_BY_STREAM[stream]
    assert_same_rows(
        read_result(store), run_sql(town, load_sql_definition(definition_name))
    )


def deliver_calls(spark, input_dir, *timestamps: str):
    """Append one call per 'day hour' string, all in one cell, and return a stream over the directory."""
    rows = (
        dict(
            zip(("rcp_de", "rcp_tm"), timestamp.split()),
            mtr_no="1,1",
            load_ts=datetime(2023, 8, 1),
        )
        for timestamp in timestamps
    )
    make_df(spark, POLICE_REPORTS, *rows).write.parquet(str(input_dir), mode="append")
    return read_file_stream(spark, input_dir, POLICE_REPORTS)


def test_late_call_merges_episodes_across_days(spark, store, tmp_path):
    cells_df = make_df(spark, GRID_CELLS, {"grid_id": "G", "mtr_no": "1,1"})
    consecutive_hours = [f"20230701 {hour}" for hour in range(1, 24)] + ["20230702 0"]
    stream = deliver_calls(spark, tmp_path, "20230630 23", *consecutive_hours)
    episodes.keep_episodes(Sink(store), stream, cells_df).awaitTermination()
    assert collect_sorted(episodes.episodes(store), "start_de", "hour_cnt") == [
        ("20230630", 1),
        ("20230701", 24),
    ]
    for late_timestamp in ("20230701 00", "20230631 00"):
        stream = deliver_calls(spark, tmp_path, late_timestamp)
        episodes.keep_episodes(Sink(store), stream, cells_df).awaitTermination()
        assert collect_sorted(episodes.episodes(store)) == [
            ("G", "20230630", 23, 26, 26, 0)
        ]


def test_late_call_does_not_scan_later_episode_partitions(spark, store, tmp_path):
    cells_df = make_df(spark, GRID_CELLS, {"grid_id": "G", "mtr_no": "1,1"})
    stream = deliver_calls(spark, tmp_path, "20230602 0", "20230620 5")
    episodes.keep_episodes(Sink(store), stream, cells_df).awaitTermination()
    # Corrupt the later day's file so that any attempt to read it fails.
    (later_file,) = Path(urlparse(store.location).path).glob(
        "episodes/period=20230620/part-*"
    )
    original_bytes = later_file.read_bytes()
    later_file.write_bytes(bytes(len(original_bytes)))
    stream = deliver_calls(spark, tmp_path, "20230601 23")
    episodes.keep_episodes(Sink(store), stream, cells_df).awaitTermination()
    later_file.write_bytes(original_bytes)
    actual = collect_sorted(episodes.episodes(store), "start_de", "hour_cnt")
    assert actual == [("20230601", 2), ("20230620", 1)]


def test_reports_are_deduplicated_and_partitioned_by_day(spark, store, tmp_path):
    sink = Sink(store)
    for _ in range(2):
        stream = deliver_calls(
            spark, tmp_path, "20230630 1", "20230701 1", "20230701 1", "20230701 24"
        )
        ingest.ingest_reports(sink, stream).awaitTermination()
    assert store.partitions(ingest.REPORT_LOG.table) == {
        ("20230630", "0"),
        ("20230701", "0"),
    }
    assert collect_sorted(ingest.read_daily_reports(sink, "20230701"), "rcp_tm") == [
        ("1",)
    ]
    assert collect_sorted(ingest.REPORT_QUARANTINE.read(store), "rcp_tm", "reason") == [
        ("24", "bad_hour")
    ]
    with pytest.raises(ValueError, match="partitioned by day"):
        ingest.ingest_reports(Sink(store, period="month"), stream)
