"""Tests for publishing, retention, loading and merging, including recovery from injected failures."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, find_executed_nodes, make_df, collect_sorted
from wardgrid.jobs import population
from wardgrid.jobs.context import Run, publish_day
from wardgrid.jobs.reports import (
    INVALID_REPORTS,
    REPORT_VERSIONS,
    VALID_REPORTS,
    current_reports,
    report_validation,
    upsert_reports,
)
from wardgrid.plans.population.windows import base_rows
from wardgrid.sources import logs
from wardgrid.sources.deliveries import IncrementalTable
from wardgrid.sources.marts import REPORT_STATISTICS_MART, TRAINING_SET
from wardgrid.sources.reading import Sources, read
from wardgrid.sources.store import Store
from wardgrid.sources.tables import FLOATING_POP, POLICE_REPORTS, SAFETY_MART, Table

TOTALS = IncrementalTable(
    Table("totals", "total bigint, part string", partition_by=("part",)),
    lambda df: df.groupBy("part")
    .agg(F.sum("total").alias("total"))
    .filter("total != 0"),
)


def list_data_files(store: Store, table: Table) -> set[Path]:
    return set(
        (Path(urlparse(store.location).path) / table.name).rglob(
            f"part-*.{table.format}"
        )
    )


def make_mart_df(spark, *rows: tuple[str, str, float]):
    columns = "stdr_de", "gu_cd", "safe_idex"
    return make_df(spark, SAFETY_MART, *(dict(zip(columns, row)) for row in rows))


def collect_mart_rows(store: Store) -> list[tuple]:
    return collect_sorted(store.read(SAFETY_MART), "stdr_de", "gu_cd", "safe_idex")


def inject_store_failure(monkeypatch, method: str, fail_on_call: int) -> None:
    """Patch a Store method so that its nth call raises InterruptedError without executing."""
    original, calls = getattr(Store, method), []

    def failing_method(*args, **kwargs):
        calls.append(method)
        if len(calls) == fail_on_call:
            raise InterruptedError
        return original(*args, **kwargs)

    monkeypatch.setattr(Store, method, failing_method)


@pytest.fixture
def filled(spark, store):
    days = ("20230630", "20230701", "20230702")
    store.replace(
        SAFETY_MART,
        make_mart_df(
            spark, *((day, district, 1.0) for day in days for district in "ab")
        ),
    )
    return store


def test_publish_affects_only_written_districts(spark, filled):
    for value in (2.0, 3.0):
        publish_day(
            filled,
            SAFETY_MART,
            make_mart_df(spark, ("20230702", "a", value)),
            "20230702",
        )
    assert collect_mart_rows(filled) == [
        ("20230630", "b", 1.0),
        ("20230701", "a", 1.0),
        ("20230701", "b", 1.0),
        ("20230702", "a", 3.0),
        ("20230702", "b", 1.0),
    ]


def test_failed_write_or_drop_preserves_existing_rows(spark, filled, monkeypatch):
    rows_before = collect_mart_rows(filled)
    batch_df = make_mart_df(spark, ("20230702", "a", 1.0))
    failing_df = batch_df.withColumn("safe_idex", F.raise_error("made to fail"))
    with pytest.raises(Exception, match="made to fail"):
        publish_day(filled, SAFETY_MART, failing_df, "20230702")
    inject_store_failure(monkeypatch, "drop", 1)
    with pytest.raises(InterruptedError):
        publish_day(filled, SAFETY_MART, batch_df, "20230702")
    assert collect_mart_rows(filled) == rows_before


def test_partition_values_round_trip_special_characters(spark, store):
    # Values chosen to exercise partition path escaping and parsing.
    codes = ["007", "a/b=c", "it's", "back\\slash", "100%", "..", "", None]
    df = make_mart_df(spark, *(("20230701", code, 1.0) for code in codes))
    written_partitions = store.replace_all(SAFETY_MART, df)
    assert_same_rows(store.read(SAFETY_MART), df)
    assert written_partitions == store.partitions(SAFETY_MART)
    store.drop(SAFETY_MART, written_partitions)
    assert not list_data_files(store, SAFETY_MART)


def test_training_csv_round_trips_and_rejects_type_mismatch(spark, store):
    # Edge cases for CSV serialization.
    values = [
        (" 007 ", 0.1 + 0.2),
        ("", 5e-324),
        ('a,"b"\nc', 1e22),
        (None, None),
        (None, None),
    ]
    df = make_df(
        spark, TRAINING_SET, *(dict(gu_cd="01", grid_id=g, hd_val=v) for g, v in values)
    )
    store.replace(TRAINING_SET, df)
    assert_same_rows(store.read(TRAINING_SET), df, tolerance=0)

    (csv_file,) = list_data_files(store, TRAINING_SET)
    header = csv_file.read_text().splitlines()[0]
    csv_file.with_name("corrupted.csv").write_text(
        f"{header}\n20230301,noon,G,A,0,0,0,0,0\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        store.read(TRAINING_SET).collect()


@pytest.mark.parametrize(
    "method, call",
    [("replace", 1), ("replace", 2), ("drop", 1), ("finish", 1), ("drop", 2)],
)
def test_interrupted_merge_is_applied_exactly_once(
    spark, store, monkeypatch, method, call
):
    def merge_batch(batch_id, **totals):
        TOTALS.merge(
            store, spark.createDataFrame(totals.items(), ["part", "total"]), batch_id
        )

    merge_batch("first", a=1, b=1, c=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_store_failure(patch, method, call)
        merge_batch("second", a=10, b=-1)
    merge_batch("third", a=100)
    merge_batch("second", a=10, b=-1)
    assert collect_sorted(store.read(TOTALS.table), "part", "total") == [
        ("a", 111),
        ("c", 1),
    ]
    assert not list_data_files(store, TOTALS.backup)


def test_upserts_are_order_independent_and_idempotent(spark, town):
    reports_df = read(spark, town, POLICE_REPORTS)
    batches = {
        "a": reports_df.filter("hash(*) < 0"),
        "b": reports_df.filter("hash(*) >= 0"),
    }
    stores = {order: Store.open(spark, None) for order in ("ab", "bab")}
    for order, store in stores.items():
        for batch_id, batch_name in enumerate(order):
            upsert_reports(store, batches[batch_name], str(batch_id))
    assert_same_rows(*(current_reports(store) for store in stores.values()))


def test_union_of_valid_and_quarantined_reports_equals_input(spark, town, store):
    for _ in range(2):
        report_validation(spark, town, store)
    stored_df = store.read(VALID_REPORTS).union(
        store.read(INVALID_REPORTS).drop("reason")
    )
    assert_same_rows(stored_df, read(spark, town, POLICE_REPORTS))


def test_backfill_resumes_and_reload_rewrites_one_partition(spark, town, store):
    history = population.HISTORY_BY_FEED[FLOATING_POP]
    population.backfill_population(spark, town, store, most_units=5)
    initial_files = list_data_files(store, history.table)
    initial_partitions = history.units(store)
    assert len(initial_partitions) == 5
    population.backfill_population(spark, town, store)
    all_files = list_data_files(store, history.table)
    assert initial_files < all_files

    history.replace_units(store, town, [min(initial_partitions)])
    assert len(all_files ^ list_data_files(store, history.table)) == 2
    for feed, mirror in population.HISTORY_BY_FEED.items():
        stored_df = store.read(mirror.table).select(feed.columns)
        assert_same_rows(stored_df, read(spark, town, feed), tolerance=0)


def test_overlapping_ranges_merge_each_month_once(spark, store):
    mondays = [
        ("20230403", 1.0),
        ("20230501", 2.0),
        ("20230508", 3.0),
        ("20230605", 10.0),
    ]
    rows = (
        dict(stdr_de=day, stdr_tm="08", grid_id="G", fpop_co=n) for day, n in mondays
    )
    sources = Sources().with_frames(floating_pop=make_df(spark, FLOATING_POP, *rows))
    for start_month, end_month in (
        ("202304", "202305"),
        ("202305", "202306"),
        ("202304", "202304"),
    ):
        population.merge_flow_months(spark, sources, store, start_month, end_month)
    assert collect_sorted(population.stored_flow_profile(store)) == [
        ("G", "08", 0, 4, 4.0, 10.0)
    ]


def test_late_arriving_month_is_merged(spark, store):
    mondays = [("20230403", 1.0), ("20230501", 4.0), ("20230605", 10.0)]
    rows = (
        dict(stdr_de=day, stdr_tm="08", grid_id="G", fpop_co=n) for day, n in mondays
    )
    full_df = make_df(spark, FLOATING_POP, *rows)
    sources_with_gap = Sources().with_frames(
        floating_pop=full_df.filter("stdr_de != '20230501'")
    )
    population.merge_flow_months(spark, sources_with_gap, store, "202304", "202306")
    population.merge_flow_months(
        spark, Sources().with_frames(floating_pop=full_df), store, "202305"
    )
    assert collect_sorted(population.stored_flow_profile(store)) == [
        ("G", "08", 0, 3, 5.0, 10.0)
    ]


def test_small_upsert_does_not_rewrite_existing_files(spark, town, store):
    reports_df = read(spark, town, POLICE_REPORTS)
    upsert_reports(store, reports_df, "all")
    files_before = list_data_files(store, REPORT_VERSIONS.table)
    upsert_reports(store, reports_df.limit(1), "late")
    assert len(list_data_files(store, REPORT_VERSIONS.table) ^ files_before) == 1


def test_interrupted_log_compaction_does_not_duplicate_rows(spark, store, monkeypatch):
    monkeypatch.setattr(logs, "SEGMENTS_PER_LEVEL", 2)
    log = logs.Log.of("numbers", "n int")

    def append_batch(batch_id):
        log.append(
            store,
            spark.range(1).selectExpr(f"{batch_id} AS n", "'p' AS period"),
            batch_id,
        )

    append_batch(0)
    append_batch(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_store_failure(patch, "drop", 2)
        append_batch(2)
    assert len(store.partitions(log.table)) == 3
    assert collect_sorted(log.read(store), "n") == [(0,), (1,)]
    for batch_id in (2, 3, 4, 4):
        append_batch(batch_id)
    assert collect_sorted(log.read(store), "n") == [(n,) for n in range(5)]
    assert store.partitions(log.table) == {("p", "0-3-2"), ("p", "4")}


def test_jobs_read_fresh_partitions_from_history_and_others_from_source(
    spark, town, store
):
    source_df = read(spark, town, FLOATING_POP)
    # Replace the loaded counts with a sentinel value to identify rows read from the store.
    backfill_df = source_df.filter("stdr_de < '20220615'").withColumn(
        "fpop_co", F.lit(-1.0)
    )
    population.backfill_population(
        spark, Sources(town).with_frames(floating_pop=backfill_df), store
    )
    run = Run.start(spark, town, "20230701", store, district="10001")
    actual_df = base_rows(spark, run.sources, run.day, 2022)
    expected_df = base_rows(spark, Sources(town, "10001"), run.day, 2022)
    assert_same_rows(actual_df.drop("fpop_co"), expected_df.drop("fpop_co"))
    stored_months_df = (
        actual_df.filter("fpop_co = -1").select(F.substring("stdr_de", 1, 6)).distinct()
    )
    assert collect_sorted(stored_months_df) == [("202205",)]
    (scan,) = find_executed_nodes(actual_df, "Scan parquet", "floating_pop_history")
    assert "202205" in scan.text and scan.files == 1
