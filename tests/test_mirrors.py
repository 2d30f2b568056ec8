"""Tests for incremental loads and scan pruning of the population and report mirrors."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from tests.support import assert_same_rows, find_executed_nodes, collect_sorted
from tests.test_store import list_data_files, inject_store_failure
from tests.town import write_table
from wardgrid.jobs.population import HISTORY_BY_FEED, with_history_sources
from wardgrid.jobs.reports import (
    REPORT_CALENDAR,
    load_report_calendar,
    with_calendar_source,
)
from wardgrid.plans.population.windows import (
    FLOW_CAMERA,
    FLOW_PATROL,
    read_window_cells,
    window_rows,
)
from wardgrid.sources import mirrors
from wardgrid.sources.mirrors import Mirror
from wardgrid.sources.reading import Sources, read, read_calendar_dates
from wardgrid.sources.tables import FLOATING_POP, POLICE_REPORTS, Table

HISTORY = HISTORY_BY_FEED[FLOATING_POP]
RUN_DAY = "20230701"


def write_inbox_file(
    inbox: Path, name: str, rows: list[tuple], table: Table = FLOATING_POP
) -> Path:
    """Write a Parquet file to the table's inbox directory, overwriting any file of the same name."""
    table_dir = inbox / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    write_table(table_dir, table, rows)
    return (table_dir / table_dir.name).replace(table_dir / f"{name}.parquet")


def make_population_rows(*days: str, district: str | None = "10001") -> list[tuple]:
    return [(day, "08", "G", district, 1.0) for day in days]


def corrupt_file(path: Path) -> None:
    """Zero out a file, preserving its size and timestamps, so that any re-read fails."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def get_stored_days(store) -> list[str]:
    return [day for (day,) in collect_sorted(store.read(HISTORY.table), "stdr_de")]


def get_window_days(spark, data, store) -> list[str]:
    window_df = window_rows(
        spark, with_history_sources(data, store), FLOW_PATROL, RUN_DAY
    )
    return [day for (day,) in collect_sorted(window_df, "stdr_de")]


def test_update_reads_only_new_and_modified_files(spark, store, tmp_path):
    unchanged_file = write_inbox_file(
        tmp_path,
        "50% of May",
        make_population_rows("20220501", "20220501") + make_population_rows("20220502"),
    )
    write_inbox_file(tmp_path, "june", make_population_rows("20220503", "20230601"))
    file_to_delete = write_inbox_file(
        tmp_path, "wrong", make_population_rows("20230602")
    )
    empty_file = write_inbox_file(tmp_path, "nil", [])
    assert len(HISTORY.update(store, tmp_path)) == 4
    for path in (unchanged_file, empty_file):
        corrupt_file(path)
    assert get_window_days(spark, tmp_path, store) == ["20230601", "20230602"]

    # With no rows left in the run year, reads fall back to the prior year, even before the next load.
    write_inbox_file(
        tmp_path, "june", make_population_rows("20220603", "20220604", "20220605")
    )
    write_inbox_file(tmp_path, "late", make_population_rows("20220501"))
    file_to_delete.unlink()
    expected = ["20220501"] * 3 + ["20220502", "20220603", "20220604", "20220605"]
    assert get_window_days(spark, tmp_path, store) == expected
    assert len(HISTORY.update(store, tmp_path)) == 2
    assert get_stored_days(store) == get_window_days(spark, tmp_path, store) == expected
    files = list_data_files(store, HISTORY.table)
    assert (
        not HISTORY.update(store, tmp_path)
        and list_data_files(store, HISTORY.table) == files
    )


@pytest.mark.parametrize("method, call", [("replace", 2), ("finish", 1), ("forget", 2)])
def test_interrupted_load_does_not_lose_or_duplicate_rows(
    spark, store, tmp_path, monkeypatch, method, call
):
    write_inbox_file(tmp_path, "kept", make_population_rows("20230601"))
    write_inbox_file(tmp_path, "replaced", make_population_rows("20230602"))
    HISTORY.update(store, tmp_path)
    write_inbox_file(tmp_path, "replaced", make_population_rows("20230503", "20230603"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_store_failure(patch, method, call)
        HISTORY.update(store, tmp_path)
    assert get_window_days(spark, tmp_path, store) == [
        "20230503",
        "20230601",
        "20230603",
    ]
    write_inbox_file(
        tmp_path, "replaced", make_population_rows("20230604", "20230605", "20230606")
    )
    HISTORY.update(store, tmp_path)
    assert get_stored_days(store) == ["20230601", "20230604", "20230605", "20230606"]


def test_compaction_merges_small_loads_and_skips_large_load(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(mirrors, "FILES_PER_LOAD", 1)
    monkeypatch.setattr(mirrors, "LOADS_PER_UNIT", 3)
    for name, row_count in {"a": 50, "b": 1, "c": 1, "d": 1}.items():
        write_inbox_file(
            tmp_path, name, make_population_rows("20230601", district=None) * row_count
        )
    HISTORY.update(store, tmp_path)
    assert collect_sorted(store.read(HISTORY.table).groupBy("load_no").count()) == [
        ("1", 50),
        ("4", 3),
    ]


def test_files_arriving_during_backfill_are_fully_loaded(spark, store, tmp_path):
    first_file = write_inbox_file(
        tmp_path, "first", make_population_rows("20230501", "20230601")
    )
    HISTORY.replace_units(store, tmp_path, [("202305", "gu10001")])
    write_inbox_file(tmp_path, "between", make_population_rows("20230502", "20230602"))
    HISTORY.replace_units(store, tmp_path, [("202306", "gu10001")])
    HISTORY.adopt(store, tmp_path)
    corrupt_file(first_file)
    expected = ["20230501", "20230502", "20230601", "20230602"]
    assert get_window_days(spark, tmp_path, store) == expected
    assert (
        len(HISTORY.update(store, tmp_path)) == 1 and get_stored_days(store) == expected
    )


def test_window_scan_prunes_to_selected_year_per_district(spark, town, store):
    HISTORY.update(store, town)
    history_sources = with_history_sources(town, store)
    actual_df, expected_df = (
        window_rows(spark, data, FLOW_PATROL, RUN_DAY)
        for data in (history_sources, town)
    )
    (scan,) = find_executed_nodes(actual_df, "Scan parquet")
    assert HISTORY.name in scan.text and "dynamicpruning" in scan.text
    partitions = collect_sorted(
        expected_df.selectExpr("gu_cd", "left(stdr_de, 6)").distinct()
    )
    assert {("10001", "202305"), ("10002", "202205")} < set(
        partitions
    ) and scan.files == len(partitions)
    assert_same_rows(actual_df, expected_df)
    assert_same_rows(
        *(
            read_window_cells(spark, data, FLOW_PATROL, RUN_DAY)
            for data in (history_sources, town)
        )
    )


def test_dataframe_source_is_counted_once_per_month_per_run(
    spark, town, store, monkeypatch
):
    source_df = read(spark, town, FLOATING_POP)
    HISTORY.update(
        store,
        Sources().with_frames(floating_pop=source_df.filter("stdr_de < '20230615'")),
    )
    original_compare = Mirror.compare
    compared_months = []
    monkeypatch.setattr(
        Mirror,
        "compare",
        lambda *args: compared_months.extend(args[3]) or original_compare(*args),
    )
    history_sources = with_history_sources(town, store).with_frames(
        floating_pop=source_df
    )
    for window in (FLOW_PATROL, FLOW_CAMERA):
        assert_same_rows(
            *(
                window_rows(spark, data, window, RUN_DAY)
                for data in (history_sources, town)
            )
        )
    assert len(compared_months) == len(set(compared_months)) == 3 * 5


def test_calendar_scan_prunes_other_months_and_most_other_days(spark, store, tmp_path):
    days = [date(2021, 1, 1) + timedelta(n * 11 % 730) for n in range(146_000)]
    rows = [
        (n, f"{day:%Y%m%d}", *[None] * 7, datetime(2023, 1, 1))
        for n, day in enumerate(days)
    ]
    first_file = write_inbox_file(tmp_path, "first", rows, POLICE_REPORTS)
    load_report_calendar(spark, tmp_path, store)
    files_before = list_data_files(store, REPORT_CALENDAR.table)
    corrupt_file(first_file)
    # Intentionally malformed date.
    write_inbox_file(
        tmp_path, "later", [(0, "20230715 noon", *rows[0][2:])], POLICE_REPORTS
    )
    load_report_calendar(spark, tmp_path, store)
    assert len(list_data_files(store, REPORT_CALENDAR.table) ^ files_before) == 1

    def count_matched_and_scanned(dates: list[str]) -> tuple[int, int]:
        matched_df = read_calendar_dates(
            spark, with_calendar_source(tmp_path, store), POLICE_REPORTS, dates
        )
        return matched_df.count(), sum(
            scan.rows for scan in find_executed_nodes(matched_df, "Scan parquet")
        )

    assert count_matched_and_scanned(["02"]) == (28 * 400, 28 * 400)
    matched_count, scanned_count = count_matched_and_scanned(["0715"])
    assert matched_count == 401 and scanned_count < 31 * 400 / 5
