"""Tests that loading and reading the population history avoid unnecessary per-row work."""

from tests.support import (
    assert_same_rows,
    find_executed_nodes,
    collect_sorted,
    run_sql,
    settings,
)
from tests.test_mirrors import HISTORY, make_population_rows, write_inbox_file
from wardgrid import session
from wardgrid.definitions import load_sql_definition
from wardgrid.plans.population.windows import population_window_days
from wardgrid.sources.store import Store

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def test_load_skips_sort_and_partition_metrics(store, tmp_path, monkeypatch):
    original_insert, writes = Store._insert, {}

    def spy_insert(self, table, rows):
        collects_metrics = (
            "CollectMetrics" in rows._jdf.queryExecution().analyzed().toString()
        )
        writes[table] = int(rows.sparkSession.conf.get(OPEN_FILES)), collects_metrics
        original_insert(self, table, rows)

    monkeypatch.setattr(Store, "_insert", spy_insert)
    # Interleave rows from more partitions than a task has concurrent file writers.
    monkeypatch.setattr(session, "OPEN_FILES", 2)
    days = [f"2023{month:02}01" for month in range(1, 6)] * 3
    write_inbox_file(tmp_path, "all", make_population_rows(*days))
    HISTORY.update(store, tmp_path)
    assert writes[HISTORY.table] == (2, False)
    stored_rows = collect_sorted(store.read(HISTORY.table), "stdr_de", "stdr_ym")
    assert stored_rows == [(day, day[:6]) for day in sorted(days)]


def test_unsorted_write_session_inherits_caller_conf_without_mutating_it(spark):
    with settings(
        spark, {session.ROWS_PER_TASK.key: 5, "spark.sql.shuffle.partitions": 3}
    ):
        original_conf = spark.conf.getAll
        write_conf = session.unsorted_write_session(spark).conf.getAll
        assert write_conf == original_conf | {OPEN_FILES: str(session.OPEN_FILES)}
        assert spark.conf.getAll == original_conf
    with settings(spark, {OPEN_FILES: 0}):
        assert session.unsorted_write_session(spark).conf.get(OPEN_FILES) == "0"


def test_windows_are_aggregated_before_union(spark, town):
    days_df = population_window_days(spark, town)
    aggregate_nodes = find_executed_nodes(days_df, "HashAggregate", "people")
    assert aggregate_nodes and all("Union" in node.above for node in aggregate_nodes)
    assert_same_rows(
        days_df, run_sql(town, load_sql_definition("population_window_days"))
    )
