"""Larger inputs increase the task count rather than the task size, without changing results."""

import re
import shutil

import pytest

from tests.support import (
    assert_same_rows,
    find_executed_nodes,
    make_df,
    collect_sorted,
    run_sql,
    settings,
)
from wardgrid import session
from wardgrid.definitions import load_sql_definition
from wardgrid.jobs.population import (
    FLOW_PROFILE,
    merge_flow_months,
    stored_flow_profile,
)
from wardgrid.operators import joins
from wardgrid.plans.statistics.safety import safety_day_over_day
from wardgrid.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    ROWS_PER_TASK,
    task_count,
)
from wardgrid.sources.reading import filter_by_district
from wardgrid.sources.store import Store
from wardgrid.sources.tables import GRID_CELLS
from wardgrid.streaming import feeds
from wardgrid.streaming.service import STREAMS, run_stream


def max_shuffle_partitions(df, *keys: str) -> int:
    """Run a query and return the largest partition count requested for a shuffle on exactly these keys."""
    pattern = (
        r"hashpartitioning\(" + "".join(rf"{key}#\w+, " for key in keys) + r"(\d+)\)"
    )
    shuffles = " ".join(
        node.text for node in find_executed_nodes(df, "Exchange", "REPARTITION_BY_NUM")
    )
    return max(map(int, re.findall(pattern, shuffles)), default=0)


@pytest.fixture
def assert_tasks_follow_rows(spark, town, monkeypatch):
    """Assert that a query shuffles into multiple partitions only when its rows exceed the per-task limit."""
    monkeypatch.setattr(session, "task_count", lambda _: 1)

    def check(query, rows_per_task: int, *keys: str) -> None:
        default_df = query(spark, town)
        with settings(spark, {ROWS_PER_TASK.key: rows_per_task}):
            scaled_df = query(spark, town)
        assert (
            max_shuffle_partitions(default_df, *keys)
            <= 1
            < max_shuffle_partitions(scaled_df, *keys)
        )
        assert_same_rows(scaled_df, default_df)

    return check


@pytest.fixture
def assert_one_shuffle(spark, town, store, monkeypatch):
    """Assert that a load writes the correct rows to its incremental table with a single shuffle."""
    original_replace, writes = Store.replace, {}

    def spy_replace(self, table, df, arranged=False):
        plan = df._jdf.queryExecution().executedPlan().toString()
        writes[table] = arranged, re.findall(r"\bExchange (\w+)", plan)
        return original_replace(self, table, df, arranged)

    def check(load, incremental_table, read_result, definition_name: str) -> None:
        with settings(spark, {MAX_GROUP_ROWS.key: 100}):
            load()
        assert writes[incremental_table.table] == (True, ["rangepartitioning"])
        assert_same_rows(
            read_result(store), run_sql(town, load_sql_definition(definition_name))
        )

    monkeypatch.setattr(Store, "replace", spy_replace)
    return check


@pytest.fixture
def stream_of(spark, town, store, tmp_path):
    """Copy a stream's source tables to its input directory and return a function that runs it."""

    def prepare_stream(stream_name: str):
        for table in STREAMS[stream_name][1]:
            (tmp_path / table.name).mkdir()
            shutil.copy(town / f"{table.name}.parquet", tmp_path / table.name)
        return lambda: run_stream(
            spark, store, stream_name, tmp_path, town, period="month"
        )

    return prepare_stream


def test_district_filter_supports_thousands_of_districts(spark):
    codes = ("10001001", "14999002", "15000001", "1000", None)
    cells_df = make_df(spark, GRID_CELLS, *({"admd_cd": code} for code in codes))
    filtered_df = filter_by_district(
        cells_df, GRID_CELLS, [str(code) for code in range(10_000, 15_000)]
    )
    assert collect_sorted(filtered_df, "admd_cd") == [("10001001",), ("14999002",)]


def test_large_lookup_join_bounds_partition_size_without_sorting(spark, monkeypatch):
    lookup = joins.measure(spark.range(500).selectExpr("id AS key", "-id AS value"))
    monkeypatch.setattr(joins, "HASHED_BYTES", lookup.size // (2 * task_count(spark)))
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    with settings(spark, {MAX_BROADCAST_BYTES.key: -1}):
        joined_df = joins.join_lookup(skewed_df, lookup, ["key"], "left")
    assert max_shuffle_partitions(joined_df, "key", "_salt") >= 2 * task_count(spark)
    assert not find_executed_nodes(joined_df, "Sort")
    expected = [(n, -7 if n % 3 == 0 else -n if n < 500 else None) for n in range(900)]
    assert collect_sorted(joined_df, "id", "value") == expected


def test_day_over_day_partitions_scale_with_row_count(assert_tasks_follow_rows):
    assert_tasks_follow_rows(
        safety_day_over_day, 1_000, "gu_cd", "admd_cd", "grid_id", "stdr_tm"
    )


def test_population_totals_are_merged_in_one_shuffle(assert_one_shuffle, stream_of):
    incremental_table = feeds.NEIGHBOURHOOD_POPULATION
    read_result = feeds.neighbourhood_population
    assert_one_shuffle(
        stream_of("population"),
        incremental_table,
        read_result,
        "neighbourhood_population",
    )


def test_women_shares_are_merged_in_one_shuffle(assert_one_shuffle, stream_of):
    incremental_table = feeds.WOMEN_SHARE
    read_result = feeds.women_share
    assert_one_shuffle(
        stream_of("women-share"), incremental_table, read_result, "women_share"
    )


def test_flow_profile_months_are_merged_in_one_shuffle(
    spark, town, store, assert_one_shuffle
):
    def load() -> None:
        merge_flow_months(spark, town, store, "200001", "202212")
        merge_flow_months(spark, town, store, "202301", "209912")

    assert_one_shuffle(load, FLOW_PROFILE, stored_flow_profile, "flow_profile")


def test_forecasts_are_merged_in_one_shuffle(assert_one_shuffle, stream_of):
    incremental_table = feeds.LATEST_FORECAST
    read_result = feeds.latest_forecast
    assert_one_shuffle(
        stream_of("latest-forecast"), incremental_table, read_result, "newest_forecasts"
    )
