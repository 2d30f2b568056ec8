"""Test the command-line interface."""

import inspect
import logging

import pytest

from tests.support import assert_same_rows, run_sql
from wardgrid import cli
from wardgrid.definitions import load_sql_definition
from wardgrid.sources.marts import REPORT_STATISTICS_MART, SAFETY_DISTRICT_MART


@pytest.fixture
def run(spark, town, store, monkeypatch, caplog):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    caplog.set_level(logging.INFO, "wardgrid")
    return lambda line: cli.main(
        [*line.split(), "--data", str(town), "--store", store.database]
    )


@pytest.mark.parametrize(
    "line",
    [
        "unknown-service 20230701",
        "safety-index",
        "safety-index 2023-07-01",
        "daily 20230230",
        "safety-index 20230701 --district 123",
        "patrol-posts 20230701 --district 10001",
        "patrol-posts 20230701 --danger-weight 0",
        "training-set 20230701 --sample-size 0",
        "districts 20230701 --districts 10001 --positive-share 1",
        "safety-models 20230701 --boosting-rounds -1",
        "camera-inventory 20230701 --inventory no-such-file.json",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


@pytest.mark.parametrize("service", cli.SERVICES)
def test_cli_covers_all_required_service_parameters(service):
    parameters = inspect.signature(cli.SERVICES[service]).parameters.values()
    required = {param.name for param in parameters if param.default is param.empty}
    assert required <= {"spark", "store", "run_day", *cli.OPTIONS}


def test_service_publishes_to_specified_store(run, town, store, caplog):
    assert run("report-statistics 20230701") == 0
    expected = run_sql(town, load_sql_definition("report_statistics"))
    assert_same_rows(store.read(REPORT_STATISTICS_MART), expected)
    assert f"report_statistics_mart: {len(expected)} rows, nulls" in caplog.text


def test_district_option_writes_only_that_partition(run, store):
    assert run("safety-areas 20230701 --district 10002") == 0
    assert store.partitions(SAFETY_DISTRICT_MART) == {("20230701", "10002")}


def test_missing_input_is_logged_and_fails_the_command(run, caplog):
    assert run("patrol-posts 20230705") == 1
    assert "No rows of 20230705 in safety_mart" in caplog.text
    assert run("monitoring-rate 20230701") == 1
    assert "camera_neighbourhood_mart" in caplog.text


@pytest.mark.parametrize(
    "service",
    [
        "training-set",
        "safety-models",
        "women-models",
        "safety-index",
        "camera-efficiency",
    ],
)
def test_unknown_district_fails_before_any_write(run, spark, store, caplog, service):
    assert run(f"{service} 20230701 --district 99999") == 1
    assert "No cells in district 99999" in caplog.text
    assert not spark.catalog.listTables(store.database)


def test_training_fails_for_district_without_source_rows(run, caplog):
    assert run("women-models 20230701 --district 10003") == 1
    assert "No rows in women_pop for 10003" in caplog.text
