"""Test that each query expressible in SQL returns the same rows as its SQL definition."""

import pytest

from tests.support import TINY_LIMITS_CONF, assert_same_rows, run_sql, settings
from wardgrid.definitions import load_sql_definition
from wardgrid.jobs import reports
from wardgrid.plans.cameras import inventory
from wardgrid.plans.patrol import maps
from wardgrid.plans.population import windows
from wardgrid.plans.safety import features
from wardgrid.plans.statistics import repeats, safety


def calendar_totals(spark, folder):
    return reports.compute_calendar_totals(
        spark, folder, reports.load_report_calendar(spark, folder)
    )


QUERIES = [
    features.cell_history_features,
    features.hazard_training_features,
    features.weak_training_features,
    features.hazard_scoring_features,
    features.weak_scoring_features,
    windows.population_lookback_windows,
    windows.population_window_days,
    inventory.unwatched_hotspots,
    inventory.camera_site_gains,
    inventory.nearest_camera_distance,
    maps.danger_zones,
    repeats.report_near_repeats,
    safety.safety_index_backtest,
    safety.safety_day_over_day,
    calendar_totals,
]
SQL_NAME_BY_QUERY = {query: query.__name__ for query in QUERIES} | {
    reports.report_validation: "rejected_reports",
    reports.report_upsert: "current_reports",
}
# Together, these queries cover every code path for hot keys and large lookup tables.
SKEW_HANDLING_QUERIES = [
    features.hazard_training_features,
    reports.report_validation,
]


def assert_matches_sql(spark, folder, query):
    assert_same_rows(
        query(spark, folder),
        run_sql(folder, load_sql_definition(SQL_NAME_BY_QUERY[query])),
    )


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql_on_sample_data(spark, data_dir, query):
    assert_matches_sql(spark, data_dir / "sf0.01", query)


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY, ids=lambda query: query.__name__)
def test_matches_sql_on_edge_case_rows(spark, town, query):
    assert_matches_sql(spark, town, query)


@pytest.mark.parametrize(
    "query", SKEW_HANDLING_QUERIES, ids=lambda query: query.__name__
)
def test_matches_sql_with_skew_handling_forced(spark, town, query):
    with settings(spark, TINY_LIMITS_CONF):
        assert_matches_sql(spark, town, query)
