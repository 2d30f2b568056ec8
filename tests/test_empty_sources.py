"""Test that queries handle empty source tables."""

import pytest
from tests.test_definitions import calendar_totals
from tests.town import write_table
from wardgrid.jobs.reports import report_upsert
from wardgrid.plans.cameras.inventory import nearest_camera_distance
from wardgrid.plans.patrol.maps import danger_zones
from wardgrid.plans.statistics.repeats import report_near_repeats
from wardgrid.sources.tables import SOURCE_TABLES, WOMEN_POP


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in SOURCE_TABLES:
        write_table(folder, table, [])
    return folder


@pytest.mark.parametrize(
    "query",
    [
        danger_zones,
        report_upsert,
        calendar_totals,
        nearest_camera_distance,
        report_near_repeats,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
