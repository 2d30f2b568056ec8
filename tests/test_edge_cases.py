"""Test queries against hand-computed results on small synthetic inputs."""

import pytest

from tests.support import make_df, collect_sorted
from wardgrid.plans.cameras import inventory
from wardgrid.plans.population.windows import population_lookback_windows
from wardgrid.plans.statistics import safety
from wardgrid.sources.reading import Sources
from wardgrid.sources.tables import SOURCE_TABLES

HERE = "10001001"
NEXT = "10001002"
ABROAD = "10002001"


@pytest.fixture
def result(spark):
    """Return a query runner that takes each table as space-separated column names followed by rows."""

    def run_query(query, **tables):
        frames = {table.name: table.empty(spark) for table in SOURCE_TABLES}
        for table in SOURCE_TABLES:
            if table.name in tables:
                header, *rows = tables[table.name]
                records = (dict(zip(header.split(), row, strict=True)) for row in rows)
                frames[table.name] = make_df(spark, table, *records).coalesce(1)
        return collect_sorted(query(spark, Sources(frames=frames)))

    return run_query


def test_lookback_windows_select_year_independently_even_with_null_measures(result):
    flow = ["stdr_de gu_cd", ("20230401", "10001"), *[("20190630", "10001")] * 2]
    women = [
        "stdr_de gu_cd",
        ("20220518", "10001"),
        ("20180601", "10001"),
        ("20230601", "10002"),
    ]
    tables = dict(grid_cells=["admd_cd", (HERE,)], floating_pop=flow, women_pop=women)
    assert [row[1:] for row in result(population_lookback_windows, **tables)] == [
        ("flow_camera", 0, "20230401", "20230630", 1),
        ("flow_patrol", 4, "20190501", "20190630", 2),
        ("women_history", 1, "20220501", "20220531", 1),
        ("women_labels", None, None, None, 0),
        ("women_scoring", None, None, None, 0),
    ]


def test_backtest_buckets_mean_indices_and_matches_reports_from_same_year(result):
    hourly_indices = [("01", 100.0), ("02", 90.0), ("03", 5.0), ("03", 15.0)]
    mart = [
        "gu_cd grid_id stdr_de stdr_tm safe_idex",
        *(("g", "G", "20230701", *h) for h in hourly_indices),
    ]
    reports = [
        "rcp_de rcp_tm mtr_no incd_emr_cd",
        *[("20230701", "1", "1,1", "C1")] * 2,
    ]
    reports += [("20220701", "02", "1,1", "C1"), ("20230701", "03", "1,1 ", "C1")]
    tables = dict(grid_cells=["grid_id mtr_no", ("G", "1,1")], police_reports=reports)
    assert result(safety.safety_index_backtest, safety_mart=mart, **tables) == [
        ("g", 1, 1, 0, 0, 0, 0),
        ("g", 9, 2, 1, 2, 2, 0.5),
    ]


def test_drop_from_exactly_60_counts_as_newly_unsafe(result):
    previous_day = [(HERE, "00", 60.0), (HERE, "01", 59.0), (HERE, "02", 1.0)]
    current_day = [
        (HERE, "00", 58.0),
        (HERE, "00", 60.0),
        (HERE, "01", 56.0),
        (NEXT, "00", 1.0),
    ]
    mart = [("g", "G", "20230630", *row) for row in previous_day]
    mart += [("g", "G", "20230701", *row) for row in current_day]
    header = "gu_cd grid_id stdr_de admd_cd stdr_tm safe_idex"
    assert result(safety.safety_day_over_day, safety_mart=[header, *mart]) == [
        ("g", HERE, 2, 0, 1, 2, 3, 1),
        ("g", NEXT, 0, 1, 0, None, None, 0),
    ]


def test_camera_coverage_extends_two_cells_within_district(result):
    cell_rows = [
        ("a", 0, HERE, 1),
        ("b", 2, HERE, 0),
        ("c", 3, HERE, None),
        ("d", 4, HERE, 0),
    ]
    cell_rows += [("e", 5, ABROAD, 9), ("f", 9, HERE, 0)]
    cells = [
        "mtr_no grid_id row_no admd_cd cctv_co clm_no",
        *((c[0], *c, 0) for c in cell_rows),
    ]
    urgent_reports = [
        (1, "b"),
        (2, "c"),
        (2, "c"),
        (3, "c"),
        (4, "d"),
        (5, "d"),
        (6, "f"),
    ]
    reports = [
        "rcp_no mtr_no incd_emr_cd",
        *((*report, "C0") for report in urgent_reports),
        (7, "f", "C2"),
    ]
    assert result(
        inventory.unwatched_hotspots, grid_cells=cells, police_reports=reports
    ) == [
        ("c", "10001", 2, 1),
        ("d", "10001", 2, 1),
        ("f", "10001", 1, 3),
    ]
    # A report has weight 1.6 in the camera's cell, 0.7 in an adjacent cell and 0.1 two cells away.
    assert result(
        inventory.camera_site_gains, grid_cells=cells, police_reports=reports
    ) == [
        ("b", "10001", 2, 4, 1.6),
        ("c", "10001", 2, 4, 4.6),
        ("d", "10001", 2, 4, 4.6),
        ("f", "10001", 1, 1, 1.6),
    ]
