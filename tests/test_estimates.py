"""Test that sketch-based estimates stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_same_rows
from wardgrid.plans.population.estimates import (
    approx_active_cells,
    approx_flow_quantiles,
)
from wardgrid.plans.statistics.safety import approx_caution_thresholds
from wardgrid.sources.reading import Sources

NUM_ROWS = 200_000


@pytest.fixture(scope="module")
def rows():
    """Generate one large and one tiny district with nulls, ties and cardinality above sketch capacity."""
    rng = np.random.default_rng(3)
    skewed_ids = rng.zipf(1.2, NUM_ROWS) % 50_000
    uniform_ids = rng.integers(0, 90_000, NUM_ROWS)
    cell_ids = np.where(rng.random(NUM_ROWS) < 0.5, skewed_ids, uniform_ids)
    values = np.where(
        rng.random(NUM_ROWS) < 0.05, 0, rng.lognormal(2, 1, NUM_ROWS).round(2)
    )
    return pd.DataFrame(
        {
            "gu_cd": rng.choice(
                ["10001", "10002", None], NUM_ROWS, p=[0.9899, 0.0001, 0.01]
            ),
            "stdr_de": rng.choice(["20230531", "20230601", "20230602"], NUM_ROWS),
            "stdr_tm": rng.choice(["03", "04"], NUM_ROWS),
            "place": pd.Series(cell_ids.astype(str)).replace({"5": None, "6": ""}),
            "value": values,
        }
    )


@pytest.fixture(scope="module")
def data(spark, rows):
    base_df = spark.createDataFrame(rows).selectExpr(
        "*", "place AS grid_id", "NULL AS admd_cd"
    )
    unused_columns = (
        "rcp_no rcp_de rcp_tm incd_emr_cd incd_ass_nm ass_cl_nm load_ts".split()
    )
    return Sources().with_frames(
        floating_pop=base_df.selectExpr("*", "nullif(value, 7) AS fpop_co"),
        safety_mart=base_df.selectExpr("*", "value AS safe_idex").where(
            "gu_cd IS NOT NULL"
        ),
        police_reports=base_df.selectExpr(
            "*", "place AS mtr_no", *(f"NULL AS {c}" for c in unused_columns)
        ),
    )


def assert_quantile(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (quantile + error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - error) * len(values) - 1


def test_distinct_cell_estimates_are_within_five_percent_and_ignore_duplicates(
    spark, rows, data
):
    actual_df = approx_active_cells(spark, data)
    non_null_rows = rows.dropna()
    assert actual_df.count() == 2 * (3 + 2 + 1)
    for row in actual_df.collect():
        in_period = non_null_rows.stdr_de.str.startswith(
            "" if row.period == "all" else row.period
        )
        cell_ids = non_null_rows.place[in_period & (non_null_rows.gu_cd == row.gu_cd)]
        assert row.row_cnt == len(cell_ids)
        assert row.cell_estimate == pytest.approx(cell_ids.nunique(), rel=0.05)
    population_df = data.frames["floating_pop"]
    duplicated_sources = data.with_frames(
        floating_pop=population_df.union(population_df).repartition(1)
    )
    assert_same_rows(
        approx_active_cells(spark, duplicated_sources).drop("row_cnt"),
        actual_df.drop("row_cnt"),
    )


def test_flow_quantiles_are_within_rank_error(spark, rows, data):
    actual = {
        (row.gu_cd, row.stdr_tm): row
        for row in approx_flow_quantiles(spark, data).collect()
    }
    groups = rows[rows.value != 7].groupby(["gu_cd", "stdr_tm"]).value
    assert len(actual) == groups.ngroups
    for key, values in groups:
        assert actual[key].row_cnt == len(values)
        for percentile in (50, 90, 99):
            assert_quantile(
                values, actual[key][f"p{percentile}"], percentile / 100, error=0.002
            )


def test_caution_thresholds_are_within_rank_error(spark, rows, data):
    actual = {row[:3]: row for row in approx_caution_thresholds(spark, data).collect()}
    groups = rows.groupby(["gu_cd", "stdr_de", rows.stdr_tm.astype(int) // 4]).value
    assert len(actual) == groups.ngroups
    for key, values in groups:
        assert actual[key].row_cnt == len(values)
        assert_quantile(values, actual[key].threshold, 0.1, error=0.005)
