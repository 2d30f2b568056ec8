"""Tests for date, hour and geometry functions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from wardgrid.functions import geometry, times
from wardgrid.functions.codes import check_district
from wardgrid.functions.periods import (
    Period,
    check_day,
    check_month,
    shift_day,
    training_window,
)
from wardgrid.plans.patrol.maps import cell_corner_coordinates
from wardgrid.plans.population.windows import WOMEN_HISTORY, WOMEN_SCORING


def evaluate_expression(spark, expression, values):
    df = spark.createDataFrame([(value,) for value in values], "v string")
    return dict(df.select("v", expression).collect())


@pytest.mark.parametrize(
    "check, text",
    [
        *(
            (check_day, day)
            for day in ("20230631", "2023-07-01", "230701", "", None, 20230701)
        ),
        *((check_month, month) for month in ("202313", "20230701", None)),
        *((check_district, code) for code in ("6001", "60010001", "6001'", "60010\n")),
    ],
)
def test_rejects_malformed_arguments(check, text):
    with pytest.raises(ValueError):
        check(text)


def test_date_windows_handle_leap_years_and_year_boundaries():
    assert shift_day("20240331", months=-1) == "20240229"
    assert training_window("20240115") == Period("20231115", "20240114")
    assert training_window("20240115").months() == ["01", "11", "12"]
    assert WOMEN_SCORING.periods("20230701")[1] == Period("20220519", "20220630")
    assert WOMEN_HISTORY.periods("20240401")[:2] == [
        Period("20240201", "20240229"),
        Period("20230201", "20230228"),
    ]


def test_try_parse_date_accepts_only_valid_yyyymmdd(spark):
    # Intentionally malformed values.
    invalid = [
        "20230229",
        "20231301",
        "00000501",
        "2023-5-1",
        "20230501\n",
        " 20230501",
        "",
        None,
    ]
    invalid += ["+2023051", "-2023051", "202305011", "2023051", "2023051 ", "2023.501"]
    expected = {"20240229": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert evaluate_expression(spark, times.try_parse_date("v"), expected) == expected


def test_try_parse_hour_accepts_only_one_or_two_digits_up_to_23(spark):
    # Intentionally malformed values.
    invalid = ["24", "007", "-1", "+7", "7 ", "7\n", "٧", "", None]
    expected = {"7": 7, "07": 7, "00": 0, "23": 23, **dict.fromkeys(invalid)}
    assert evaluate_expression(spark, times.try_parse_hour("v"), expected) == expected


def test_align_year_to_period_handles_year_boundary(spark):
    aligned = times.align_year_to_period(training_window("20240115"), "v")
    expected = {"20191101": "20231101", "20211231": "20231231", "20220101": "20240101"}
    assert evaluate_expression(spark, aligned, expected) == expected


def test_epoch_hours_are_continuous_across_midnight_and_dst(spark):
    epoch_hour = times.to_epoch_hour(times.as_date("v"), F.lit(23)) + 3
    formatted = F.concat_ws(
        " ",
        times.epoch_hour_to_day(epoch_hour),
        times.format_hour(times.epoch_hour_to_hour(epoch_hour)),
    )
    expected = {
        "20230311": "20230312 02",
        "20231231": "20240101 02",
        "19691230": "19691231 02",
    }
    assert evaluate_expression(spark, formatted, expected) == expected


def test_projection_round_trip(spark):
    points_df = spark.createDataFrame(
        [(1e6, 2e6), (831233.9, 1781529.1), (1.3e6, 1.5e6)], ["x", "y"]
    )
    lon_lat_df = points_df.select("*", *geometry.to_degrees("x", "y")).toDF(
        "x", "y", "lo", "la"
    )
    actual = np.array(
        lon_lat_df.select("*", *geometry.to_projected_xy("lo", "la")).collect()
    )
    np.testing.assert_allclose(actual[0, 2:4], (127.5, 38), rtol=0, atol=1e-11)
    np.testing.assert_allclose(actual[:, 4:], actual[:, :2], rtol=0, atol=1e-5)


def test_cell_corners_match_reference_and_adjacent_cells(spark, town):
    corners = cell_corner_coordinates(spark, town).toPandas()
    expected = [
        brute_force.to_lon_lat(x, y) for x, y in zip(corners.x_crd, corners.y_crd)
    ]
    np.testing.assert_allclose(corners[["lo", "la"]], expected, rtol=0, atol=1e-9)
    by_vertex = corners.groupby([corners.x_crd.round(2), corners.y_crd.round(2)])
    assert by_vertex.size().max() == 4
    assert (by_vertex.lo.max() - by_vertex.lo.min()).max() < 1e-12
    cell = corners[corners.grid_id == corners.grid_id[0]].set_index("corner")[
        ["x_crd", "y_crd"]
    ]
    offsets = (cell - cell.loc["sw"]).loc[["se", "ne", "nw"]]
    np.testing.assert_allclose(offsets, [(50, 0), (50, 50), (0, 50)])


def test_point_within_edge_tolerance_maps_to_next_cell(spark):
    x = geometry.ORIGIN_X + 500 - 1e-6
    y = geometry.ORIGIN_Y + 500 - 1e-3
    position = geometry.cell_position(F.lit(x), F.lit(y))
    assert tuple(spark.range(1).select(*position.values()).first()) == (10, 9)
