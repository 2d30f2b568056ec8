"""Tests for the generic operators on both the default and the skew-handling code path."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import TINY_LIMITS_CONF, assert_same_rows, collect_sorted, settings
from wardgrid.functions.geometry import ORIGIN_X, ORIGIN_Y
from wardgrid.operators import proximity
from wardgrid.operators.components import label_components
from wardgrid.operators.fallback import FeatureSet, compute_fallback_means
from wardgrid.operators.groups import Groups
from wardgrid.operators.joins import join_lookup, measure
from wardgrid.operators.ranking import add_row_numbers, rank_within_groups
from wardgrid.operators.scaling import MinMaxScale, rescale
from wardgrid.operators.spreading import ring_kernel

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_skewed_df(spark):
    """Build a DataFrame where half of the rows share one key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 = 0 THEN NULL ELSE id % 101 END AS key"
    )
    return spark.range(6_000, numPartitions=24).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, either_path, how):
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (5, "c"), (None, "d")], ["key", "v"]
    )
    assert_same_rows(
        join_lookup(make_skewed_df(spark), lookup_df, ["key"], how),
        make_skewed_df(spark).join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_when_lookup_is_too_large_to_broadcast(spark):
    lookup_df = spark.range(101).selectExpr("id AS key", "id AS value")
    with settings(spark, TINY_LIMITS_CONF | NO_COALESCE_CONF):
        joined_df = join_lookup(make_skewed_df(spark), lookup_df, ["key"], "left")
        partition_fractions = (
            joined_df.select(F.spark_partition_id())
            .toPandas()
            .value_counts(normalize=True)
        )
    assert partition_fractions.max() < 0.3


def test_hot_key_is_distributed_when_input_is_partitioned_by_key(spark):
    lookup_df = spark.range(101).selectExpr("id AS key", "id AS value")
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id % 101) AS key", "id")
    with settings(spark, TINY_LIMITS_CONF | NO_COALESCE_CONF):
        joined_df = join_lookup(df.repartition(8, "key"), lookup_df, ["key"], "left")
        partition_fractions = (
            joined_df.select(F.spark_partition_id())
            .toPandas()
            .value_counts(normalize=True)
        )
    assert partition_fractions.max() < 0.3


def test_size_estimate_includes_long_strings_and_arrays(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) a", "array_repeat(struct(id), 100) b"
    )
    assert measure(df).size > 10 * (1000 + 800)
    assert measure(df.where("false")).size == 0


def test_size_estimate_includes_long_binary_values(spark):
    df = spark.range(10).selectExpr("binary(repeat('x', 1000)) a", "array(a, a) b")
    assert measure(df).size > 10 * 3000


def test_rescale_handles_nulls_constant_groups_and_floating_point_error(spark):
    values = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 5.0),
        ("a", None),
        ("b", 0.3),
        ("b", 0.1 + 0.2),
    ]
    df = spark.createDataFrame(values, "g string, v double")
    scaled_df = rescale(
        df,
        ["g"],
        zero=MinMaxScale("v", 10, flat=0),
        null=MinMaxScale("v", 1, decimals=1),
    )
    assert [row[2:] for row in collect_sorted(scaled_df)] == [
        *((None, None), (0, 0), (2.5, 0.3), (10, 1)),
        *((0, None), (0, None)),
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500, numPartitions=5).selectExpr("id * 7 % 500 AS place")
    with settings(spark, NO_COALESCE_CONF):
        assert collect_sorted(add_row_numbers(df, ["place"], "n")) == [
            (n, n + 1) for n in range(500)
        ]
    assert add_row_numbers(df.where("false"), ["place"], "n").isEmpty()


def test_ties_share_a_rank(spark, either_path):
    df = spark.range(300).selectExpr(
        "id", "if(id < 290, 'hot', 'cool') g", "id * id % 7 AS v"
    )
    ranked = rank_within_groups(df, Groups.of(df, ["g"]), "v", "id").toPandas()
    assert len(ranked) == 300
    assert (ranked["rank"] == ranked.groupby("g").v.rank(method="min")).all()
    assert (ranked.group_size == ranked.groupby("g").v.transform("size")).all()


def test_means_fall_back_to_coarser_levels(spark):
    history = [
        ("n", "a", 1, 2.0, 1.0),
        ("n", "a", 1, 4.0, None),
        ("n", "a", 2, None, 7.0),
    ]
    targets = [("n", "a", 1), ("n", "a", 2), ("n", "b", 1), ("empty", "c", 1)]
    df = spark.createDataFrame(
        [(*row, True) for row in history]
        + [(*row, 99.0, 99.0, False) for row in targets],
        "area string, cell string, hour int, probe double, other double, is_history boolean",
    )
    feature_sets = {"found": FeatureSet(("probe", "other"), probe="probe")}
    actual_df = compute_fallback_means(
        df, Groups.of(df, ["cell"]), [("hour",), ()], "area", feature_sets
    )
    assert collect_sorted(actual_df, "cell", "hour", "found.*") == [
        ("a", 1, 1, 3.0, 1.0),
        ("a", 2, 2, 3.0, 4.0),
        ("b", 1, 3, 3.0, 4.0),
        ("c", 1, None, None, None),
    ]


def test_open_south_ring_kernel_omits_southern_offsets():
    full, open_south = (
        ring_kernel((10, 7, 4), open_south=flag) for flag in (False, True)
    )
    assert sorted(full.values()) == [4] * 16 + [7] * 8 + [10]
    assert set(full) - set(open_south) == {(0, -1), (-1, -2), (0, -2), (1, -2)}


def test_count_points_within_handles_antimeridian_and_pole(spark, either_path):
    rng = np.random.default_rng(1)
    centres = np.array([(126.0, 36.0), (180.0, 0.0), (10.0, 89.995)]).repeat(60, axis=0)
    cells, points = centres + rng.normal(0, 0.003, (2, *centres.shape))
    points[:, 0] = (points[:, 0] + 180) % 360 - 180
    points = np.vstack([points, points[:5], cells[:1], [(36.0, 126.0), (0.0, 0.0)]])
    within_radius = (
        brute_force.haversine_metres(*cells.T[:, :, None], *points.T, radius=6_371_000)
        < 505
    )
    actual_df = proximity.count_points_within(
        spark.createDataFrame(
            [(n, *cell) for n, cell in enumerate(cells.tolist())],
            ["grid_id", "lo", "la"],
        ),
        spark.createDataFrame(points.tolist(), ["lo", "la"]),
        metres=505,
        earth_metres=6_371_000,
    )
    assert collect_sorted(actual_df) == [
        (n, count) for n, count in enumerate(within_radius.sum(axis=1)) if count
    ]


@pytest.mark.parametrize(
    "cost, nearest",
    [(proximity.sideways_cost, "east"), (proximity.straight_cost, "north")],
)
def test_only_unmatched_points_snap_to_nearest_cell_in_their_area(spark, cost, nearest):
    def get_cell_centre(row, column):
        return ORIGIN_X + 50 * row + 25, ORIGIN_Y + 50 * column + 25

    positions = {"east": (3, 0), "west": (-3, 0), "north": (0, 2)}
    cells_df = spark.createDataFrame(
        [("own", name, *pos, *get_cell_centre(*pos)) for name, pos in positions.items()]
        + [("other", "foreign", 0, 0, *get_cell_centre(0, 0))],
        "area string, grid_id string, row_no int, clm_no int, cnt_x_crd double, cnt_y_crd double",
    )
    points = [("own", *get_cell_centre(-3.2, 0.1)), ("own", *get_cell_centre(0, 0))]
    points = spark.createDataFrame(points, ["area", "centre_x", "centre_y"])
    snapped_df = proximity.snap_to_cells(points, cells_df, ["area"], cost)
    assert collect_sorted(snapped_df, "moved", "grid_id", "post_x", "post_y") == [
        (False, "west", *get_cell_centre(-3.2, 0.1)),
        (True, nearest, *get_cell_centre(*positions[nearest])),
    ]


def test_connected_components_merge_across_all_block_sizes(spark, either_path):
    rng = random.Random(5)
    random_cells = {
        (rng.randrange(230, 280), rng.randrange(-25, 25)) for _ in range(1_100)
    }
    long_diagonal = {(3_900 + step, step) for step in range(700)}
    groups = {
        "a": random_cells | long_diagonal,
        "b": {(3_901, 0), (32_767, 32_767), (-32_768, 0)},
    }
    cells_df = spark.createDataFrame(
        [(g, *pos) for g, positions in groups.items() for pos in positions],
        "g string, row_no int, clm_no int",
    )
    labelled = label_components(cells_df, ["g"]).toPandas()
    for name, positions in groups.items():
        components = labelled[labelled.g == name].groupby("component")
        actual = {
            frozenset(zip(component.row_no, component.clm_no))
            for _, component in components
        }
        assert actual == brute_force.connected_components(positions)
