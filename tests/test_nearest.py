"""Tests for ring search and near-pair counts against a brute-force reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_sorted
from wardgrid.operators.proximity import count_near_pairs, sideways_cost, straight_cost

POINT_SCHEMA = "area string, row_no int, clm_no int"
REFERENCE_COSTS = {
    straight_cost: lambda row_offset, col_offset: row_offset**2 + col_offset**2,
    sideways_cost: lambda row_offset, col_offset: abs(row_offset) + col_offset**2,
}


def test_counts_near_pairs_without_materializing_them(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), rng.randrange(-9, 9), rng.randrange(9), rng.randrange(1, 4))
        for _ in range(150)
    ]
    points = [row[:3] for row in rows for _ in range(row[3])]
    pairs = combinations(points, 2)
    offsets = (
        (area1, abs(x1 - x2), abs(y1 - y2))
        for (area1, x1, y1), (area2, x2, y2) in pairs
        if area1 == area2
    )
    expected = Counter(
        offset for offset in offsets if offset[1] <= 3 and offset[2] <= 1
    )
    large_count = 1_000_000_000
    points_df = spark.createDataFrame(
        [*rows, ("c", 0, 0, large_count)], f"{POINT_SCHEMA}, count bigint"
    )
    actual = collect_sorted(
        count_near_pairs(points_df, ["area"], {"row_no": 3, "clm_no": 1})
    )
    assert actual.pop() == ("c", 0, 0, large_count * (large_count - 1) // 2)
    assert {row[:3]: row[3] for row in actual} == expected
