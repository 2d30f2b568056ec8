"""Tests for camera placement against a greedy reference, patrol plan scaling and district requests."""

import random
from itertools import product

import pytest

from tests.support import collect_sorted
from wardgrid.plans.cameras.placement import camera_placement_plan, greedy_set_cover
from wardgrid.sources.reading import read
from wardgrid.sources.tables import LAND_LOTS

CELLS_SCHEMA = "gu_cd string, grid_id string, row_no int, clm_no int, need bigint"


def reference_greedy_plan(cells):
    plan = []
    for district in sorted({cell[0] for cell in cells}):
        sites = sorted(cell[1:] for cell in cells if cell[0] == district)
        demand = {(row, column): hours for _, row, column, hours in sites if hours}
        coverage = {
            grid_id: set(
                product(range(row - 2, row + 3), range(column - 2, column + 3))
            )
            for grid_id, row, column, _ in sites
        }
        total_demand, rank = sum(demand.values()), 0
        while demand:
            best_site = max(
                coverage,
                key=lambda grid_id: sum(
                    demand.get(pos, 0) for pos in coverage[grid_id]
                ),
            )
            covered = [demand.pop(pos) for pos in coverage[best_site] if pos in demand]
            rank += 1
            cumulative_share = (total_demand - sum(demand.values())) / total_demand
            plan.append(
                (
                    district,
                    rank,
                    best_site,
                    len(covered),
                    sum(covered),
                    cumulative_share,
                )
            )
    return plan


def test_tiled_set_cover_matches_greedy_reference(spark):
    rng = random.Random(0)
    demand_choices = {
        "varied": range(25),
        "tied": [3],
        "sparse": [0] * 9 + [1],
        "content": [0],
    }
    cells = [
        (district, f"{rng.random():.9f}", row, column, rng.choice(hours))
        for district, hours in demand_choices.items()
        for row, column in product(range(-5, 15), range(100, 118))
        if rng.random() < 0.8
    ]
    actual_df = greedy_set_cover(
        spark.createDataFrame(cells, CELLS_SCHEMA), tile_cells=8
    )
    assert collect_sorted(actual_df) == reference_greedy_plan(cells)
