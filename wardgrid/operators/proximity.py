"""Spatial joins, expressed as equi-joins."""

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import alias_columns, all_of, explode_rows
from wardgrid.functions.geometry import cell_position, unit_vector
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.nearest import Cost, nearest_sites
from wardgrid.operators.staging import stage
from wardgrid.session import task_count


def count_points_within(
    cells: DataFrame, points: DataFrame, metres: float, earth_metres: float
) -> DataFrame:
    """Count the points less than `metres` from each `grid_id` (great-circle) as `point_cnt`.

    Cells with no points in range are omitted. Both inputs hold degrees in `lo` and `la`. Space is
    bucketed into cubes twice as wide as the radius, so a point's search sphere overlaps eight
    cubes, and the grid limits the cells per cube. Points are pre-aggregated by position.
    """
    chord = 2 * math.sin(metres / earth_metres / 2)
    vector = unit_vector("lo", "la")
    cube_coords = {f"cube_{axis}": F.col(axis) / (2 * chord) for axis in vector}
    bucketed_cells = cells.select("grid_id", *alias_columns(vector)).select(
        "grid_id",
        *(F.col(axis).alias(f"cell_{axis}") for axis in vector),
        *(F.floor(coord).alias(cube) for cube, coord in cube_coords.items()),
    )
    min_cube = {cube: F.floor(coord - 0.5) for cube, coord in cube_coords.items()}
    candidate_cubes = explode_rows(
        {cube: min_cube[cube] + offset for cube, offset in zip(min_cube, offsets)}
        for offsets in product((0, 1), repeat=len(min_cube))
    )
    bucketed_points = (
        points.groupBy("lo", "la")
        .count()
        .repartition(task_count(points.sparkSession))
        .select("count", *alias_columns(vector))
        .select("*", candidate_cubes)
    )
    deltas = [F.col(axis) - F.col(f"cell_{axis}") for axis in vector]
    return (
        join_lookup(bucketed_points, bucketed_cells, list(cube_coords))
        .filter(sum(delta * delta for delta in deltas) < chord**2)
        .groupBy("grid_id")
        .agg(F.sum("count").alias("point_cnt"))
    )


def count_near_pairs(
    points: DataFrame, keys: Sequence[str], max_distances: Mapping[str, int]
) -> DataFrame:
    """Count unordered `pairs` of items with the same `keys`, grouped by distance along each axis.

    Each row represents `count` items. `max_distances` maps each integer axis to its inclusive
    distance limit. Items are pre-aggregated by position and self-joined on buckets about twice as
    wide as the limit, so the work per row is bounded regardless of point density.
    """
    bucketed = replicated = points.groupBy(*keys, *max_distances).agg(
        F.sum("count").alias("count")
    )
    for axis, limit in max_distances.items():
        width = 2 * limit + 1
        low, centre, high = (
            F.floor((F.col(axis) + offset) / width) for offset in (-limit, 0, limit)
        )
        bucketed = bucketed.withColumn(f"{axis}_box", centre)
        replicated = replicated.withColumn(
            f"{axis}_box", F.explode(F.sequence(low, high))
        )
    a, b = (F.struct(*(f"{alias}.{axis}" for axis in max_distances)) for alias in "ab")
    distances = {
        axis: F.abs(F.col(f"a.{axis}") - F.col(f"b.{axis}")) for axis in max_distances
    }
    colocated_pairs = F.when(a == b, F.expr("a.count * (a.count - 1) div 2"))
    return (
        bucketed.alias("a")
        .join(
            replicated.alias("b").hint("merge"),
            [*keys, *(f"{axis}_box" for axis in max_distances)],
        )
        .filter(
            (a <= b)
            & all_of(distances[axis] <= limit for axis, limit in max_distances.items())
        )
        .groupBy(*keys, *alias_columns(distances))
        .agg(
            F.sum(colocated_pairs.otherwise(F.expr("a.count * b.count"))).alias("pairs")
        )
    )


def sideways_cost(rows: Column, columns: Column) -> Column:
    """Return a move cost that favours east-west over north-south offsets."""
    return F.abs(rows) + columns * columns


def straight_cost(rows: Column, columns: Column) -> Column:
    """Return the squared Euclidean distance in cells, which favours the nearest cell."""
    return rows * rows + columns * columns


def snap_to_cells(
    points: DataFrame, cells: DataFrame, keys: Sequence[str], cost: Cost = sideways_cost
) -> DataFrame:
    """Snap each point (`centre_x`, `centre_y`) to a cell with the same `keys`.

    Adds `grid_id`, `moved`, `post_x` and `post_y`. Points already inside such a cell keep their
    position. Unmatched points move to the centre of the cell with the lowest `cost`, with ties
    broken by lowest ID. The search expands outwards from each point instead of scanning its area.
    """
    join_keys = [*keys, "row_no", "clm_no"]
    joined = stage(
        points.withColumns(cell_position("centre_x", "centre_y")).join(
            cells.select(*join_keys, "grid_id"), join_keys, "left"
        )
    )
    unmatched = joined.filter("grid_id IS NULL").select(*join_keys).distinct()
    sites = cells.select(*join_keys, "grid_id", "cnt_x_crd", "cnt_y_crd")
    nearest = nearest_sites(unmatched, sites, keys, cost)
    nearest = nearest.select(*join_keys, F.col("nearest").alias("_nearest"))
    output_cols = {
        "moved": F.isnull("grid_id"),
        "grid_id": F.coalesce("grid_id", "_nearest.grid_id"),
        "post_x": F.coalesce("_nearest.cnt_x_crd", "centre_x"),
        "post_y": F.coalesce("_nearest.cnt_y_crd", "centre_y"),
    }
    return (
        joined.join(nearest, join_keys, "left")
        .withColumns(output_cols)
        .drop("_nearest", "row_no", "clm_no")
    )
