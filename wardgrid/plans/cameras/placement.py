"""Installation order for new cameras, each of which covers all cells within a fixed radius.

The plan is a greedy set cover: always pick the site that covers the most remaining need. Sites are
not picked sequentially, though. A site that beats all competitors for every cell with need in its
radius will be picked with exactly that gain regardless of other picks, so all such sites are picked
in parallel, per tile. Gains never increase, so sorting the picks by gain restores the greedy order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.functions.periods import RUN_DAY
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.ranking import add_row_numbers
from wardgrid.operators.staging import stage, stage_with_metrics
from wardgrid.plans.cameras.efficiency import camera_efficiency_from_profile
from wardgrid.sources.reading import DataSource, read_cells

# A camera covers this many cells in each direction, within its district.
COVERAGE_RADIUS = 2
# Tiles overlap to include competing sites (two radii away) and the cells those cover (one more).
TILE_MARGIN = 3 * COVERAGE_RADIUS
AXES = ("row_no", "clm_no")
PICK_SCHEMA = """
    gu_cd string, grid_id string, row_no int, clm_no int, cell_cnt bigint, need_hours bigint
"""


def camera_placement_plan(
    spark: SparkSession, data: DataSource, run_day: str = RUN_DAY
) -> DataFrame:
    """Return the numbered sites per district that cover every cell-hour needing a camera."""
    hourly_efficiency = camera_efficiency_from_profile(spark, data, run_day)
    cell_needs = hourly_efficiency.groupBy("grid_id").agg(
        F.sum("need_cctv_co").alias("need")
    )
    cells = read_cells(spark, data).select("gu_cd", "grid_id", *AXES)
    return greedy_set_cover(
        cells.join(cell_needs, "grid_id", "left").fillna(0, ["need"])
    )


def greedy_set_cover(cells: DataFrame, tile_cells: int = 256) -> DataFrame:
    """Pick sites that cover all `need`, numbered by `pick_no`. Ties go to the lowest `grid_id`."""
    origins = cells.groupBy("gu_cd").agg(
        *(F.min(axis).alias(f"least_{axis}") for axis in AXES)
    )
    local_coords = ((F.col(axis) - F.col(f"least_{axis}")).alias(axis) for axis in AXES)
    cells, initial_metrics = stage_with_metrics(
        join_lookup(cells, origins, ["gu_cd"]).select(
            "gu_cd", "grid_id", *local_coords, "need"
        ),
        need=F.sum("need"),
    )
    remaining_need = initial_metrics["need"] or 0
    picks = None
    while True:
        new_picks, metrics = stage_with_metrics(
            _pick_tile_local_sites(cells, tile_cells), need=F.sum("need_hours")
        )
        picks = new_picks if picks is None else picks.union(new_picks)
        remaining_need -= metrics["need"] or 0
        if not remaining_need:
            return _rank_picks(picks)
        cells = stage(_update_remaining_need(cells, new_picks))


def _pick_tile_local_sites(cells: DataFrame, tile_size: int) -> DataFrame:
    """Pick the sites each tile can decide independently.

    Competing sites outside the tile are treated as not yet picked.
    """

    def pick_sites(key: tuple, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("grid_id", "descending")])
        coords = tuple(
            tile[a].to_numpy() - n.as_py() * tile_size + TILE_MARGIN
            for a, n in zip(AXES, key[1:])
        )
        need, score = np.zeros((2, coords[0].max() + 1, coords[1].max() + 1), np.int64)
        need[coords] = tile["need"].to_numpy()
        in_tile = np.all(
            [
                (TILE_MARGIN <= axis) & (axis < TILE_MARGIN + tile_size)
                for axis in coords
            ],
            axis=0,
        )
        counts, gains = np.zeros((2, len(tile)), np.int64)
        while True:
            gain = _reduce_neighbourhood(need, np.add)[coords]
            score[coords] = gain * len(tile) + np.arange(len(tile))
            best_score = _reduce_neighbourhood(
                _reduce_neighbourhood(score, np.maximum) * (need > 0), np.maximum
            )
            picked = in_tile & (gain > 0) & (score[coords] == best_score[coords])
            if not picked.any():
                break
            gains[picked], counts[picked] = (
                gain[picked],
                _reduce_neighbourhood(np.sign(need), np.add)[coords][picked],
            )
            site_mask = np.zeros_like(need)
            site_mask[coords] = picked
            need[_reduce_neighbourhood(site_mask, np.maximum) > 0] = 0
        result = tile.select(["gu_cd", "grid_id", *AXES]).append_column(
            "cell_cnt", pa.array(counts)
        )
        return result.append_column("need_hours", pa.array(gains)).filter(gains > 0)

    for axis in AXES:
        first, last = (
            F.floor((F.col(axis) + offset) / tile_size)
            for offset in (-TILE_MARGIN, TILE_MARGIN)
        )
        tile_indices = F.sequence(F.greatest(first, F.lit(0)), last)
        cells = cells.withColumn(f"tile_{axis}", F.explode(tile_indices))
    return cells.groupBy("gu_cd", *(f"tile_{a}" for a in AXES)).applyInArrow(
        pick_sites, PICK_SCHEMA
    )


def _reduce_neighbourhood(values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
    """Compute the sliding-window sum or maximum within the coverage radius of each position."""
    for _ in AXES:
        padded = np.pad(values, [(COVERAGE_RADIUS, COVERAGE_RADIUS), (0, 0)])
        values = reducer.reduce(
            [padded[n : n + len(values)] for n in range(2 * COVERAGE_RADIUS + 1)]
        ).T
    return values


def _update_remaining_need(cells: DataFrame, picks: DataFrame) -> DataFrame:
    covered = picks.select("gu_cd", *AXES, F.lit(0).alias("left"))
    for axis in AXES:
        covered_range = F.sequence(
            F.col(axis) - COVERAGE_RADIUS, F.col(axis) + COVERAGE_RADIUS
        )
        covered = covered.withColumn(axis, F.explode(covered_range))
    joined = cells.join(covered.distinct(), ["gu_cd", *AXES], "left")
    return joined.withColumn("need", F.coalesce("left", "need")).drop("left")


def _rank_picks(picks: DataFrame) -> DataFrame:
    """Number each district's picks by descending gain and add the cumulative `covered_share`.

    Running totals are computed over the few distinct gains, so no task sorts a whole district.
    """
    order_cols = ["gu_cd", "lack", "grid_id"]
    numbered = add_row_numbers(
        picks.withColumn("lack", -F.col("need_hours")), order_cols, "serial"
    )
    district_window = Window.partitionBy("gu_cd")
    tie_stats = (
        numbered.groupBy("gu_cd", "lack")
        .agg(F.min("serial").alias("tie_start"), F.sum("need_hours").alias("tied"))
        .withColumn("start", F.min("tie_start").over(district_window))
        .withColumn(
            "before",
            F.sum("tied").over(district_window.orderBy("lack")) - F.col("tied"),
        )
        .withColumn("whole", F.sum("tied").over(district_window))
    )
    return join_lookup(numbered, tie_stats, ["gu_cd", "lack"]).selectExpr(
        "gu_cd",
        "int(serial - start + 1) AS pick_no",
        *("grid_id", "cell_cnt", "need_hours"),
        "(before + (serial - tie_start + 1) * need_hours) / whole AS covered_share",
    )
