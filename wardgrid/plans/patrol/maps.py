"""Map layers for visualising the indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.columns import explode_rows
from wardgrid.functions.geometry import CELL_SIZE_METRES, to_degrees
from wardgrid.functions.periods import RUN_DAY
from wardgrid.operators.components import label_components
from wardgrid.plans.patrol.cells import DANGER_BELOW, band_safety, compared
from wardgrid.sources.reading import DataSource, read_cells

# The (east, north) direction from a cell's centre to each corner.
CORNERS = {"sw": (-1, -1), "se": (1, -1), "ne": (1, 1), "nw": (-1, 1)}


def cell_corner_coordinates(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the four corners of every cell, in projected metres and in degrees."""
    half_size = CELL_SIZE_METRES / 2
    corners = explode_rows(
        {
            "corner": corner,
            "x_crd": F.col("cnt_x_crd") + half_size * east,
            "y_crd": F.col("cnt_y_crd") + half_size * north,
        }
        for corner, (east, north) in CORNERS.items()
    )
    lon, lat = to_degrees("x_crd", "y_crd")
    return (
        read_cells(spark, data)
        .select("grid_id", corners)
        .withColumns({"lo": lon, "la": lat})
    )


def danger_zones(
    spark: SparkSession, data: DataSource, run_day: str = RUN_DAY
) -> DataFrame:
    """Find connected components of cells below the danger threshold, per district and time band.

    Cells are adjacent if they share an edge or a corner. `zone_id` is the zone's lowest `grid_id`.
    """
    keys = ["gu_cd", "ptr_tmzn_cd"]
    unsafe_cells = band_safety(spark, data, run_day, "grid_id").filter(
        compared() < DANGER_BELOW
    )
    cells = read_cells(spark, data).select("grid_id", "gu_cd", "row_no", "clm_no")
    return (
        label_components(unsafe_cells.join(cells, "grid_id"), keys)
        .groupBy("component", *keys)
        .agg(
            F.min("grid_id").alias("zone_id"),
            F.count("*").alias("cell_cnt"),
            F.avg("safe_idex").alias("mean_safe_idex"),
            F.min("safe_idex").alias("min_safe_idex"),
        )
        .drop("component")
    )
