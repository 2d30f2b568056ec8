"""Camera inventory, coverage gaps and candidate sites for new cameras."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.functions.codes import is_urgent
from wardgrid.functions.columns import alias_columns
from wardgrid.functions.geometry import (
    CELL_SIZE_METRES,
    ORIGIN_LONGITUDE,
    cell_position,
    to_projected_xy,
)
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.nearest import nearest_sites
from wardgrid.operators.proximity import straight_cost
from wardgrid.operators.spreading import ring_kernel, spread_over_cells
from wardgrid.operators.staging import stage
from wardgrid.plans.cameras.factors import COVER_WEIGHTS, camera_cover
from wardgrid.sources.reading import DataSource, read, read_cells
from wardgrid.sources.tables import POLICE_REPORTS

# The projection is only applied within this many degrees of its central meridian.
PROJECTED_DEGREES = 30


def count_cameras(
    spark: SparkSession, data: DataSource, cameras: DataFrame
) -> DataFrame:
    """Return every cell with its previous camera count and its current count from `cameras`.

    Cameras (`camera_id`, `lo`, `la`) are deduplicated by ID within each cell. Those without an ID
    or a position on the grid are ignored.
    """
    in_bounds = (F.abs(F.col("lo") - ORIGIN_LONGITUDE) < PROJECTED_DEGREES) & (
        F.abs("la") < 90
    )
    counts = (
        cameras.filter(in_bounds)
        .select(
            "camera_id", *alias_columns(cell_position(*to_projected_xy("lo", "la")))
        )
        .groupBy("row_no", "clm_no")
        .agg(F.count_distinct("camera_id").cast("int").alias("cctv_co"))
    )
    return (
        read_cells(spark, data)
        .withColumnRenamed("cctv_co", "previous_cctv_co")
        .join(counts.hint("merge"), ["row_no", "clm_no"], "left")
        .select("grid_id", "gu_cd", "previous_cctv_co", "cctv_co")
        .fillna(0, ["cctv_co"])
    )


def nearest_camera_distance(spark: SparkSession, data: DataSource) -> DataFrame:
    """Find each cell's nearest cell with cameras in the same district, with no distance limit.

    Ties are broken by lowest ID. Cells in districts without cameras get nulls.
    """
    cells = read_cells(spark, data).select(
        "grid_id", "gu_cd", "row_no", "clm_no", "cctv_co"
    )
    camera_cells = cells.filter("cctv_co > 0")
    return nearest_sites(
        cells.drop("cctv_co"), camera_cells, ["gu_cd"], straight_cost
    ).select(
        *("grid_id", "gu_cd"),
        F.col("nearest.grid_id").alias("camera_grid_id"),
        (CELL_SIZE_METRES * F.sqrt("cost")).alias("distance_m"),
        F.col("nearest.cctv_co").alias("camera_cnt"),
    )


def unwatched_hotspots(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return cells with urgent calls and no camera coverage, ranked by call count per district.

    Ranks come from a histogram of the counts, which has far fewer rows than a district has cells.
    """
    hotspots = stage(
        _uncovered_urgent_calls(spark, data).select("grid_id", "gu_cd", "urgent_cnt")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("gu_cd").orderBy(F.desc("urgent_cnt"))
    )
    ranks = (
        hotspots.groupBy("gu_cd", "urgent_cnt")
        .count()
        .withColumn("hotspot_rank", 1 + running_count - F.col("count"))
    )
    ranked = join_lookup(hotspots, ranks, ["gu_cd", "urgent_cnt"])
    return ranked.select(*hotspots.columns, "hotspot_rank")


def camera_site_gains(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count the uncovered hotspots and urgent calls that a new camera in each cell would cover.

    `gain` weights these calls by coverage strength. The best site is often a cell with few calls
    of its own that lies between several hotspots.
    """
    join_keys = ["gu_cd", "row_no", "clm_no"]
    hotspots = _uncovered_urgent_calls(spark, data).select(*join_keys, "urgent_cnt")
    gains = (
        spread_over_cells(hotspots, ring_kernel(COVER_WEIGHTS))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("hotspot_cnt"),
            F.sum("urgent_cnt").alias("urgent_cnt"),
            (F.sum(F.col("urgent_cnt") * F.col("cell_weight")) / 10).alias("gain"),
        )
    )
    sites = gains.join(read_cells(spark, data), join_keys)
    return sites.select("grid_id", "gu_cd", "hotspot_cnt", "urgent_cnt", "gain")


def _uncovered_urgent_calls(spark: SparkSession, data: DataSource) -> DataFrame:
    urgent_counts = (
        read(spark, data, POLICE_REPORTS)
        .filter(is_urgent())
        .groupBy("mtr_no")
        .agg(F.count_distinct("rcp_no").alias("urgent_cnt"))
    )
    return camera_cover(spark, data).filter("cover = 0").join(urgent_counts, "mtr_no")
