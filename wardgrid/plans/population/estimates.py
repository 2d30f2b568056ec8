"""Approximate summaries of the full population history, using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.times import month_of
from wardgrid.sources.reading import DataSource, read
from wardgrid.sources.tables import FLOATING_POP

# 2^13 HyperLogLog registers estimate a distinct count with a standard error of 1.1%.
SKETCH_BITS = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def approx_active_cells(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the distinct cells in each district's feed per day, per month and overall ('all').

    Only the daily sketches are built from rows; longer periods merge the daily sketches.
    """
    periods = F.array("stdr_de", month_of("stdr_de"), F.lit("all"))
    # Union the sketch with itself so the estimate is independent of row order and reproducible.
    estimate = F.hll_sketch_estimate(F.hll_union("cells", "cells"))
    return (
        read(spark, data, FLOATING_POP)
        .filter("gu_cd IS NOT NULL AND grid_id IS NOT NULL")
        .groupBy("stdr_de", "gu_cd")
        .agg(
            F.count("*").alias("row_cnt"),
            F.hll_sketch_agg(F.xxhash64("grid_id"), SKETCH_BITS).alias("cells"),
        )
        .withColumn("period", F.explode(periods))
        .groupBy("gu_cd", "period")
        .agg(F.sum("row_cnt").alias("row_cnt"), F.hll_union_agg("cells").alias("cells"))
        .select("gu_cd", "period", "row_cnt", estimate.alias("cell_estimate"))
    )


def approx_flow_quantiles(spark: SparkSession, data: DataSource) -> DataFrame:
    """Estimate the p50, p90 and p99 of cell population counts per district and hour of day."""
    quantiles = F.percentile_approx("fpop_co", list(QUANTILES.values()), RANK_ACCURACY)
    return (
        read(spark, data, FLOATING_POP)
        .filter("gu_cd IS NOT NULL AND fpop_co IS NOT NULL")
        .groupBy("gu_cd", "stdr_tm")
        .agg(
            F.count("*").alias("row_cnt"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
