"""Knox test for space-time clustering (near repeats) of emergency calls.

The test provides the evidence for spreading hazard to nearby cells and hours. Only near pairs are
counted directly, using cell-hour aggregates rather than individual calls. Far pair counts are
derived by subtraction.
"""

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardgrid.functions.columns import explode_rows
from wardgrid.operators.joins import join_lookup
from wardgrid.operators.proximity import count_near_pairs
from wardgrid.operators.staging import stage
from wardgrid.sources.reading import (
    DataSource,
    read,
    read_cells,
    filter_valid_time_reports,
)
from wardgrid.sources.tables import POLICE_REPORTS

# Distances at or above these thresholds (in cell rings and hours) are pooled into a "far" bucket.
FAR_RING = 4
FAR_HOURS = 3


def report_near_repeats(spark: SparkSession, data: DataSource) -> DataFrame:
    """Count call pairs by `ring` and `hour_gap` for each district with at least two calls.

    `expected_cnt` is the expected `pair_cnt` if location and time were independent, and
    `pair_ratio` is observed over expected. Duplicate reports of the same call are counted once.
    """
    calls_df = stage(_count_calls_per_cell_hour(spark, data), "calls per cell-hour")
    space_limits = dict.fromkeys(("row_no", "clm_no"), FAR_RING - 1)
    time_limits = {"hour_no": FAR_HOURS - 1}
    ring = F.greatest("row_no", "clm_no")
    hour_gap = F.col("hour_no")
    total_pairs_df = calls_df.groupBy("gu_cd").agg(
        F.expr("sum(count) * (sum(count) - 1) div 2 AS pairs")
    )
    zero_counts = explode_rows(
        {"ring": ring_bucket, "hour_gap": gap_bucket, "pairs": 0}
        for ring_bucket, gap_bucket in product(
            range(FAR_RING + 1), range(FAR_HOURS + 1)
        )
    )
    adjustment_dfs = [
        total_pairs_df.select("gu_cd", zero_counts),
        _far_class_adjustments(total_pairs_df, None, None),
        _far_class_adjustments(
            count_near_pairs(calls_df, ["gu_cd"], space_limits), ring, None
        ),
        _far_class_adjustments(
            count_near_pairs(calls_df, ["gu_cd"], time_limits), None, hour_gap
        ),
        _far_class_adjustments(
            count_near_pairs(calls_df, ["gu_cd"], space_limits | time_limits),
            ring,
            hour_gap,
        ),
    ]

    def sum_pairs_by(*keys: str) -> Column:
        return F.sum("pair_cnt").over(Window.partitionBy("gu_cd", *keys)).cast("double")

    expected_count = F.try_divide(
        sum_pairs_by("ring") * sum_pairs_by("hour_gap"), sum_pairs_by()
    )
    return (
        reduce(DataFrame.unionByName, adjustment_dfs)
        .repartition("gu_cd")
        .groupBy("gu_cd", "ring", "hour_gap")
        .agg(F.sum("pairs").alias("pair_cnt"))
        .withColumn("expected_cnt", expected_count)
        .filter("expected_cnt IS NOT NULL")
        .withColumn("pair_ratio", F.try_divide("pair_cnt", "expected_cnt"))
    )


def _count_calls_per_cell_hour(spark: SparkSession, data: DataSource) -> DataFrame:
    cell_keys = ["mtr_no", "gu_cd"]
    call_counts_df = (
        filter_valid_time_reports(read(spark, data, POLICE_REPORTS))
        .groupBy(*cell_keys, "hour_no")
        .agg(F.count_distinct("rcp_no").alias("count"))
    )
    return join_lookup(
        call_counts_df,
        read_cells(spark, data).select(*cell_keys, "row_no", "clm_no"),
        cell_keys,
    )


def _far_class_adjustments(
    pair_counts_df: DataFrame, ring: Column | None, hour_gap: Column | None
) -> DataFrame:
    """Return signed counts that move `pairs` from the far bucket to their near bucket.

    This is inclusion-exclusion over both dimensions. A dimension passed as None stays far.
    """

    def get_signed_buckets(
        near_bucket: Column | None, far_bucket: int
    ) -> list[tuple[Column | int, int]]:
        return (
            [(far_bucket, 1)]
            if near_bucket is None
            else [(near_bucket, 1), (far_bucket, -1)]
        )

    adjustments = explode_rows(
        {
            "ring": ring_bucket,
            "hour_gap": gap_bucket,
            "pairs": F.col("pairs") * (ring_sign * gap_sign),
        }
        for (ring_bucket, ring_sign), (gap_bucket, gap_sign) in product(
            get_signed_buckets(ring, FAR_RING), get_signed_buckets(hour_gap, FAR_HOURS)
        )
    )
    return pair_counts_df.select("gu_cd", adjustments)
