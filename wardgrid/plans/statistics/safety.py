"""Evaluation of the published safety index: backtesting, day-over-day changes and percentiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.codes import is_urgent
from wardgrid.functions.periods import RUN_DAY, shift_day
from wardgrid.functions.times import format_hour, patrol_band
from wardgrid.operators.groups import repartition_by_keys
from wardgrid.plans.patrol.cells import CAUTION_ONE_IN, DANGER_BELOW, compared
from wardgrid.sources.reading import DataSource, read, filter_valid_time_reports
from wardgrid.sources.tables import GRID_CELLS, POLICE_REPORTS, SAFETY_MART

INDEX_BANDS = 10
# Accuracy for `percentile_approx`: the relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000


def safety_index_backtest(spark: SparkSession, data: DataSource) -> DataFrame:
    """Compute the share of cell-hours with an actual call, per district and 10-point index band."""
    cell_hour_keys = ["grid_id", "stdr_de", "stdr_tm"]
    calls_df = (
        filter_valid_time_reports(read(spark, data, POLICE_REPORTS))
        .groupBy(
            "mtr_no",
            F.col("rcp_de").alias("stdr_de"),
            format_hour("stdr_tm").alias("stdr_tm"),
        )
        .agg(
            F.count("*").alias("report_cnt"),
            F.count_if(is_urgent()).alias("urgent_cnt"),
        )
        .join(read(spark, data, GRID_CELLS).select("mtr_no", "grid_id"), "mtr_no")
    )
    index_band = F.least(
        F.floor(compared() / (100 / INDEX_BANDS)), F.lit(INDEX_BANDS - 1)
    ).cast("int")
    return (
        read(spark, data, SAFETY_MART)
        .groupBy("gu_cd", *cell_hour_keys)
        .agg(F.avg("safe_idex").alias("safe_idex"))
        .join(calls_df, cell_hour_keys, "left")
        .groupBy("gu_cd", index_band.alias("index_band"))
        .agg(
            F.count("*").alias("cell_hours"),
            F.count("report_cnt").alias("hit_hours"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("report_cnt", "urgent_cnt")
            ),
        )
        .withColumn("hit_rate", F.col("hit_hours") / F.col("cell_hours"))
    )


def safety_day_over_day(
    spark: SparkSession, data: DataSource, run_day: str = RUN_DAY
) -> DataFrame:
    """Summarise cell-hour index changes from the previous day to `run_day`, per neighbourhood."""
    days = {"earlier": shift_day(run_day, days=-1), "later": run_day}
    pivot_aggs = (
        F.avg(F.when(F.col("stdr_de") == day, F.col("safe_idex"))).alias(name)
        for name, day in days.items()
    )
    abs_change = F.abs(F.col("later") - F.col("earlier"))
    became_unsafe = (compared("later") < DANGER_BELOW) & (
        compared("earlier") >= DANGER_BELOW
    )
    both_days_df = read(spark, data, SAFETY_MART).filter(
        F.col("stdr_de").isin(*days.values())
    )
    cell_hour_keys = "gu_cd", "admd_cd", "grid_id", "stdr_tm"
    return (
        repartition_by_keys(both_days_df, *cell_hour_keys)
        .groupBy(*cell_hour_keys)
        .agg(*pivot_aggs)
        .groupBy("gu_cd", "admd_cd")
        .agg(
            F.count(abs_change).alias("both_cnt"),
            F.count_if(F.isnull("earlier")).alias("new_cnt"),
            F.count_if(F.isnull("later")).alias("gone_cnt"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
            F.count_if(became_unsafe).alias("turned_unsafe_cnt"),
        )
    )


def approx_caution_thresholds(spark: SparkSession, data: DataSource) -> DataFrame:
    """Approximate the 10th percentile of the safety index per district, day and patrol band."""
    threshold = F.percentile_approx("safe_idex", 1 / CAUTION_ONE_IN, RANK_ACCURACY)
    return (
        read(spark, data, SAFETY_MART)
        .groupBy("gu_cd", "stdr_de", patrol_band("stdr_tm").alias("ptr_tmzn_cd"))
        .agg(F.count("*").alias("row_cnt"), threshold.alias("threshold"))
    )
