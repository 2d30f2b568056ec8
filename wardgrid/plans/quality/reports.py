"""Validate raw emergency reports, without trimming or case-folding any values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardgrid.functions.codes import URGENCY_CODES, district_code_of
from wardgrid.functions.times import try_parse_date, try_parse_hour
from wardgrid.operators.joins import join_lookup
from wardgrid.sources.reading import DataSource, read
from wardgrid.sources.tables import GRID_CELLS, POLICE_REPORTS


def time_rejection_reason() -> Column:
    """Return the rejection reason for an unparseable date or hour, or null if both are valid."""
    return _first_failed_check(
        {
            "bad_day": try_parse_date("rcp_de").isNotNull(),
            "bad_hour": try_parse_hour("rcp_tm").isNotNull(),
        }
    )


def validate_reports(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every report with its first rejection `reason`, which is null for valid reports."""
    cells = read(spark, data, GRID_CELLS).select(
        "mtr_no", F.col("admd_cd").alias("cell_admd_cd")
    )
    other_reason = _first_failed_check(
        {
            "no_cell": F.col("mtr_no") != "",
            "unknown_cell": F.isnotnull("cell_admd_cd"),
            "wrong_district": F.col("gu_cd") == district_code_of("cell_admd_cd"),
            "wrong_neighbourhood": F.col("admd_cd") == F.col("cell_admd_cd"),
            "bad_urgency": F.col("incd_emr_cd").isin(*URGENCY_CODES),
        }
    )
    joined = join_lookup(read(spark, data, POLICE_REPORTS), cells, ["mtr_no"], "left")
    reason = F.coalesce(time_rejection_reason(), other_reason)
    return joined.select(*POLICE_REPORTS.columns, reason.alias("reason"))


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null."""
    return F.coalesce(
        *(F.when(~is_valid.eqNullSafe(True), name) for name, is_valid in checks.items())
    )
