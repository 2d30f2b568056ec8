"""Roll up cell-level rows to neighbourhoods and districts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEIGHBOURHOOD = "neighbourhood"
DISTRICT = "district"


def roll_up(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute `row_cnt`, `total` and `mean` of `value_col` per `keys` and area.

    `area_level` is 'neighbourhood' or, with a null `admd_cd`, 'district'. District totals are built
    from neighbourhood subtotals, so the input is scanned once and every row has equal weight.
    """
    district_keys = [*keys, "gu_cd"]
    neighbourhood_keys = [*district_keys, "admd_cd"]
    area_level = F.when(F.grouping("admd_cd") == 1, DISTRICT).otherwise(NEIGHBOURHOOD)
    return (
        df.groupBy(*neighbourhood_keys)
        .agg(F.count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .groupingSets([neighbourhood_keys, district_keys], *neighbourhood_keys)
        .agg(
            area_level.alias("area_level"),
            F.sum("_rows").alias("row_cnt"),
            F.sum("_sum").alias("total"),
            (F.sum("_sum") / F.sum("_rows")).alias("mean"),
        )
    )
