"""Fall back to the same date range in an earlier year when recent data has not been delivered."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardgrid.functions.columns import any_of
from wardgrid.functions.periods import Period, shift_day
from wardgrid.operators.joins import join_lookup, measure


@dataclass(frozen=True)
class Lookback:
    """A date window whose first and last day are (months, days) offsets before the run day."""

    name: str
    first: tuple[int, int]
    last: tuple[int, int] = (0, 1)
    years: int = 5

    def periods(self, run_day: str) -> list[Period]:
        """Return the window's date range for the run year and each earlier year, newest first."""
        offsets = (self.first, self.last)
        return [
            Period(
                *(
                    shift_day(run_day, -months - 12 * years_ago, -days)
                    for months, days in offsets
                )
            )
            for years_ago in range(self.years)
        ]


def in_any_period(periods: Sequence[Period], date_col: str = "stdr_de") -> Column:
    """Return whether the date falls in any period. Pushed down to the scan as range filters."""
    return any_of(period.holds(date_col) for period in periods)


def year_offset(periods: Sequence[Period], date_col: str = "stdr_de") -> Column:
    """Return the index of the period containing the date, or null if there is none."""
    return F.coalesce(
        *(F.when(period.holds(date_col), index) for index, period in enumerate(periods))
    )


def build_latest_period_filter(
    dates_df: DataFrame, keys: Sequence[str], periods: Sequence[Period]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that keeps each group's latest period with data in `dates_df`.

    A single aggregation covers all groups and years. The returned function expects rows already
    limited to `periods`, keeps those in their group's selected period and adds `year_offset`.
    """
    latest_date = F.max(F.col("stdr_de").cast("int")).cast("string").alias("stdr_de")
    latest_periods = measure(
        dates_df.filter(in_any_period(periods))
        .groupBy(*keys)
        .agg(latest_date)
        .select(*keys, year_offset(periods).alias("year_offset"))
        .withColumn(
            "_first", F.get(F.lit([period.first for period in periods]), "year_offset")
        )
    )
    return (
        lambda df: join_lookup(df, latest_periods, keys)
        .filter("stdr_de >= _first")
        .drop("_first")
    )
