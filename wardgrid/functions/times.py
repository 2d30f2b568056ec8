"""Column expressions for dates and hours.

All times are local wall-clock times. They are represented as dates and integers, never as
timestamps, so results do not depend on the session time zone.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardgrid.functions.columns import ColumnOrName, any_of, as_column
from wardgrid.functions.periods import Period, parse_day

HOURS_PER_DAY = 24
NUM_PATROL_BANDS = 6


def as_date(day: ColumnOrName) -> Column:
    """Convert a yyyyMMdd string to a date, assuming it is well formed."""
    day_int = as_column(day).cast("int")
    return F.make_date(
        (day_int / 10000).cast("int"), (day_int / 100).cast("int") % 100, day_int % 100
    )


def try_parse_date(day: ColumnOrName) -> Column:
    """Parse a yyyyMMdd string, returning null unless it is eight digits forming a valid date."""
    day_int = as_column(day).try_cast("int")
    is_eight_digits = (day_int > 10000) & (
        F.lpad(day_int.cast("string"), 8, "0") == as_column(day)
    )
    iso_date = F.concat_ws(
        "-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)
    )
    return F.when(is_eight_digits, iso_date.try_cast("date"))


def try_parse_hour(hour: ColumnOrName) -> Column:
    """Parse an hour string, returning null unless it is one or two digits from 0 to 23."""
    hour_str = as_column(hour)
    return F.when(hour_str.rlike(r"\A([01]?[0-9]|2[0-3])\z"), hour_str.try_cast("int"))


def format_day(date: ColumnOrName) -> Column:
    """Format a date as yyyyMMdd."""
    day_int = F.year(date) * 10000 + F.month(date) * 100 + F.day(date)
    return F.lpad(day_int.cast("string"), 8, "0")


def format_hour(hour: ColumnOrName) -> Column:
    """Format an hour as two zero-padded digits."""
    return F.lpad(as_column(hour).cast("string"), 2, "0")


def month_of(day: ColumnOrName) -> Column:
    """Extract the yyyyMM month from a yyyyMMdd string."""
    return F.substring(day, 1, 6)


def matches_months_or_dates(day: ColumnOrName, patterns: Collection[str]) -> Column:
    """Return whether a day matches any of the given months (MM) or dates (MMdd), in any year.

    The exact predicate cannot be pushed down to a Parquet or JDBC scan, so it is combined with a
    looser one that can.
    """
    exact_match = any_of(
        F.substring(day, 5, len(pattern)) == pattern for pattern in patterns
    )
    return any_of(map(as_column(day).contains, patterns)) & exact_match


def weekday(day: ColumnOrName) -> Column:
    """Return the weekday of a yyyyMMdd string, with Monday = 0."""
    return F.weekday(as_date(day))


def to_epoch_hour(date: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return wall-clock hours since 1970, so that consecutive hours differ by one across midnight."""
    return F.unix_date(date) * HOURS_PER_DAY + as_column(hour)


def epoch_hour_to_date(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour to a date."""
    return F.date_from_unix_date(
        F.floor(as_column(epoch_hour) / HOURS_PER_DAY).cast("int")
    )


def epoch_hour_to_day(epoch_hour: ColumnOrName) -> Column:
    """Convert an epoch hour to a yyyyMMdd string."""
    return format_day(epoch_hour_to_date(epoch_hour))


def epoch_hour_to_hour(epoch_hour: ColumnOrName) -> Column:
    """Extract the hour of day from an epoch hour."""
    return F.pmod(as_column(epoch_hour), F.lit(HOURS_PER_DAY)).cast("int")


def split_epoch_hour(
    epoch_hour: ColumnOrName, prefix: str = "stdr"
) -> tuple[Column, Column]:
    """Split an epoch hour into day (`<prefix>_de`) and hour (`<prefix>_tm`) columns."""
    return epoch_hour_to_day(epoch_hour).alias(f"{prefix}_de"), epoch_hour_to_hour(
        epoch_hour
    ).alias(f"{prefix}_tm")


def align_year_to_period(period: Period, day: ColumnOrName) -> Column:
    """Replace the year of `day` so that it falls within the twelve months from the period's first month.

    The result is a string, and is not a valid date if 29 February maps to a non-leap year.
    """
    start_date = parse_day(period.first)
    is_next_year = F.substring(day, 5, 2) < f"{start_date.month:02}"
    year = F.when(is_next_year, f"{start_date.year + 1:04}").otherwise(
        f"{start_date.year:04}"
    )
    return F.concat(year, F.substring(day, 5, 4))


def explode_hours() -> Column:
    """Generate one row per hour from 0 to 23."""
    return F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))


def period_days_array(period: Period) -> Column:
    """Return the period's days as an array of yyyyMMdd strings."""
    return F.split(F.lit(" ".join(period.days())), " ")


def explode_days(period: Period) -> Column:
    """Generate one row per day in the period, as a yyyyMMdd string."""
    return F.explode(period_days_array(period))


def collect_by_hour(value_col: str, hour_col: str = "stdr_tm") -> Column:
    """Aggregate a day's values into a 24-element array, with null for missing hours."""
    hourly_exprs = ", ".join(
        f"max(if({hour_col} = {hour}, {value_col}, NULL))"
        for hour in range(HOURS_PER_DAY)
    )
    return F.expr(f"array({hourly_exprs})")


def count_distinct_days(day: ColumnOrName) -> Column:
    """Count distinct days, which must all fall within a 64-day window.

    Uses a 64-bit bitmask to avoid the extra shuffle of a distinct count.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.unix_date(as_date(day)), 64)
    )
    return F.bit_count(F.bit_or(day_bit)).cast("long")


def patrol_band(hour: ColumnOrName) -> Column:
    """Map an hour to its four-hour patrol band, 0 to 5."""
    return F.floor(
        as_column(hour).cast("int") / (HOURS_PER_DAY // NUM_PATROL_BANDS)
    ).cast("int")


def monitoring_shift(hour: ColumnOrName) -> Column:
    """Map an hour to its camera control room shift: '1' day, '2' evening, '3' night."""
    hour_int = as_column(hour).cast("int")
    return (
        F.when(hour_int.between(7, 14), "1")
        .when(hour_int.between(15, 20), "2")
        .otherwise("3")
    )
