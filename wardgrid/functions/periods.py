"""Date arithmetic for job arguments. Days are always yyyyMMdd strings."""

import calendar
import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column

from wardgrid.functions.columns import ColumnOrName, as_column

# Default days: a monthly run, and the first day scored after it.
RUN_DAY = "20230701"
SCORING_DAY = "20230702"
# Baseline year whose population counts represent a typical year.
BASE_YEAR = 2022


def parse_day(day: str) -> date:
    """Parse a yyyyMMdd string. Raises ValueError unless it is a valid date in that format."""
    error_message = f"{day!r} is not a real day in the form yyyyMMdd"
    if not isinstance(day, str) or not re.fullmatch("[0-9]{8}", day):
        raise ValueError(error_message)
    try:
        return date(int(day[:4]), int(day[4:6]), int(day[6:]))
    except ValueError:
        raise ValueError(error_message) from None


def check_day(day: str) -> str:
    """Validate and return a day. Raises ValueError unless it is a valid yyyyMMdd date."""
    parse_day(day)
    return day


def check_month(month: str) -> str:
    """Validate and return a month. Raises ValueError unless it is a valid yyyyMM month."""
    if not isinstance(month, str) or not re.fullmatch("[0-9]{4}(0[1-9]|1[0-2])", month):
        raise ValueError(f"{month!r} is not a month in the form yyyyMM")
    return month


def shift_day(day: str, months: int = 0, days: int = 0) -> str:
    """Shift a day by whole months, clamping to the end of a shorter month, and then by days."""
    start = parse_day(day)
    year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
    month_length = calendar.monthrange(year, month + 1)[1]
    shifted = date(year, month + 1, min(start.day, month_length)) + timedelta(days)
    return shifted.isoformat().replace("-", "")


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: str
    last: str

    def holds(self, day: ColumnOrName = "stdr_de") -> Column:
        """Return a range predicate on a string column that can be pushed down to the scan."""
        return as_column(day).between(self.first, self.last)

    def days(self) -> list[str]:
        num_days = (parse_day(self.last) - parse_day(self.first)).days + 1
        return [shift_day(self.first, days=offset) for offset in range(num_days)]

    def months(self) -> list[str]:
        """Return the two-digit months that the period overlaps."""
        return sorted({day[4:6] for day in self.days()})

    def months_in(self, year: int) -> list["Period"]:
        """Return a full-month period in `year` for each month that this period overlaps."""
        month_starts = [f"{year:04}{month}01" for month in self.months()]
        return [
            Period(start, shift_day(start, months=1, days=-1)) for start in month_starts
        ]


def training_window(run_day: str) -> Period:
    """Return the monthly run's training period: the two months before the run day."""
    return Period(shift_day(run_day, months=-2), shift_day(run_day, days=-1))
