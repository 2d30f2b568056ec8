"""Area and urgency codes."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardgrid.functions.columns import ColumnOrName

# Urgency codes of emergency calls, from most to least urgent.
URGENCY_CODES = ("C0", "C1", "C2", "C3", "C4")
URGENT_CODES = URGENCY_CODES[:2]


def is_urgent() -> Column:
    """Return whether a report's urgency code exactly matches one of the two highest levels."""
    return F.col("incd_emr_cd").isin(*URGENT_CODES)


def district_code_of(neighbourhood: ColumnOrName = "admd_cd") -> Column:
    """Extract the district code, which is the five-character prefix of the neighbourhood code."""
    return F.substring(neighbourhood, 1, 5)


def check_district(district: str) -> str:
    """Validate and return a district code. Raises ValueError unless it is five digits."""
    if not isinstance(district, str) or not re.fullmatch("[0-9]{5}", district):
        raise ValueError(f"{district!r} is not a district code of five digits")
    return district
