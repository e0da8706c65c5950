"""Parsing and formatting of booking dates, which are exported as month/day/year."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    month,
    replace,
    rlike,
    substring,
    substring_index,
    when,
)

MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def parse_booking_date(col: Column | str) -> Column:
    """Parse a strict M/D/YYYY string, returning null for malformed or invalid dates.

    Casting the reordered string doesn't depend on the session's time zone, locale or parser policy.
    """
    month_day = replace(substring_index(col, "/", 2), lit("/"), lit("-"))
    year_month_day = concat(substring(col, -4, 4), lit("-"), month_day)
    return when(rlike(col, lit(MONTH_DAY_YEAR)), year_month_day.try_cast("date"))


def month_label(date_col: Column | str) -> Column:
    """Format a date as YYYY-MM."""
    return substring(date_col, 1, 7)


def month_name(date_col: Column | str) -> Column:
    """Return the short English month name, avoiding the per-row formatter in `F.monthname`."""
    return get(lit(MONTH_NAMES), month(date_col) - 1)
