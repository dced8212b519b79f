"""Date keys and calendar arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel validity dates: the start of a record's first version and the end of its current version.
BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)

_SATURDAY = 5


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd key column to a date."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= _SATURDAY


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(date_col), "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indexes gives the difference in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)
