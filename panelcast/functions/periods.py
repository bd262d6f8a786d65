"""Calendar periods. Rows are grouped by date or number, and labelled only after aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_label(date: Column | str) -> Column:
    return F.date_format(date, "yyyy-MM")


def month_and_day(date: Column | str) -> Column:
    """Return a year-independent sort key for a date, such as 531 for 31 May."""
    return F.month(date) * 100 + F.dayofmonth(date)


def days_between_inclusive(start: Column | str, end: Column | str) -> Column:
    """Count the calendar days from ``start`` to ``end``, inclusive."""
    return (F.datediff(end, start) + 1).cast("long")
