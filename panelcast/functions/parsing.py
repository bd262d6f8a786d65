"""Strict parsing of cell text. Malformed dates and numbers become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import as_column

# Spark's casts also accept strings such as '2025-03', '1d' and 'NaN', so validate against these patterns first.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Excel serial dates for 1970-01-01 in both date systems, and for the nonexistent 1900-02-29,
# which the 1900 system treats as a valid date.
_UNIX_EPOCH_1900 = 25569
_UNIX_EPOCH_1904 = 24107
_EXCEL_LEAP_BUG_SERIAL = 60
_LAST_UNIX_DAY = 2932896  # 9999-12-31


def parse_iso_date(column: Column | str) -> Column:
    """Parse a valid yyyy-mm-dd date, ignoring surrounding spaces."""
    text = F.trim(column)
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def parse_date(column: Column | str) -> Column:
    """Parse a valid day/month/yyyy or yyyy-mm-dd date, ignoring surrounding spaces."""
    text = F.trim(column)
    day = F.substring_index(text, "/", 1)
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    reordered = F.concat_ws("-", year, month, day)
    return (
        F.when(text.rlike(_DAY_FIRST_DATE), reordered)
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )


def parse_number(column: Column | str) -> Column:
    """Parse a finite decimal number in ASCII digits, with optional sign and exponent."""
    text = F.trim(column)
    number = F.when(text.rlike(_DECIMAL_NUMBER), text).try_cast("double")
    # Null out infinities with array_remove, because a conditional would parse the text twice.
    return F.get(
        F.array_remove(F.array_remove(F.array(number), math.inf), -math.inf), 0
    )


def serial_to_date(serial: Column, is_1904: Column) -> Column:
    """Convert an Excel serial number to a date, dropping the fractional time of day."""
    day = F.floor(
        F.when(serial.between(0, _LAST_UNIX_DAY + _UNIX_EPOCH_1900 + 1), serial)
    )
    unix_day = (
        F.when(is_1904, day - _UNIX_EPOCH_1904)
        .when(day > _EXCEL_LEAP_BUG_SERIAL, day - _UNIX_EPOCH_1900)
        .when(day.between(1, _EXCEL_LEAP_BUG_SERIAL - 1), day + 1 - _UNIX_EPOCH_1900)
    )
    return F.date_from_unix_date(
        F.when(unix_day <= _LAST_UNIX_DAY, unix_day).cast("int")
    )


def empty_to_null(column: Column | str) -> Column:
    text = as_column(column)
    return F.when(text != "", text)
