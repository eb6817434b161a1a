"""Date arithmetic on DATE and TIMESTAMP_NTZ columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column


def to_date_or_null(value: ColumnOrName) -> Column:
    """Cast a timestamp, date or ISO string to a date, returning null for invalid strings such as ``0000-00-00``."""
    return as_column(value).try_cast("date")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(to_date_or_null(end), to_date_or_null(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of hours between two timestamps, with microsecond precision."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return seconds.cast("double") / 3600


def age_years(birth_date: ColumnOrName, as_of: ColumnOrName) -> Column:
    """Return age in whole years, truncated toward zero. A 29 February birthday falls on 1 March in non-leap years."""
    return ((_to_yyyymmdd(as_of) - _to_yyyymmdd(birth_date)) / 10_000).cast("int")


def _to_yyyymmdd(value: ColumnOrName) -> Column:
    date_col = to_date_or_null(value)
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Drop fractional seconds. Unlike ``date_trunc``, this preserves the TIMESTAMP_NTZ type."""
    timestamp = as_column(timestamp)
    return timestamp - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in exact ``YYYY-MM-DD`` format, from year 0001 onwards; otherwise return null."""
    text = as_column(text)
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_key(value: ColumnOrName) -> Column:
    """Return the ``YYYY-MM`` month key used by the cube."""
    return F.date_format(to_date_or_null(value), "yyyy-MM")


def year_of_month_key(key: ColumnOrName) -> Column:
    return F.substring_index(key, "-", 1)


def month_key_to_index(key: ColumnOrName) -> Column:
    """Convert a ``YYYY-MM`` key to months since January of year 0, for month arithmetic; null if the key is invalid."""
    key = as_column(key)
    month_index = (
        F.substring(key, 1, 4).try_cast("int") * 12
        + F.substring(key, 6, 2).try_cast("int")
        - 1
    )
    return F.when(key.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"), month_index)
