"""High-water marks and delta filters for incremental loads.

A high-water mark is read once and used as a literal, so the filter is pushed down to the Parquet scan or the source
database. A missing mark always selects every row, including those with zero or negative ids.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import to_date_or_null

ID_WINDOW_WIDTH = 50_000


@dataclass(frozen=True)
class HighWaterMarks:
    """A table's row count, id range and latest change date. ``max_id`` and ``max_day`` may come from different rows."""

    row_count: int
    min_id: int | None
    max_id: int | None
    max_day: date | None


EMPTY_HIGH_WATER_MARKS = HighWaterMarks(0, None, None, None)


def numeric_id(key: str) -> Column:
    """Cast the id column to long. Some tables store ids as strings, where '9' would sort after '10'."""
    return F.col(key).cast("long")


def profile_table(
    df: DataFrame, key: str, changed_at_col: str | None = None
) -> DataFrame:
    """Return one row with the fields of ``HighWaterMarks``. An empty table has a count of 0 and null marks."""
    change_date = (
        to_date_or_null(changed_at_col) if changed_at_col else F.lit(None).cast("date")
    )
    return df.agg(
        row_count().alias("row_count"),
        F.min(numeric_id(key)).alias("min_id"),
        F.max(numeric_id(key)).alias("max_id"),
        F.max(change_date).alias("max_day"),
    )


def get_high_water_marks(
    df: DataFrame, key: str, changed_at_col: str | None = None
) -> HighWaterMarks:
    return HighWaterMarks(**profile_table(df, key, changed_at_col).first().asDict())


def delta_by_id(source: DataFrame, key: str, high_water_mark: int | None) -> DataFrame:
    """Return rows with an id above the high-water mark. Misses updates to older rows and late-arriving lower ids."""
    return (
        source
        if high_water_mark is None
        else source.filter(numeric_id(key) > high_water_mark)
    )


def delta_by_day_or_id(
    source: DataFrame,
    key: str,
    changed_at_col: str,
    marks: HighWaterMarks | None,
    include_max_day: bool = False,
) -> DataFrame:
    """Return rows changed after ``marks.max_day`` or with an id above ``marks.max_id``; all rows without a ``max_day``.

    Comparing dates misses changes made later on ``max_day`` itself. ``include_max_day`` reloads that day, which
    is safe if the rows are upserted.
    """
    if marks is None or marks.max_day is None:
        return source
    change_date = to_date_or_null(changed_at_col)
    is_recent = (
        change_date >= marks.max_day if include_max_day else change_date > marks.max_day
    )
    return source.filter(is_recent | (numeric_id(key) > marks.max_id))


def delta_since(
    source: DataFrame, changed_at_col: str, high_water_mark: datetime | None
) -> DataFrame:
    """Return rows changed strictly after a wall-clock time. Rows with a null timestamp don't count as changed."""
    if high_water_mark is None:
        return source
    # A datetime literal would be interpreted in the driver's time zone, so cast a string to the column's type instead.
    return source.filter(
        F.col(changed_at_col)
        > F.lit(high_water_mark.isoformat(" ")).cast(
            source.schema[changed_at_col].dataType
        )
    )


def window_start(key: str, first_id: int | None, width: int) -> Column:
    """Return the first id of each row's window, for windows of ``width`` ids aligned to ``first_id``."""
    require_positive_width(width)
    offset = F.pmod(
        F.pmod(numeric_id(key), F.lit(width)) - (first_id or 0) % width, F.lit(width)
    )
    return (numeric_id(key) - offset).alias("window_start")


def require_positive_width(width: int) -> None:
    if width < 1:
        raise ValueError(f"a range must be at least one id wide, not {width}")
