"""Deduplicate rows by key. Null keys are treated as equal.

These functions use aggregations rather than window functions: each task pre-aggregates its own rows, so a heavily
duplicated key shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import (
    sql_column_list,
    alias_columns,
    quoted,
    row_count,
)


class DuplicateKeyError(ValueError):
    """Raised when keys that must be unique are duplicated and there is no rule for choosing a row."""


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the last full row for each key by ``order_by``, with any ``aggregates`` computed over the key's rows.

    Without ``order_by``, rows are ordered by their non-key columns, so the result never depends on input order.
    """
    return _deduplicate("max_by", df, keys, order_by, aggregates)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Like ``keep_last``, but return the first row for each key. Nulls sort first."""
    return _deduplicate("min_by", df, keys, order_by, aggregates)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their row count in ``copies``."""
    return (
        df.groupBy(*keys).agg(row_count().alias("copies")).filter(F.col("copies") > 1)
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    if duplicate := find_duplicate_keys(df, keys).first():
        raise DuplicateKeyError(
            f"the source holds a key more than once: {duplicate.asDict()}"
        )


def _deduplicate(
    agg_func: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_row = F.expr(
        f"{agg_func}(struct({sql_column_list(value_columns)}), struct({sql_column_list(order_by or value_columns)})) AS _row"
    )
    select_exprs = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return (
        df.groupBy(*keys)
        .agg(selected_row, *alias_columns(aggregates))
        .selectExpr(*select_exprs, *aggregates)
    )
