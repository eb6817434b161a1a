"""Null-safe joins and upserts as pure functions. Null keys are treated as equal, and merges never delete rows.

Spark does not enforce key uniqueness, so deduplicate a delta to one row per key first (see ``dedup``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import quoted, struct_of


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Only the left side's key columns are kept."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
        )
    )
    return df.join(other.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key exists in ``other``."""
    return null_safe_join(df, other.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key does not exist in ``other``."""
    return null_safe_join(df, other.select(*keys), keys, "left_anti")


def upsert(
    target: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
) -> DataFrame:
    """Insert delta rows with new keys and overwrite target rows with matching keys, even with null values.

    If ``update`` is given, only those columns are overwritten in matched rows.
    """
    if update is not None:
        delta = restrict_update_columns(target, delta, keys, update)
    return null_safe_anti_join(target, delta, keys).unionByName(delta)


def restrict_update_columns(
    target: DataFrame, delta: DataFrame, keys: Sequence[str], update: Sequence[str]
) -> DataFrame:
    """Return the delta with matched rows' columns outside ``update`` reset to the target's values."""
    preserved_columns = [
        name for name in target.columns if name not in keys and name not in update
    ]
    select_exprs = [
        (
            f"if(_stored IS NULL, {column}, _stored.{column}) AS {column}"
            if name in preserved_columns
            else column
        )
        for name, column in zip(delta.columns, map(quoted, delta.columns), strict=True)
    ]
    existing_df = target.select(*keys, struct_of(preserved_columns).alias("_stored"))
    return null_safe_join(delta, existing_df, keys, "left").selectExpr(*select_exprs)
