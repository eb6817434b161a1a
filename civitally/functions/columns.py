"""Helpers for building column expressions.

Each ``Column`` method call costs several round trips to the JVM, so expressions repeated for every column of a wide
table are built as SQL strings, with column names escaped by ``quoted``.
"""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return the text as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def struct_of(names: Iterable[str]) -> Column:
    return F.expr(f"struct({sql_column_list(names)})")


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    return [expression.alias(name) for name, expression in expressions.items()]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.coalesce(*labels, F.lit(None).cast("string"))


def row_count() -> Column:
    return F.expr("count(*)")


def row_hash(names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in map(quoted, names))})"
    )
