"""Narrow transformations for projecting, renaming, cleaning and unioning DataFrames. None of them shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce
from itertools import chain, count
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    VarcharType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from civitally.functions.columns import ColumnOrName, as_column, quoted
from civitally.functions.text import (
    TYPES_TO_CANONICALIZE,
    canonicalize_value,
    contains_ignore_case,
)

SchemaLike = StructType | str

_parse_ddl = cache(StructType.fromDDL)


def to_struct_type(schema: SchemaLike) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


def to_dataframe_schema(schema: SchemaLike) -> StructType:
    """Return the schema without ``varchar`` lengths or ``not null`` constraints, which only tables declare."""
    return StructType(
        [
            StructField(
                field.name,
                (
                    StringType()
                    if isinstance(field.dataType, VarcharType)
                    else field.dataType
                ),
            )
            for field in to_struct_type(schema)
        ]
    )


def conform_to_schema(
    df: DataFrame,
    schema: SchemaLike,
    column_mapping: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema's names, order and types exactly.

    Each column comes from its entry in ``column_mapping``, falling back to the column of the same name and then to
    a typed null. Columns not in the schema are dropped.
    """
    target_schema = to_dataframe_schema(schema)
    if column_mapping:
        df = df.withColumns(
            {name: as_column(source) for name, source in column_mapping.items()}
        )
    if target_schema == to_dataframe_schema(df.schema):
        return df
    existing_cols = {name: quoted(name) for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({existing_cols.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in target_schema
        )
    )


def add_source_column(df: DataFrame, column: str, value: str) -> DataFrame:
    """Append a literal column that identifies the source of the rows."""
    return df.withColumn(column, F.lit(value))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_source(
    dfs: Mapping[str, DataFrame], column: str = "system_name"
) -> DataFrame:
    """Union DataFrames with the same columns, prepending a column with each row's source name. Keeps duplicates."""
    return union_all(
        df.select(F.lit(name).alias(column), "*") for name, df in dfs.items()
    )


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Make a join result writable by giving duplicate names (ignoring case) the first unused suffix: _2, _3, ..."""
    used_names: dict[str, str] = {}
    for name in df.columns:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names[unique_name.lower()] = unique_name
    return df.toDF(*used_names.values())


def normalize_nulls(
    df: DataFrame, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Replace empty strings and NaN with null, then fill nulls from ``defaults``. Whitespace is not trimmed."""
    select_exprs = []
    for field in df.schema:
        name = quoted(field.name)
        if isinstance(field.dataType, StringType):
            select_exprs.append(f"if({name} = '', NULL, {name}) AS {name}")
        elif isinstance(field.dataType, FloatType | DoubleType):
            select_exprs.append(f"if(isnan({name}), NULL, {name}) AS {name}")
        else:
            select_exprs.append(name)
    filled_cols = {
        name: F.coalesce(quoted(name), F.lit(default).cast(df.schema[name].dataType))
        for name, default in (defaults or {}).items()
    }
    return df.selectExpr(*select_exprs).withColumns(filled_cols)


def canonicalize_values(df: DataFrame) -> DataFrame:
    """Apply ``canonicalize_value`` to every column whose type needs it."""
    target_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, TYPES_TO_CANONICALIZE)
    ]
    return df.withColumns(
        {
            field.name: canonicalize_value(df[quoted(field.name)], field.dataType)
            for field in target_fields
        }
    )


def search_rows(df: DataFrame, column: str, search_terms: Sequence[str]) -> DataFrame:
    """Return each row once per distinct search term found in ``column``, adding the term as ``search_text``."""
    exploded_df = df.select(
        F.explode(F.lit(list(dict.fromkeys(search_terms))).cast("array<string>")).alias(
            "search_text"
        ),
        "*",
    )
    return exploded_df.where(contains_ignore_case(column, F.col("search_text")))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: SchemaLike
) -> DataFrame:
    """Create a small DataFrame of constant rows, such as the labels a report must always show.

    Passing the rows through Arrow embeds them in the plan, so Spark knows the row count and starts no Python workers.
    """
    df_schema = to_dataframe_schema(schema)
    records = [dict(zip(df_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(df_schema)), df_schema
    )


def create_empty_df(spark: SparkSession, schema: SchemaLike) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from joins and unions."""
    return create_literal_df(spark, [], schema).limit(0)
