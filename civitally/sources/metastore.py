"""Table registration in Spark's catalog, so that the optimizer can use bucketing and statistics.

Each table version is a separate external table with one partition per folder. Creating or dropping one doesn't modify
any files. A view provides a stable name and is switched atomically from one version to the next.
"""

import re
import zlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from civitally.functions.columns import sql_column_list, quoted, sql_string_literal
from civitally.operators.shaping import create_literal_df
from civitally.session import run_together
from civitally.sources.files import Folder

STATISTICS_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, distinct_count bigint"
)

_PARTITION_COLUMN = "_folder"
_OWNERSHIP_MARKER = "registered by civitally"


def get_catalog_name(root: Folder) -> str:
    """Return a catalog name unique to this folder."""
    uri = root.uri
    return f"{re.sub('[^a-z0-9]+', '_', uri.rpartition('/')[2].lower())}_{zlib.crc32(uri.encode()):08x}"


def get_versioned_name(root: Folder, version: int) -> str:
    return f"{get_catalog_name(root)}_v{version}"


def register_version(
    root: Folder,
    version: int,
    schema: StructType,
    partition_paths: Sequence[str],
    bucket_clause: str = "",
) -> str:
    """Register this version of the table at ``root`` if it isn't registered yet, and return its catalog name.

    ``bucket_clause`` is the DDL that describes the files' bucketing. The previous version is kept for active readers.
    """
    spark = root.spark
    name = get_versioned_name(root, version)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({_PARTITION_COLUMN} int) {bucket_clause} COMMENT '{_OWNERSHIP_MARKER}' LOCATION {sql_string_literal(root.uri)}"
    )
    locations = (
        sql_string_literal(Folder(spark, path).uri) for path in partition_paths
    )
    if partitions := [
        f"PARTITION ({_PARTITION_COLUMN} = {index}) LOCATION {location}"
        for index, location in enumerate(locations)
    ]:
        spark.sql(
            f"ALTER TABLE {quoted(name)} ADD IF NOT EXISTS {' '.join(partitions)}"
        )
    if version > 2:
        spark.sql(
            f"DROP TABLE IF EXISTS {quoted(get_versioned_name(root, version - 2))}"
        )
    return name


def check_name_ownership(spark: SparkSession, name: str) -> None:
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).description != _OWNERSHIP_MARKER
    ):
        raise ValueError(f"the catalog already has another table named {name}")


def create_or_replace_view(
    spark: SparkSession, name: str, table: str, columns: Sequence[str]
) -> None:
    """Create or replace the view ``name`` over ``columns`` of ``table``. Raise if an unrelated object has that name."""
    check_name_ownership(spark, name)
    view = f"IDENTIFIER({sql_string_literal(name)})"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} COMMENT '{_OWNERSHIP_MARKER}' AS SELECT {sql_column_list(columns)} FROM {quoted(table)}"
    )


def analyze_table(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Recompute the statistics for a table and the given columns in a single scan."""
    spark.sql(
        f"ANALYZE TABLE {quoted(table)} COMPUTE STATISTICS FOR COLUMNS {sql_column_list(columns)}"
    )


def get_column_statistics(
    spark: SparkSession, table: str, columns: Sequence[str]
) -> DataFrame | None:
    """Return one ``STATISTICS_SCHEMA`` row per column, or None if the catalog has no statistics for the table."""

    def describe(column: str = "") -> dict[str, str]:
        return {
            row[0]: row[1]
            for row in spark.sql(
                f"DESCRIBE EXTENDED {quoted(table)} {column}"
            ).collect()
        }

    if not (
        spark.catalog.tableExists(table)
        and (
            row_count_match := re.search(
                r"(\d+) rows", describe().get("Statistics", "")
            )
        )
    ):
        return None
    column_stats = run_together(
        spark, *(partial(describe, quoted(column)) for column in columns)
    )
    rows = [
        (
            stats["col_name"],
            int(row_count_match[1]),
            int(stats["num_nulls"]),
            int(stats["distinct_count"]),
        )
        for stats in column_stats
    ]
    return create_literal_df(spark, rows, STATISTICS_SCHEMA)
