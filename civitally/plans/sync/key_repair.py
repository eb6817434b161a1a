"""Deduplicate a stored table on its business key."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column, row_count
from civitally.functions.dates import to_date_or_null
from civitally.operators.dedup import keep_first, find_duplicate_keys
from civitally.plans.systems import APPLICATION_KEY
from civitally.sources.catalog import table_path
from civitally.sources.destination import Destination, DestinationError
from civitally.sources.parquet_table import ParquetTable
from civitally.workspace import materialize

log = logging.getLogger(__name__)


def deduplicate_table(
    table: Destination, keys: Sequence[ColumnOrName], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``. Return those rows, each with its count of ``removed`` duplicates."""
    key_columns = {f"_key_{index}": as_column(key) for index, key in enumerate(keys)}
    key_names = list(key_columns)
    first_rows = keep_first(
        table.read().withColumns(key_columns),
        key_names,
        order_by,
        removed=row_count() - 1,
    )
    deduplicated = materialize(first_rows.drop(*key_names), removed=F.sum("removed"))
    if deduplicated.measures["removed"]:
        table.replace(deduplicated.frame.drop("removed"))
        log.warning(
            "%s: removed %d rows that repeated a key",
            table.name,
            deduplicated.measures["removed"],
        )
        if not find_duplicate_keys(
            table.read().withColumns(key_columns), key_names
        ).isEmpty():
            raise DestinationError(
                f"{table.name} still holds a key twice; is something else writing to it?"
            )
    return deduplicated.frame


def history_duplicate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stored copy of the status history, keeping the first row per application, status and day."""
    table = ParquetTable.in_workspace(spark, "histories").adopt(
        table_path(data_dir, "application_histories")
    )
    return deduplicate_table(
        table, [*APPLICATION_KEY, "status_id", to_date_or_null("updated_at")], ["id"]
    )
