"""The licensing summary: counts, fees and processing days per district, licence type and status."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import days_between
from civitally.functions.money import money_sum, rounded_ratio
from civitally.operators.shaping import conform_to_schema
from civitally.plans.systems import REPORT_DATE
from civitally.sources.catalog import MissingSourceError, Tables, read_table
from civitally.sources.csv_staging import read_csv, write_csv
from civitally.sources.destination import Destination, MergeCounts
from civitally.sources.files import Folder
from civitally.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

# A licence table is recognised by one of these words in its name.
TABLE_NAME_HINTS = ("license", "arms")
DEFAULT_TABLE = "driving_licenses"

GROUP_COLUMNS = ["district_name", "license_type", "status"]
DATE_COLUMNS = ["applied_date", "issued_date"]
SUMMARY_SCHEMA = """
    district_name string, license_type string, status string, total_licenses bigint,
    total_fees_collected decimal(25,2), avg_processing_days decimal(12,2), report_date date
"""


@dataclass(frozen=True)
class SummaryReport:
    table: str
    is_fallback: bool
    staged_at: str
    groups: MergeCounts


class SummaryNotLoadedError(RuntimeError):
    """Raised when the summary was staged but failed to load. The files at ``staged_at`` can be delivered instead."""

    def __init__(self, staged_at: str, cause: Exception):
        super().__init__(
            f"the summary is staged at {staged_at}, but couldn't be loaded: {cause}"
        )
        self.staged_at = staged_at


def choose_license_table(
    table_names: Iterable[str], default: str = DEFAULT_TABLE
) -> str:
    return min(
        (
            name
            for name in table_names
            if any(hint in name.lower() for hint in TABLE_NAME_HINTS)
        ),
        default=default,
    )


def summarize_licenses(licenses: DataFrame, report_date: date) -> DataFrame:
    """Aggregate all rows, including duplicates. If either date column is missing, return only counts and fees."""
    if missing_columns := [
        name
        for name in [*GROUP_COLUMNS, "licensing_fee"]
        if name not in licenses.columns
    ]:
        raise MissingSourceError(
            f"the licence table can't be summarised without {missing_columns}"
        )
    aggregations = [
        row_count().alias("total_licenses"),
        money_sum("licensing_fee").alias("total_fees_collected"),
    ]
    if set(DATE_COLUMNS) <= set(licenses.columns):
        processing_days = days_between(*DATE_COLUMNS)
        avg_days = F.zeroifnull(
            rounded_ratio(F.sum(processing_days), F.count(processing_days), places=2)
        ).cast("decimal(12,2)")
        aggregations += [
            avg_days.alias("avg_processing_days"),
            F.lit(report_date).alias("report_date"),
        ]
    return licenses.groupBy(*GROUP_COLUMNS).agg(*aggregations)


def export_licensing_summary(
    tables: Tables,
    destination: Destination,
    staging_dir: str,
    report_date: date,
    table_name: str | None = None,
) -> SummaryReport:
    """Summarise a licence table, stage the result as CSV under ``staging_dir`` and upsert it into the destination.

    If ``table_name`` is omitted, the licence table is chosen by name from ``tables``.
    """
    table_name = table_name or choose_license_table(tables)
    summary = summarize_licenses(tables[table_name], report_date)
    is_fallback = "avg_processing_days" not in summary.columns
    if is_fallback:
        log.warning(
            "%s lacks %s, so the summary falls back to counts and fees",
            table_name,
            " or ".join(DATE_COLUMNS),
        )

    staging_path = (
        Folder(destination.spark, staging_dir)
        .fresh(f"licensing_summary_{report_date}")
        .path
    )
    write_csv(summary, staging_path)
    staged_df = read_csv(destination.spark, staging_path, summary.schema)
    try:
        merge_counts = destination.upsert(
            conform_to_schema(staged_df, SUMMARY_SCHEMA).fillna(
                {"avg_processing_days": 0}
            ),
            GROUP_COLUMNS,
        )
    except Exception as error:
        raise SummaryNotLoadedError(staging_path, error) from error
    log.info(
        "%s: %d groups inserted, %d updated",
        destination.name,
        merge_counts.inserted,
        merge_counts.matched,
    )
    return SummaryReport(table_name, is_fallback, staging_path, merge_counts)


def licensing_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the driving licence summary into a new table and return its contents."""
    driving_tables = {DEFAULT_TABLE: read_table(spark, data_dir, DEFAULT_TABLE)}
    destination = ParquetTable.in_workspace(spark, "licensing_summary")
    export_licensing_summary(
        driving_tables, destination, destination.folder.path_of("staging"), REPORT_DATE
    )
    return destination.read()
