"""Full-table file exports for downstream systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators.incremental import ID_WINDOW_WIDTH, numeric_id, window_start
from civitally.operators.ordered import SlicedWindow, RowNumber
from civitally.operators.shaping import add_source_column, deduplicate_column_names
from civitally.operators.skew import JoinSide, join_spread
from civitally.plans.sync.driving_replica import LINEAGE_COLUMN, SOURCE_TABLE
from civitally.plans.systems import APPLICATION_KEY, get_current_owners
from civitally.sources.bulk_text import write_bulk_text
from civitally.sources.catalog import read_table
from civitally.sources.csv_staging import read_csv, write_csv
from civitally.sources.source import Source, as_source
from civitally.workspace import materialize, create_scratch_folder


def extract_id_windows(
    source: DataFrame | Source,
    landing_dir: str,
    key: str = "id",
    width: int = ID_WINDOW_WIDTH,
    first: int | None = None,
    last: int | None = None,
) -> DataFrame:
    """Write rows with ids from ``first`` to ``last`` to a new directory and return stats per non-empty id window.

    Omitted bounds are resolved before reading, so rows that arrive during the read are left for the next extract.
    """
    source = as_source(source)
    if first is None or last is None:
        watermarks = source.marks(key)
        first = watermarks.min_id if first is None else first
        last = watermarks.max_id if last is None else last
    window_start_col = window_start(key, first, width)
    extracted_df = source.between(key, first, last, width)
    extracted_df.write.parquet(landing_dir)

    landed_df = (
        extracted_df.sparkSession.read.schema(extracted_df.schema)
        .parquet(landing_dir)
        .select(window_start_col, numeric_id(key).alias("id"))
    )
    return landed_df.groupBy(
        "window_start", (F.col("window_start") + (width - 1)).alias("window_end")
    ).agg(
        row_count().alias("row_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def export_sorted(df: DataFrame, order_by: Sequence[str], path: str) -> DataFrame:
    """Write Parquet files that are sorted by ``order_by`` when read in path order, with row numbers in ``position``.

    A single shuffle both sorts and numbers the rows. Each slice is one file in a zero-padded partition directory,
    because Spark's own part numbers sort correctly only up to five digits. Returns the exported rows, read back.
    """
    window = SlicedWindow(df, [], order_by)
    numbered_df = window.scan(window.with_slices(df), position=RowNumber())
    partition_col = F.format_string("%010d", F.zeroifnull(window.slice_column)).alias(
        "part"
    )
    sorted_df = numbered_df.select(
        partition_col, "position", *df.columns
    ).sortWithinPartitions("part", "position")
    sorted_df.write.option("maxRecordsPerFile", 0).parquet(path, partitionBy="part")
    return df.sparkSession.read.schema(sorted_df.drop("part").schema).parquet(
        path, recursiveFileLookup=True
    )


def join_current_owners(applications: DataFrame, owners: DataFrame) -> DataFrame:
    """Left join applications to their vehicles' current owners, returning all application then all owner columns."""
    joined_df = join_spread(
        "vehicle_id",
        JoinSide(applications.select("vehicle_id", F.struct("*").alias("application"))),
        JoinSide(
            get_current_owners(owners).select(
                "vehicle_id", F.struct("*").alias("owner")
            ),
            "left",
        ),
    )
    return deduplicate_column_names(joined_df.select("application.*", "owner.*"))


def id_window_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full extract of the driving licences and return stats per id window."""
    return extract_id_windows(
        read_table(spark, data_dir, "driving_licenses"),
        create_scratch_folder(spark, "landing").path,
    )


def history_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status history sorted by application, for a loader that resumes by position."""
    histories = read_table(spark, data_dir, "application_histories")
    exported_df = export_sorted(
        histories,
        [*APPLICATION_KEY, "id"],
        create_scratch_folder(spark, "histories").path,
    )
    return exported_df.select(
        "position", "id", *APPLICATION_KEY, "status_id", "created_at"
    )


def joined_export_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vehicle applications to their current owners, write the result and read it back."""
    applications = read_table(spark, data_dir, "vehicle_applications")
    owners = read_table(spark, data_dir, "owners")
    return materialize(
        join_current_owners(applications, owners),
        create_scratch_folder(spark, "applications_owners"),
    ).frame


def csv_staging_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the hunting applications as CSV and read them back."""
    applications = read_table(spark, data_dir, "hunting_applications")
    path = create_scratch_folder(spark, "staging").path
    write_csv(applications, path)
    return read_csv(spark, path, applications.schema)


def bulk_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the driving licences as bulk-load files and return their lines, each ending in the source table name."""
    path = create_scratch_folder(spark, "bulk_text").path
    write_bulk_text(
        add_source_column(
            read_table(spark, data_dir, SOURCE_TABLE), LINEAGE_COLUMN, SOURCE_TABLE
        ),
        path,
    )
    return spark.read.text(path, lineSep="\n").toDF("line")
