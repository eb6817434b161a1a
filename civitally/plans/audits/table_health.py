"""Row counts, high-water marks, column statistics and hot keys of the synced tables."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators.incremental import profile_table
from civitally.operators.shaping import union_with_source
from civitally.plans.systems import HUNTING, VEHICLE, filter_by_system
from civitally.sources.catalog import Tables, read_table
from civitally.sources.parquet_table import ParquetTable

SYNCED_TABLES = """
    arms_applications arms_mirror driving_licenses vehicle_applications hunting_applications application_histories
    vouchers owners
""".split()

# Candidate columns for a row's last-modified timestamp, in order of preference.
CHANGE_TIMESTAMP_COLUMNS = ("updated_at", "created_at", "application_created_at")

HOT_KEY_SHARE = 0.01


def get_table_high_water_marks(tables: Tables, key: str = "id") -> DataFrame:
    """Return each table's row count, id range and latest change date. Null high-water marks call for a full load."""
    profiles = {
        name: profile_table(
            table,
            key,
            next(
                (
                    column
                    for column in CHANGE_TIMESTAMP_COLUMNS
                    if column in table.columns
                ),
                None,
            ),
        )
        for name, table in tables.items()
    }
    return union_with_source(profiles, "table_name")


def find_hot_keys(
    key_dfs: Mapping[str, DataFrame], min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the keys that account for roughly ``min_share`` or more of each single-column DataFrame's non-null rows.

    A fixed-size sketch per task avoids shuffling every distinct key. Its error is well below 25% of ``min_share``,
    so a threshold of 75% reports every key above ``min_share`` and none below half of it.
    """
    keys = union_with_source(
        {kind: df.toDF("key") for kind, df in key_dfs.items()}, "kind"
    ).dropna()
    threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        "key",
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(50 / min_share)),
    )
    return (
        keys.groupBy("kind")
        .agg(top_k.alias("top"), row_count().alias("total_rows"))
        .select(
            "kind", F.inline("top").alias("key_value", "row_estimate"), "total_rows"
        )
        .filter(F.col("row_estimate") >= threshold * F.col("total_rows"))
    )


def source_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water marks from which incremental syncs of the eight id-keyed tables would resume."""
    return get_table_high_water_marks(
        {name: read_table(spark, data_dir, name) for name in SYNCED_TABLES}
    )


def refresh_column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and analyse the driving extracts as ``stored_driving_licenses``, and return the table's statistics."""
    table = ParquetTable.in_workspace(
        spark, "driving_licenses", read_table(spark, data_dir, "driving_licenses")
    )
    table.refresh_statistics(catalog_name="stored_driving_licenses")
    return table.statistics()


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot application ids in both status histories, and the accounts with the most vehicle applications."""
    histories = read_table(spark, data_dir, "application_histories")
    return find_hot_keys(
        {
            "vehicle_history": filter_by_system(histories, VEHICLE).select(
                "application_id"
            ),
            "hunting_history": filter_by_system(histories, HUNTING).select(
                "application_id"
            ),
            "vehicle_account": read_table(
                spark, data_dir, "vehicle_applications"
            ).select("user_id"),
        }
    )
