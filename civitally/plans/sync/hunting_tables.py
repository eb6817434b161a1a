"""Build both hunting tables from a single copy of their sources, bucketed by application id.

The history and the snapshot join the same three tables on the application id. With a bucketed copy, each row is
shuffled once when it is first stored and never in later builds.
"""

import logging
from collections import ChainMap
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import first_matching_label, row_count
from civitally.functions.dates import to_date_or_null
from civitally.operators.incremental import get_high_water_marks
from civitally.operators.shaping import conform_to_schema
from civitally.plans.sync import hunting_snapshot
from civitally.plans.sync.hunting_history import ID, build_paid_history
from civitally.plans.systems import HUNTING, REPORT_DATE, filter_by_system
from civitally.session import run_together
from civitally.sources.bucketed import BucketedCopy
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import get_source
from civitally.workspace import Materialized, materialize, create_scratch_folder

log = logging.getLogger(__name__)

FINDINGS = UNPAID, AMOUNT, DAY, AGREE = ("unpaid", "amount", "day", "agree")

_APPLICATIONS = hunting_snapshot.APPLICATIONS
_KEYS = {_APPLICATIONS: "id", "application_histories": ID, "vouchers": ID}


def copy_hunting_sources(
    tables: Tables, bucketed_copy: BucketedCopy, force_full: bool = False
) -> None:
    """Append each table's rows above its id high-water mark. Updates and deletes require ``force_full``."""

    def read_new_rows(name: str, after_id: int | None) -> DataFrame:
        df = get_source(tables, name).above("id", after_id)
        return df if name == _APPLICATIONS else filter_by_system(df, HUNTING)

    with bucketed_copy.exclusive():
        if force_full or not bucketed_copy.exists():
            bucketed_copy.store(
                {name: read_new_rows(name, None) for name in _KEYS}, _KEYS
            )
        else:
            bucketed_copy.append(
                {
                    name: read_new_rows(
                        name,
                        get_high_water_marks(bucketed_copy.read(name), "id").max_id,
                    )
                    for name in _KEYS
                }
            )


def build_history_and_snapshot_rows(
    bucketed_copy: BucketedCopy, lookups: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Return the paid history and snapshot DataFrames. Neither plan shuffles the bucketed rows."""
    lookup_tables = {"lookups": lookups}
    history_df = bucketed_copy.build(
        lambda tables: build_paid_history(ChainMap(lookup_tables, tables), as_of)
    )
    snapshot_df = bucketed_copy.build(
        lambda tables: hunting_snapshot.build_snapshot(ChainMap(lookup_tables, tables))
    )
    return history_df, conform_to_schema(snapshot_df, hunting_snapshot.SNAPSHOT_SCHEMA)


def build_hunting_tables(
    bucketed_copy: BucketedCopy,
    lookups: DataFrame,
    history: Destination,
    snapshot: Destination,
    as_of: date,
) -> Materialized:
    """Overwrite both tables and return their ``crosscheck``, with application counts per finding in ``measures``."""
    id_range = get_high_water_marks(bucketed_copy.read(_APPLICATIONS), "id")
    history.expect_ids(ID, id_range)
    snapshot.expect_ids(ID, id_range)
    history_df, snapshot_df = build_history_and_snapshot_rows(
        bucketed_copy, lookups, as_of
    )
    run_together(
        bucketed_copy.spark,
        lambda: history.replace(history_df),
        lambda: snapshot.replace(snapshot_df),
    )
    finding_counts = {
        finding: F.count_if(F.col("finding") == finding) for finding in FINDINGS
    }
    comparison = materialize(
        crosscheck(history.read(), snapshot.read()), **finding_counts
    )
    log.info("%s against %s: %s", history.name, snapshot.name, comparison.measures)
    return comparison


def crosscheck(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare each application's last update date and amount across both tables, adding the first matching ``finding``.

    The snapshot uses the history row and voucher with the highest id, paid or not. The history covers every day, but
    only paid vouchers.
    """
    history_summary = history.groupBy(ID).agg(
        row_count().alias("history_rows"),
        F.max("status_update_date").alias("history_update_date"),
        F.max("total_amount").alias("history_amount"),
    )
    snapshot_summary = snapshot.select(
        ID,
        to_date_or_null("status_update_date").alias("snapshot_update_date"),
        F.col("total_amount").alias("snapshot_amount"),
    )
    conditions = {
        UNPAID: F.expr("history_rows = 0"),
        AMOUNT: F.expr("NOT snapshot_amount <=> history_amount"),
        DAY: F.expr("NOT snapshot_update_date <=> history_update_date"),
        AGREE: F.lit(True),
    }
    joined = snapshot_summary.join(history_summary, ID, "left").fillna(
        {"history_rows": 0}
    )
    return joined.withColumn("finding", first_matching_label(conditions))


def hunting_tables_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hunting history and snapshot from a bucketed copy and report where they disagree."""
    tables = ParquetTables(spark, data_dir)
    bucketed_copy = BucketedCopy(
        spark, create_scratch_folder(spark, "hunting_sources").path
    )
    copy_hunting_sources(tables, bucketed_copy)
    history, snapshot = (
        ParquetTable.in_workspace(spark, name)
        for name in ("hunting_history", "hunting_snapshot")
    )
    return build_hunting_tables(
        bucketed_copy, tables["lookups"], history, snapshot, REPORT_DATE
    ).frame
