"""Audits for errors in the vehicle fact table caused by its id high-water mark and its latest-history records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import first_matching_label, row_count
from civitally.operators.skew import join_parents
from civitally.plans.systems import VEHICLE, filter_by_system, paid_vouchers
from civitally.sources.catalog import ParquetTables, Tables

LAST_SYNC_DAY = date(2026, 1, 1)


def find_missed_payments(tables: Tables, sync_date: date) -> DataFrame:
    """Find payments made on or after ``sync_date`` whose application id is at or below the high-water mark.

    The high-water mark is the one left by a sync at the start of that day. ``application_loaded`` indicates whether
    an earlier payment already brought the application into the fact table.
    """
    payments = paid_vouchers(tables["vouchers"], VEHICLE)
    eligible_applications = (
        payments.groupBy("application_id")
        .agg((F.min("payment_date") < sync_date).alias("application_loaded"))
        .join(
            tables["vehicle_applications"].select("id").toDF("application_id"),
            "application_id",
            "left_semi",
        )
        .join(
            tables["application_history_latest"].select("application_id").distinct(),
            "application_id",
            "left_semi",
        )
    )
    high_water_mark = (
        eligible_applications.filter("application_loaded")
        .agg(F.max("application_id"))
        .scalar()
    )
    late_payments = payments.filter(F.col("payment_date") >= sync_date).select(
        F.col("id").alias("voucher_id"),
        "application_id",
        "payment_date",
        "total_amount",
    )
    missed_payments = join_parents(
        late_payments, eligible_applications, "application_id", "inner"
    ).filter(F.col("application_id") <= high_water_mark)
    return missed_payments.select(*late_payments.columns, "application_loaded")


def audit_latest_history_records(tables: Tables) -> DataFrame:
    """Find applications whose latest-history record is missing, duplicated or inconsistent with the full history."""
    recorded_updates = (
        tables["application_history_latest"]
        .groupBy("application_id")
        .agg(row_count().alias("note_rows"), F.max("updated_at").alias("noted_at"))
    )
    actual_updates = (
        filter_by_system(tables["application_histories"], VEHICLE)
        .groupBy("application_id")
        .agg(F.max("updated_at").alias("actual_at"))
    )
    record_count = F.zeroifnull("note_rows")
    recorded_at = F.col("noted_at")
    actual_at = F.col("actual_at")
    findings = {
        "missing": record_count == 0,
        "repeated": record_count > 1,
        "undated": recorded_at.isNull(),
        "no_history": actual_at.isNull(),
        "behind": recorded_at < actual_at,
        "ahead": recorded_at > actual_at,
    }
    return (
        tables["vehicle_applications"]
        .select(F.col("id").alias("application_id"))
        .join(recorded_updates, "application_id", "left")
        .join(actual_updates, "application_id", "left")
        .select(
            "application_id",
            first_matching_label(findings).alias("finding"),
            record_count.alias("note_rows"),
            recorded_at,
            actual_at,
        )
        .filter(F.col("finding").isNotNull())
    )


def vehicle_missed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late payments to backfill after the sync on ``LAST_SYNC_DAY``."""
    return find_missed_payments(ParquetTables(spark, data_dir), LAST_SYNC_DAY)


def history_latest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle applications whose latest-history record causes dropped, duplicated or misdated fact rows."""
    return audit_latest_history_records(ParquetTables(spark, data_dir))
