"""Billing exception reports: duplicate payments and unpaid vouchers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import first_matching_label, row_count
from civitally.functions.dates import days_between
from civitally.functions.money import has_status, money_sum
from civitally.operators.skew import join_parents
from civitally.plans.systems import APPLICATION_KEY, REPORT_DATE, paid_vouchers
from civitally.sources.catalog import read_table


def find_duplicate_payments(vouchers_df: DataFrame) -> DataFrame:
    """Return every payment of a charge after the first. A charge is keyed by application, amount and fee type.

    Each payment is joined only to the charge's first payment, which avoids a pairwise self-join.
    """
    payments_df = (
        paid_vouchers(vouchers_df)
        .filter(F.col("application_id").isNotNull() & (F.col("total_amount") > 0))
        .select(
            F.struct(*APPLICATION_KEY, "total_amount", "payment_nature").alias(
                "charge"
            ),
            "id",
            "payment_date",
        )
    )
    duplicate_charges_df = (
        payments_df.groupBy("charge")
        .agg(
            F.min(F.struct("payment_date", "id")).alias("first"),
            row_count().alias("payments"),
        )
        .filter(F.col("payments") > 1)
    )
    return (
        join_parents(payments_df, duplicate_charges_df, "charge", "inner")
        .filter(F.col("id") != F.col("first.id"))
        .select(
            F.col("id").alias("voucher_id"),
            "charge.source_db",
            "charge.application_id",
            "charge.total_amount",
            F.col("first.id").alias("first_voucher_id"),
            days_between("first.payment_date", "payment_date").alias("days_after"),
        )
    )


def build_unpaid_aging(vouchers_df: DataFrame, as_of: date) -> DataFrame:
    """Return the unpaid voucher count and amount due per system and aging bucket (days since billing)."""
    age_days = days_between("created_at", F.lit(as_of))
    age_bands = {
        "unknown": age_days.isNull(),
        "0-30": age_days <= 30,
        "31-90": age_days <= 90,
        "91-365": age_days <= 365,
        "366+": age_days > 365,
    }
    return (
        vouchers_df.filter(has_status("voucher_payment_status", "unpaid"))
        .groupBy("source_db", first_matching_label(age_bands).alias("age_band"))
        .agg(
            row_count().alias("unpaid_vouchers"),
            money_sum("total_amount").alias("amount_due"),
        )
    )


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fees that were paid more than once."""
    return find_duplicate_payments(read_table(spark, data_dir, "vouchers"))


def unpaid_voucher_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outstanding amounts by aging bucket as of the report date."""
    return build_unpaid_aging(read_table(spark, data_dir, "vouchers"), REPORT_DATE)
