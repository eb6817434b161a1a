"""Revenue reports based on paid vouchers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import month_key
from civitally.functions.money import money_sum
from civitally.functions.text import lower_case
from civitally.operators.skew import join_parents
from civitally.plans.systems import (
    VEHICLE,
    get_current_owners,
    filter_by_system,
    paid_vouchers,
)
from civitally.sources.catalog import ParquetTables, Tables, read_table


def receipts_by_mode(vouchers_df: DataFrame) -> DataFrame:
    """Aggregate paid vouchers by system, month and payment mode, with each mode's share of monthly revenue."""
    # Pre-aggregate by raw date and mode so that only a few rows need formatting.
    daily_df = (
        paid_vouchers(vouchers_df)
        .groupBy("source_db", "payment_date", "payment_mode")
        .agg(
            row_count().alias("paid_vouchers"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    normalized_mode = F.when(
        F.col("payment_mode") != "", lower_case("payment_mode")
    ).otherwise("unknown")
    monthly_df = daily_df.groupBy(
        "source_db",
        month_key("payment_date").alias("ym"),
        normalized_mode.alias("payment_mode"),
    ).agg(
        F.sum("paid_vouchers").alias("paid_vouchers"),
        money_sum("revenue").alias("revenue"),
    )
    monthly_total = F.sum("revenue").over(Window.partitionBy("source_db", "ym"))
    return monthly_df.withColumn(
        "share",
        F.try_divide(F.col("revenue").cast("double"), monthly_total.cast("double")),
    )


def compare_actual_and_fact_revenue(tables: Tables) -> DataFrame:
    """Compare vehicle revenue per service, counting each voucher once, with the total the fact table would give.

    The fact table is never built: each voucher's join fan-out is computed from the application's counts of notes,
    history rows and owners.
    """

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        return df.groupBy(key).agg(row_count().alias(count_column))

    key = "application_id"
    paid_by_application = paid_vouchers(tables["vouchers"], VEHICLE).groupBy(key)
    applications_df = join_parents(
        tables["vehicle_applications"].select(
            F.col("id").alias(key), "service_id", "vehicle_id"
        ),
        count_by_key(get_current_owners(tables["owners"]), "vehicle_id", "owners"),
        "vehicle_id",
    )
    fan_out = (
        F.zeroifnull("notes")
        * F.greatest("steps", F.lit(1))
        * F.greatest("owners", F.lit(1))
    )
    return (
        applications_df.join(
            paid_by_application.agg(
                row_count().alias("vouchers"),
                money_sum("total_amount").alias("revenue"),
            ),
            key,
        )
        .join(
            count_by_key(tables["application_history_latest"], key, "notes"),
            key,
            "left",
        )
        .join(
            count_by_key(
                filter_by_system(tables["application_histories"], VEHICLE), key, "steps"
            ),
            key,
            "left",
        )
        .groupBy("service_id")
        .agg(
            F.sum("vouchers").alias("paid_vouchers"),
            money_sum("revenue").alias("true_revenue"),
            F.sum(F.col("vouchers") * fan_out).alias("fact_rows"),
            F.sum(F.col("revenue") * fan_out)
            .cast("decimal(38,2)")
            .alias("fact_revenue"),
        )
    )


def revenue_by_payment_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly receipts of the vehicle and hunting systems by payment mode."""
    return receipts_by_mode(read_table(spark, data_dir, "vouchers"))


def revenue_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much summing the vehicle fact table would overstate each service's revenue."""
    return compare_actual_and_fact_revenue(ParquetTables(spark, data_dir))
