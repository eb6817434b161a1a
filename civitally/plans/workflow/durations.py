"""Application processing times, using each system's own definition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.functions.dates import days_between, hours_between
from civitally.operators.statistics import exact_day_quantiles
from civitally.plans.systems import arms_district, get_latest_licenses
from civitally.sources.catalog import read_table

# Maps each arms application stage to the timestamp column that records when it was reached.
ARMS_STAGES = {
    "paid": "payment_paid_at",
    "assigned": "dc_assigned_datetime",
    "approved": "dc_approved_datetime",
    "printed": "print_completed_at",
    "dispatched": "print_dispatched_at",
    "received": "print_card_received_at",
}

WAIT_PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def compute_processing_days(
    applications: DataFrame, latest_history: DataFrame
) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of days from submission to the latest history update."""
    last_updates = latest_history.groupBy(F.col("application_id").alias("id")).agg(
        F.max("updated_at").alias("last_moved_at")
    )
    durations = applications.join(last_updates, "id", "left").withColumn(
        "days", days_between("created_at", "last_moved_at")
    )
    quantiles = exact_day_quantiles(
        durations,
        ["district_id", "service_id"],
        "days",
        {"median_days": 50, "p90_days": 90},
    )
    return quantiles.withColumnRenamed("rows", "applications")


def compute_stage_funnel(arms: DataFrame) -> DataFrame:
    """Count the applications with a timestamp for each stage, per district, with their mean hours since submission.

    Stage timestamps earlier than the submission are counted as ``out_of_order`` and excluded from the mean.
    """

    def summarize_stage(stage: str, timestamp_column: str) -> Column:
        hours = hours_between("application_created_at", timestamp_column)
        return F.struct(
            F.lit(stage).alias("stage"),
            F.count(timestamp_column).alias("reached"),
            (F.count(timestamp_column) / row_count()).alias("share"),
            F.count_if(hours < 0).alias("out_of_order"),
            F.avg(F.when(hours >= 0, hours)).alias("mean_hours"),
        )

    stages = F.array(
        *(summarize_stage(stage, column) for stage, column in ARMS_STAGES.items())
    )
    return (
        arms.groupBy(arms_district())
        .agg(stages.alias("stages"))
        .select("district", F.inline("stages"))
    )


def estimate_wait_percentiles(
    extracts: DataFrame, percentiles: Sequence[int] = WAIT_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the days until a driving licence is issued, using one mergeable sketch per group."""
    group_columns = ["license_type", "district_name"]
    licenses = get_latest_licenses(
        extracts.withColumn("wait", days_between("applied_date", "issued_date")),
        *group_columns,
        "wait"
    )
    estimates = F.percentile_approx(
        "wait", [percent / 100 for percent in percentiles], PERCENTILE_ACCURACY
    )
    return (
        licenses.filter(F.col("wait").isNotNull())
        .groupBy(*group_columns)
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            row_count().alias("timed"),
            estimates.alias("days"),
        )
        .select(*group_columns, "timed", F.inline(F.arrays_zip("percentile", "days")))
        .select(*group_columns, "percentile", "timed", "days")
    )


def vehicle_processing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processing days for vehicle applications by district and service."""
    latest_history = read_table(spark, data_dir, "application_history_latest")
    return compute_processing_days(
        read_table(spark, data_dir, "vehicle_applications"), latest_history
    )


def arms_stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's arms application funnel, from payment to card receipt."""
    return compute_stage_funnel(read_table(spark, data_dir, "arms_applications"))


def approx_processing_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait times for driving licences by licence type and district."""
    return estimate_wait_percentiles(read_table(spark, data_dir, "driving_licenses"))
