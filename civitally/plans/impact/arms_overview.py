"""Summary metrics for arms applications: breakdowns by service, year and gender, and governance flag coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns, row_count
from civitally.functions.identity import FEMALE, MALE
from civitally.functions.money import money_sum
from civitally.plans.impact.measures import DEFAULT_RATES, ImpactRates
from civitally.plans.systems import arms_is_paid, arms_revenue, coalesce_unknown
from civitally.sources.catalog import read_table

# Identity verified, police verified, card printed, government employee, and law enforcement personnel.
GOVERNANCE_FLAGS = (
    "is_nadra_verified",
    "is_police_verified",
    "is_printed",
    "is_govt_employee",
    "is_lea_personnel",
)


def gender_distribution(
    applications: DataFrame, gender_col: str, rates: ImpactRates = DEFAULT_RATES
) -> DataFrame:
    """Return application counts and out-of-pocket savings by gender.

    The result always has three rows: 'Male', 'Female' and 'Other' (any other code, or null).
    """
    male_count, female_count = (
        F.count_if(F.col(gender_col) == code) for code in (MALE, FEMALE)
    )
    counts = {
        "Male": male_count,
        "Female": female_count,
        "Other": row_count() - male_count - female_count,
    }
    expenses = F.when(F.col("gender") == "Male", rates.male_expenses).otherwise(
        rates.other_expenses
    )
    by_gender = applications.agg(*alias_columns(counts)).unpivot(
        [], list(counts), "gender", "apps"
    )
    return by_gender.withColumn("out_of_pocket", F.col("apps") * expenses)


def flag_coverage(applications: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Return the count and percentage of rows in which each flag equals 1."""
    counts = {flag: F.count_if(F.col(flag) == 1) for flag in flags}
    return (
        applications.agg(row_count().alias("total"), *alias_columns(counts))
        .unpivot("total", list(counts), "flag", "flagged")
        .select(
            "flag",
            "flagged",
            "total",
            F.try_divide(F.col("flagged") * 100, "total").alias("percent"),
        )
    )


def aggregate_volume_and_revenue(arms: DataFrame, group_col: Column) -> DataFrame:
    """Aggregate applications and revenue per group, with the weights a top-down allocation would otherwise assume.

    ``share`` is the group's fraction of all applications, ``paid_share`` the fraction of its applications that are
    paid, and ``mean_fee`` its revenue per application, paid or not.
    """
    revenue = money_sum(arms_revenue())
    return (
        arms.groupBy(group_col)
        .agg(
            row_count().alias("apps"),
            revenue.alias("revenue"),
            (F.count_if(arms_is_paid()) / row_count()).alias("paid_share"),
            (revenue.cast("double") / row_count()).alias("mean_fee"),
        )
        .withColumn("share", F.col("apps") / arms.agg(row_count()).scalar())
    )


def arms_service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arms applications and revenue by service category."""
    service = coalesce_unknown("application_type_title").alias("service")
    return aggregate_volume_and_revenue(
        read_table(spark, data_dir, "arms_applications"), service
    )


def arms_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate arms applications and revenue by application year; undated applications have a null year."""
    year = F.year("application_created_at").alias("year")
    return aggregate_volume_and_revenue(
        read_table(spark, data_dir, "arms_applications"), year
    )


def arms_gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arms applications by applicant gender."""
    return gender_distribution(
        read_table(spark, data_dir, "arms_applications"), "applicant_gender_id"
    )


def arms_flag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage of the arms system's governance flags."""
    return flag_coverage(
        read_table(spark, data_dir, "arms_applications"), GOVERNANCE_FLAGS
    )
