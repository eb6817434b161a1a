"""Reconciliation of the offices' manually reported counts against the records in the four systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.dates import month_key
from civitally.functions.money import money_sum
from civitally.operators.shaping import union_with_source
from civitally.plans.impact.facts import build_facts
from civitally.sources.catalog import ParquetTables


def compare_with_facts(reported_df: DataFrame, facts_df: DataFrame) -> DataFrame:
    """Return reported and measured application counts and revenue for each system and month in either input.

    ``coverage`` is the ratio of reported to measured applications; below 1, the offices are under-reporting. It is
    null for a month in which the system has no records, such as one with a mistyped year.
    """
    columns = ["system_name", "ym", "apps", "rev"]
    dfs_by_side = {
        "reported": reported_df.select(columns),
        "measured": facts_df.select(
            "system_name", month_key("applied_on"), F.lit(1), "amount"
        ).toDF(*columns),
    }
    agg_exprs = {}
    for side in dfs_by_side:
        matches_side = F.col("side") == side
        agg_exprs[f"{side}_apps"] = F.sum(
            F.when(matches_side, F.col("apps")).otherwise(0)
        )
        agg_exprs[f"{side}_rev"] = money_sum(F.when(matches_side, F.col("rev")))
    monthly_df = (
        union_with_source(dfs_by_side, "side")
        .groupBy("system_name", "ym")
        .agg(*alias_columns(agg_exprs))
    )
    return monthly_df.withColumn(
        "coverage", F.try_divide("reported_apps", "measured_apps")
    )


def reported_vs_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the offices' monthly figures with totals computed from the systems' application records."""
    tables = ParquetTables(spark, data_dir)
    return compare_with_facts(tables["office_tallies"], build_facts(tables))
