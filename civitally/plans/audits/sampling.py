"""Stratified random samples of applications for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators.ordered import top_n_per_group
from civitally.plans.systems import arms_district
from civitally.sources.catalog import read_table

SAMPLE_SIZE = 20


def sample_per_district(
    applications_df: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample ``sample_size`` (id, district) rows per district, or all rows if a district has fewer.

    Rows with the smallest hashes of seed and id are selected, so the sample is deterministic regardless of row order
    or retries. Each row's ``weight`` is the number of applications it represents.
    """
    district_counts_df = applications_df.groupBy("district").agg(
        row_count().alias("district_rows")
    )
    sample_df = top_n_per_group(
        applications_df,
        [F.xxhash64(F.lit(seed), "id"), "id"],
        ["district"],
        sample_size,
    )
    weight = F.col("district_rows") / F.least("district_rows", F.lit(sample_size))
    return sample_df.join(district_counts_df, "district").select(
        "id", "district", "district_rows", weight.alias("weight")
    )


def district_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of arms applications from every district."""
    return sample_per_district(
        read_table(spark, data_dir, "arms_applications").select("id", arms_district())
    )
