"""Counts and demographics of the distinct citizens served by each system, as opposed to transaction volumes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns, row_count
from civitally.functions.dates import age_years, to_date_or_null
from civitally.functions.identity import (
    parse_national_id,
    format_national_id,
    decode_gender,
)
from civitally.operators.shaping import union_with_source
from civitally.plans.systems import (
    ARMS,
    DRIVING,
    HUNTING,
    SYSTEMS,
    VEHICLE,
    get_latest_licenses,
)
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.parquet_table import ParquetTable

# Maps each system to its (table, national id column, application timestamp column).
APPLICANT_SOURCES = {
    ARMS: ("arms_applications", "applicant_cnic", "application_created_at"),
    VEHICLE: ("vehicle_applications", "cnic", "created_at"),
    DRIVING: ("driving_licenses", "cnic", "applied_date"),
    HUNTING: ("hunting_applications", "applicant_cnic", "created_at"),
}

# The birth date and gender columns of the systems that store birth dates as a date type.
BIRTH_AND_GENDER_COLUMNS = {
    ARMS: ("applicant_dob", "applicant_gender_id"),
    VEHICLE: ("dob", "gender_id"),
    HUNTING: ("applicant_dob", "applicant_gender_id"),
}

# HyperLogLog sketches with 2^14 registers take about 8 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def count_by_age_band(tables: Tables, band_width: int = 10) -> DataFrame:
    """Count applications by system, gender and age band on the application date. Invalid ages get a null band."""

    def select_demographics(system: str) -> DataFrame:
        (table, _, applied_at), (birth_date, gender_code) = (
            APPLICANT_SOURCES[system],
            BIRTH_AND_GENDER_COLUMNS[system],
        )
        age = F.when(
            F.col(birth_date) <= to_date_or_null(applied_at),
            age_years(birth_date, applied_at),
        )
        age_from = (F.floor(age / band_width) * band_width).cast("int")
        return tables[table].select(
            decode_gender(gender_code).alias("gender"), age_from.alias("age_from")
        )

    applications = union_with_source(
        {system: select_demographics(system) for system in BIRTH_AND_GENDER_COLUMNS}
    )
    return applications.groupBy("system_name", "gender", "age_from").agg(
        row_count().alias("apps")
    )


def count_applications_per_citizen(tables: Tables) -> DataFrame:
    """Count each citizen's applications per system, using only the latest version of each driving application."""

    def select_citizens(system: str) -> DataFrame:
        table, national_id, _ = APPLICANT_SOURCES[system]
        df = tables[table].withColumn("citizen", parse_national_id(national_id))
        return (get_latest_licenses(df, "citizen") if system == DRIVING else df).select(
            "citizen"
        )

    counts = {
        f"{system}_apps": F.count_if(F.col("system_name") == system)
        for system in SYSTEMS
    }
    systems_used = sum((F.col(name) > 0).cast("int") for name in counts)
    return (
        union_with_source({system: select_citizens(system) for system in SYSTEMS})
        .filter(F.col("citizen").isNotNull())
        .groupBy("citizen")
        .agg(*alias_columns(counts))
        .withColumns(
            {"citizen": format_national_id("citizen"), "systems_used": systems_used}
        )
    )


def citizen_sketches(tables: Tables) -> DataFrame:
    """Return the row count and an HLL sketch of citizens per system and year. Sketches merge without a rescan."""

    def select_citizen_years(
        table: str, national_id: str, applied_at: str
    ) -> DataFrame:
        return tables[table].select(
            parse_national_id(national_id).alias("citizen"),
            F.year(applied_at).alias("year"),
        )

    period = F.when(F.col("year").isNull(), "unknown").otherwise(
        F.format_string("%04d", "year")
    )
    return (
        union_with_source(
            {
                system: select_citizen_years(*source)
                for system, source in APPLICANT_SOURCES.items()
            }
        )
        .groupBy("system_name", "year")
        .agg(
            F.count("citizen").alias("source_rows"),
            F.hll_sketch_agg("citizen", SKETCH_BITS).alias("sketch"),
        )
        .filter(F.col("source_rows") > 0)
        .select("system_name", period.alias("period"), "source_rows", "sketch")
    )


def estimate_citizens_served(sketches: DataFrame) -> DataFrame:
    """Estimate distinct citizens per system and year, with subtotals and a grand total labelled 'ALL'."""
    citizen_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.cube("system_name", "period")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            citizen_estimate.alias("citizens"),
        )
        .fillna("ALL", ["system_name", "period"])
    )


def applicant_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arms, vehicle and hunting application counts by gender and ten-year age band."""
    return count_by_age_band(ParquetTables(spark, data_dir))


def citizens_across_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each citizen's application counts in the four systems."""
    return count_applications_per_citizen(ParquetTables(spark, data_dir))


def approx_citizens_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the sketches and use them to estimate the number of distinct citizens served."""
    sketches = ParquetTable.in_workspace(
        spark, "citizen_sketches", citizen_sketches(ParquetTables(spark, data_dir))
    )
    return estimate_citizens_served(sketches.read())
