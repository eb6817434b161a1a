"""Fact table with one row per application across all systems, so revenue can be summed without double counting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column
from civitally.functions.dates import to_date_or_null
from civitally.functions.identity import decode_gender
from civitally.functions.money import MONEY_TOTAL_TYPE
from civitally.operators.joins import join_lookup
from civitally.operators.shaping import union_with_source
from civitally.plans import systems
from civitally.plans.systems import ARMS, DRIVING, HUNTING, VEHICLE, get_lookup
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.parquet_table import ParquetTable

SOURCE_TABLES = "arms_applications driving_licenses vehicle_applications hunting_applications vouchers lookups".split()


def build_facts(
    tables: Tables, system_names: Sequence[str] = systems.SYSTEMS
) -> DataFrame:
    """Union the given systems' applications into one schema: date, district, gender, service, payment and amount."""
    builders = {
        ARMS: _arms_facts,
        DRIVING: _driving_facts,
        VEHICLE: _vehicle_facts,
        HUNTING: _hunting_facts,
    }
    return union_with_source(
        {system: builders[system](tables) for system in system_names}
    )


def _arms_facts(tables: Tables) -> DataFrame:
    return _to_fact_schema(
        tables["arms_applications"],
        applied_at="application_created_at",
        district="district_id_applied_from_title",
        gender_code="applicant_gender_id",
        service="application_type_title",
        is_paid=systems.arms_is_paid(),
        amount=systems.arms_revenue(),
    )


def _driving_facts(tables: Tables) -> DataFrame:
    column_map = {
        "applied_at": "applied_date",
        "district": "district_name",
        "gender_code": "gender_id",
        "service": "license_type",
        "is_paid": "is_paid",
        "amount": "licensing_fee",
    }
    return _to_fact_schema(
        systems.get_latest_licenses(tables["driving_licenses"], *column_map.values()),
        **column_map,
    )


def _vehicle_facts(tables: Tables) -> DataFrame:
    applications = _with_district_and_receipts(tables, VEHICLE, "district_id")
    with_service = join_lookup(
        applications, get_lookup(tables["lookups"], "services"), "service_id", "service"
    )
    return _to_fact_schema(
        with_service,
        applied_at="created_at",
        gender_code="gender_id",
        service="service",
    )


def _hunting_facts(tables: Tables) -> DataFrame:
    applications = _with_district_and_receipts(tables, HUNTING, "permanent_district_id")
    return _to_fact_schema(
        applications,
        applied_at="created_at",
        gender_code="applicant_gender_id",
        service="application_type_id",
    )


def _with_district_and_receipts(
    tables: Tables, system: str, district_id_col: str
) -> DataFrame:
    """Add district names and paid voucher totals. Vouchers are aggregated before the join to avoid fan-out."""
    receipts = (
        systems.paid_vouchers(tables["vouchers"], system)
        .groupBy(F.col("application_id").alias("id"))
        .agg(F.lit(True).alias("is_paid"), F.sum("total_amount").alias("amount"))
    )
    applications = tables[f"{system}_applications"].join(receipts, "id", "left")
    return join_lookup(
        applications,
        get_lookup(tables["lookups"], "districts"),
        district_id_col,
        "district",
    )


def _to_fact_schema(
    applications: DataFrame,
    applied_at: str,
    gender_code: str,
    service: str,
    district: str = "district",
    is_paid: ColumnOrName = "is_paid",
    amount: ColumnOrName = "amount",
) -> DataFrame:
    paid = F.coalesce(as_column(is_paid), F.lit(False))
    return applications.select(
        F.col("id").alias("application_id"),
        to_date_or_null(applied_at).alias("applied_on"),
        F.col(district).alias("district"),
        decode_gender(gender_code).alias("gender"),
        F.col(service).cast("string").alias("service"),
        paid.alias("is_paid"),
        F.zeroifnull(F.when(paid, as_column(amount)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("amount"),
    )


def application_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, write it to the workspace and read it back."""
    return ParquetTable.in_workspace(
        spark, "application_facts", build_facts(ParquetTables(spark, data_dir))
    ).read()
