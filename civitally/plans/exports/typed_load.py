"""Validate the loosely typed driving extracts and load them into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.dates import parse_strict_date
from civitally.operators.shaping import (
    normalize_nulls,
    conform_to_schema,
    add_source_column,
)
from civitally.operators.validation import ValidationRules
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.sources.catalog import read_table
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable

MAX_ADDRESS_LENGTH = 255

_OUTCOME_SCHEMA = "id bigint, updated_at timestamp_ntz, outcome string, reason string, dob date, validity_years int"


def driving_validation_rules() -> ValidationRules:
    """Return the typed table's validation rules. Empty strings count as missing; only the national id is required."""
    dob = F.col("dob")
    validity = F.col("validity_years")
    parsed_years = F.when(validity.rlike(r"\A[0-9]{1,9}\z"), validity.try_cast("int"))
    rejection_rules = {
        "missing_cnic": F.col("cnic").isNull() | (F.col("cnic") == ""),
        "bad_dob": (dob != "") & parse_strict_date(dob).isNull(),
        "bad_validity": (validity != "") & parsed_years.isNull(),
        "address_too_long": F.length("address") > MAX_ADDRESS_LENGTH,
    }
    return ValidationRules(
        rejection_rules,
        conversions={"dob": parse_strict_date(dob), "validity_years": parsed_years},
    )


def validate_and_load(
    df: DataFrame,
    rules: ValidationRules,
    destination: Destination,
    quarantine: Destination,
) -> RunReport:
    """Overwrite the destination with valid rows, cleaned and typed, and the quarantine with raw invalid rows."""
    rows_before = destination.count()
    failed_count = quarantine.replace(rules.rejected(df))
    loaded_count = destination.replace(normalize_nulls(rules.accepted(df)))
    report = RunReport(
        Mode.FULL,
        rows_before,
        loaded_count,
        extracted=df.count(),
        loaded=loaded_count,
        failed=failed_count,
    )
    return finish_run(destination, report)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the driving extracts and return each row's outcome, read back from the typed and quarantine tables."""
    typed_table = ParquetTable.in_workspace(spark, "driving")
    quarantine = ParquetTable.in_workspace(spark, "quarantine")
    validate_and_load(
        read_table(spark, data_dir, "driving_licenses"),
        driving_validation_rules(),
        typed_table,
        quarantine,
    )
    loaded_df = add_source_column(typed_table.read(), "outcome", "loaded")
    rejected_df = add_source_column(
        quarantine.read().select("id", "updated_at", "reason"), "outcome", "rejected"
    )
    return conform_to_schema(loaded_df, _OUTCOME_SCHEMA).unionByName(
        conform_to_schema(rejected_df, _OUTCOME_SCHEMA)
    )


def clean_empty_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and NaN in the driving extracts with null, and default missing fees to 0."""
    return normalize_nulls(
        read_table(spark, data_dir, "driving_licenses"), defaults={"licensing_fee": 0}
    )
