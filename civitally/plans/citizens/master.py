"""One golden record per citizen, built from the four systems' applications and the owner register."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.dates import parse_strict_date
from civitally.functions.identity import (
    GENDER_LABELS,
    PHONE_DIGITS,
    parse_national_id,
    format_national_id,
    parse_phone_number,
)
from civitally.plans.citizens.registers import (
    REGISTER_COLUMNS,
    valid_birth_date,
    union_register_records,
)
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.parquet_table import ParquetTable
from civitally.workspace import materialize

log = logging.getLogger(__name__)

FIELDS = ("name", "dob", "gender_id", "phone", "profession_id")


def clean_citizen_records(tables: Tables) -> DataFrame:
    """Return each record's ``source_table``, ``record_id``, ``citizen`` and ``FIELDS``, with invalid values as null."""
    gender = F.col("gender_id").cast("int")
    cleaned_columns = {
        "citizen": parse_national_id("national_id"),
        "name": F.nullif(F.trim("name"), F.lit("")),
        "dob": valid_birth_date(parse_strict_date("dob")),
        "gender_id": F.when(gender.isin(*GENDER_LABELS), gender),
        "phone": parse_phone_number("phone"),
        "profession_id": F.col("profession_id").cast("long"),
    }
    return union_register_records(tables, ["national_id", *FIELDS]).select(
        "source_table", "record_id", *alias_columns(cleaned_columns)
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Return each citizen's most frequent value per field (lowest on ties) and the number of conflicting fields.

    Values of all five fields are counted in one aggregation, so a citizen with very many records doesn't cause skew.
    """
    grouping_sets = [["citizen", field] for field in FIELDS]
    value_counts = (
        records.filter("citizen IS NOT NULL")
        .groupingSets(grouping_sets, "citizen", *FIELDS)
        .count()
    )
    modes = {
        field: F.min(F.when(F.isnotnull(field), F.struct(-F.col("count"), field)))[
            field
        ]
        for field in FIELDS
    }
    totals = {
        "records": F.expr(f"sum(count) div {len(FIELDS)}"),
        "disputed_fields": sum((F.count(field) > 1).cast("int") for field in FIELDS),
    }
    formatted_columns = {
        "citizen": format_national_id("citizen"),
        "phone": F.lpad(F.col("phone").cast("string"), PHONE_DIGITS, "0"),
    }
    return (
        value_counts.groupBy("citizen")
        .agg(*alias_columns(modes | totals))
        .withColumns(formatted_columns)
    )


def record_citizens(master: ParquetTable) -> ParquetTable:
    """Return the ``source_table`` and ``record_id`` to ``citizen`` mapping that joins fact rows to the master table."""
    return ParquetTable(master.spark, master.folder.path_of("record_citizens"))


def publish_citizens(tables: Tables, master: ParquetTable) -> dict[str, int]:
    """Rebuild the master table and its ``record_citizens``. Return each table's count of records with no citizen."""
    unidentified_counts = {
        name: F.count_if(F.isnull("citizen") & (F.col("source_table") == name))
        for name in REGISTER_COLUMNS
    }
    with materialize(clean_citizen_records(tables), **unidentified_counts) as records:
        links = records.frame.select(
            "source_table", "record_id", format_national_id("citizen").alias("citizen")
        )
        record_citizens(master).replace(links.filter("citizen IS NOT NULL"))
        master.replace(build_golden_records(records.frame))
    log.info("%s: records without a citizen: %s", master.name, records.measures)
    return records.measures


def citizen_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every citizen's golden record and read the master table back."""
    master = ParquetTable.in_workspace(spark, "citizens")
    publish_citizens(ParquetTables(spark, data_dir), master)
    return master.read()
