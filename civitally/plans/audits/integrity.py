"""Integrity checks for orphan records, applications without child records, and unknown codes.

These cause the denormalising sync jobs to drop rows or leave their values blank.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.functions.money import has_status
from civitally.operators.joins import join_lookup
from civitally.operators.shaping import create_literal_df, union_all, union_with_source
from civitally.plans.systems import APPLICATION_KEY, HUNTING, VEHICLE, get_lookup
from civitally.sources.catalog import ParquetTables, Tables

AUDITED_SYSTEMS = [VEHICLE, HUNTING]


def run_integrity_checks(tables: Tables) -> DataFrame:
    """Run six checks per system and return the ``checked`` and ``failed`` row counts for each.

    The three tables are unioned and counted per application id. This replaces four anti joins with one shuffle,
    and partial aggregation reduces hot or null ids before that shuffle.
    """
    counts_df = _counts_per_application(tables)
    application_count = F.col("application")
    history_count = F.col("history")
    voucher_count = F.col("voucher")
    checks = {
        "history_without_application": (
            history_count,
            F.when(application_count == 0, history_count),
        ),
        "voucher_without_application": (
            voucher_count,
            F.when(application_count == 0, voucher_count),
        ),
        "application_without_history": (
            application_count,
            F.when(history_count == 0, application_count),
        ),
        "application_without_voucher": (
            application_count,
            F.when(voucher_count == 0, application_count),
        ),
        "history_unknown_status": (history_count, F.col("faulty_history")),
        "paid_without_date": (voucher_count, F.col("faulty_voucher")),
    }
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            _sum_or_zero(checked).alias("checked"),
            _sum_or_zero(failed).alias("failed"),
        )
        for name, (checked, failed) in checks.items()
    ]
    return (
        counts_df.groupBy("source_db")
        .agg(F.array(*results).alias("checks"))
        .select("source_db", F.inline("checks"))
    )


def _sum_or_zero(column: Column) -> Column:
    return F.zeroifnull(F.sum(column))


def _counts_per_application(tables: Tables) -> DataFrame:
    statuses_df = get_lookup(tables["lookups"], "statuses")
    histories_df = join_lookup(
        tables["application_histories"],
        statuses_df,
        "status_id",
        "title",
        known_code="known",
    )
    paid_without_date = (
        has_status("voucher_payment_status", "paid") & F.col("payment_date").isNull()
    )
    ids_by_system = {
        system: tables[f"{system}_applications"].select("id").toDF("application_id")
        for system in AUDITED_SYSTEMS
    }
    dfs_by_kind = {
        "application": union_with_source(ids_by_system, "source_db").withColumn(
            "is_faulty", F.lit(False)
        ),
        "history": histories_df.select(
            *APPLICATION_KEY, F.col("known").isNull().alias("is_faulty")
        ),
        "voucher": tables["vouchers"].select(
            *APPLICATION_KEY, paid_without_date.alias("is_faulty")
        ),
    }
    records_df = union_with_source(dfs_by_kind, "kind").filter(
        F.col("source_db").isin(AUDITED_SYSTEMS)
    )
    # A placeholder row with an empty kind keeps a system in the report even if all its tables are empty.
    placeholders_df = create_literal_df(
        records_df.sparkSession,
        [("", system, 0, False) for system in AUDITED_SYSTEMS],
        records_df.schema,
    )
    count_exprs = {kind: F.count_if(F.col("kind") == kind) for kind in dfs_by_kind}
    count_exprs |= {
        f"faulty_{kind}": F.count_if((F.col("kind") == kind) & F.col("is_faulty"))
        for kind in dfs_by_kind
    }
    return (
        union_all([records_df, placeholders_df])
        .groupBy(*APPLICATION_KEY)
        .agg(*alias_columns(count_exprs))
    )


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the integrity checks on the vehicle and hunting systems."""
    return run_integrity_checks(ParquetTables(spark, data_dir))
