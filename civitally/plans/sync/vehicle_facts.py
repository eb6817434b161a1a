"""The vehicle fact table: one row per paid application, history row, paid voucher and current owner.

A voucher's amount is repeated on each of its application's rows, so don't sum revenue here; the cube is built
from ``impact.facts``, which has one row per application.
"""

from collections.abc import Callable
from contextlib import nullcontext
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count, struct_of
from civitally.functions.dates import age_years, days_between, to_date_or_null
from civitally.functions.identity import decode_gender, resolve_party
from civitally.operators.joins import join_lookup, prefilter_by_parent_keys
from civitally.operators.shaping import (
    to_struct_type,
    conform_to_schema,
    union_with_source,
)
from civitally.operators.skew import JoinSide, SkewJoin, join_parents, join_spread
from civitally.plans.sync.reloading import filter_sources_by_application
from civitally.plans.sync.runs import Mode, RunReport, finish_run
from civitally.plans.systems import (
    REPORT_DATE,
    VEHICLE,
    get_lookup,
    get_current_owners,
    filter_by_system,
    paid_vouchers,
)
from civitally.session import run_together
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import get_source
from civitally.workspace import materialize

KEY = "application_id"

# Schema of the reporting table. The citizen, profession and qualification columns are placeholders.
FACT_SCHEMA = """
    application_id bigint, user_id bigint, service_id bigint, service_type_id bigint, applicant_name string,
    father_name string, cnic string, applicant_contact string, gender_id int, current_address string, dob date,
    age int, permanent_address string, gender string, application_start_date date, application_last_updated date,
    service_master_id bigint, service_name string, status_id bigint, status_title string,
    status_created_date date, status_update_date date, days int, to_department_id bigint,
    to_department_title string, district_id bigint, district_title string, citizen_id string,
    profession_id bigint, profession_title string, qualification string, total_amount decimal(15,2),
    payment_date date, voucher_payment_status string, payment_mode string, payment_nature string
"""

# Columns that describe a person, shared by the applications and owners tables.
IDENTITY_COLUMNS = "applicant_name father_name cnic contact gender_id current_address dob permanent_address".split()
PAYMENT_COLUMNS = "total_amount payment_date voucher_payment_status payment_mode payment_nature".split()

_SMALL_OWNER_COUNT = 10


class _FactInputs(NamedTuple):
    applications: DataFrame
    owners: DataFrame
    payments: DataFrame
    notes: DataFrame
    steps: DataFrame


def _applications(applications: DataFrame) -> DataFrame:
    return applications.select(
        F.col("id").alias(KEY),
        "user_id",
        "service_id",
        "service_type_id",
        "vehicle_id",
        F.col("district_id").alias("district_code"),
        to_date_or_null("created_at").alias("application_start_date"),
        struct_of(IDENTITY_COLUMNS).alias("applicant"),
    )


def _select_history_steps(histories: DataFrame) -> DataFrame:
    return filter_by_system(histories, VEHICLE).select(
        KEY,
        F.col("id").alias("history_id"),
        F.col("status_id").alias("status_code"),
        to_date_or_null("created_at").alias("status_created_date"),
        to_date_or_null("updated_at").alias("status_update_date"),
        "to_department_id",
        "to_department_title",
    )


# The filter and projection applied to each source table, in ``_FactInputs`` field order.
INPUT_VIEWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "vehicle_applications": _applications,
    "owners": lambda owners: get_current_owners(owners).select(
        "vehicle_id", "id", struct_of(IDENTITY_COLUMNS).alias("owner")
    ),
    "vouchers": lambda vouchers: paid_vouchers(vouchers, VEHICLE).select(
        KEY, *PAYMENT_COLUMNS
    ),
    "application_history_latest": lambda latest_history: latest_history.select(
        KEY, F.col("updated_at").alias("last_moved_at")
    ),
    "application_histories": _select_history_steps,
}


def _prepare_inputs(tables: Tables, after_id: int | None) -> _FactInputs:
    def read_new_rows(name: str) -> DataFrame:
        key = "id" if name == "vehicle_applications" else KEY
        return (
            tables[name]
            if name == "owners"
            else get_source(tables, name).above(key, after_id)
        )

    inputs = _FactInputs(
        *(view(read_new_rows(name)) for name, view in INPUT_VIEWS.items())
    )
    if after_id is None:
        return inputs
    return inputs._replace(
        owners=prefilter_by_parent_keys(
            inputs.owners, inputs.applications, "vehicle_id"
        )
    )


def vehicle_facts(
    tables: Tables,
    as_of: date,
    after_id: int | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Build the fact rows for all applications, or for those above ``after_id``. Ages are computed at ``as_of``.

    An application needs a paid voucher and a latest-history row to appear; history and owners are optional.
    ``enrich`` may fill placeholder columns while there is still one row per application and owner.
    """
    applications, owners, payments, latest_history, steps = _prepare_inputs(
        tables, after_id
    )
    owner_join, lookup_row_count = run_together(
        owners.sparkSession,
        lambda: SkewJoin(
            "vehicle_id", JoinSide(applications), JoinSide(owners, "left")
        ),
        tables["lookups"].count,
    )

    def add_lookup_title(
        df: DataFrame, list_name: str, *column_names: str
    ) -> DataFrame:
        return join_lookup(
            df,
            get_lookup(tables["lookups"], list_name),
            *column_names,
            rows=lookup_row_count
        )

    parties = (
        owner_join.rows()
        .withColumn("party", resolve_party("applicant", "owner"))
        .select(*applications.drop("applicant", "vehicle_id").columns, "party.*")
        .withColumns(
            {
                "age": age_years("dob", F.lit(as_of)),
                "gender": decode_gender("gender_id"),
            }
        )
        .withColumnRenamed("contact", "applicant_contact")
    )
    parties = add_lookup_title(
        parties, "services", "service_id", "service_name", "service_master_id"
    )
    parties = add_lookup_title(
        parties, "districts", "district_code", "district_title", "district_id"
    )
    # Measuring join skew is expensive, and only worthwhile if some vehicle has many current owners.
    parties_side = JoinSide(
        enrich(parties) if enrich else parties,
        may_be_hot=owner_join.largest_groups[1] > _SMALL_OWNER_COUNT,
    )
    # Each of the four inputs is shuffled once, before the join fans out. The joined rows go straight to the writer.
    facts = join_spread(
        KEY,
        parties_side,
        JoinSide(payments),
        JoinSide(latest_history),
        JoinSide(steps, "left"),
    )
    derived_columns = {
        "application_last_updated": "status_update_date",
        "days": days_between("status_created_date", "last_moved_at"),
    }
    return conform_to_schema(
        add_lookup_title(facts, "statuses", "status_code", "status_title", "status_id"),
        FACT_SCHEMA,
        derived_columns,
    )


def count_vehicle_facts(tables: Tables, after_id: int | None = None) -> int:
    """Compute the row count of ``vehicle_facts`` from each input's row count per key, without building the facts."""
    inputs = _prepare_inputs(tables, after_id)
    owner_counts = inputs.owners.groupBy("vehicle_id").agg(row_count().alias("rows"))
    parties = join_parents(
        inputs.applications.select(KEY, "vehicle_id"), owner_counts, "vehicle_id"
    )
    child_dfs = {
        name: getattr(inputs, name).selectExpr(KEY, "1L AS rows")
        for name in ("payments", "notes", "steps")
    }
    unioned = union_with_source(
        child_dfs | {"parties": parties.selectExpr(KEY, "coalesce(rows, 1) AS rows")},
        "side",
    )
    counts_per_key = (
        unioned.groupBy(KEY).pivot("side", ["parties", *child_dfs]).sum("rows")
    )
    return counts_per_key.selectExpr(
        "zeroifnull(sum(parties * payments * notes * coalesce(steps, 1)))"
    ).first()[0]


def _get_first_ids_with_facts(
    tables: Tables, after_id: int | None, limit: int
) -> DataFrame:
    inputs = _prepare_inputs(tables, after_id)
    paid_ids = inputs.applications.select(KEY).join(
        inputs.payments.select(KEY).distinct(), KEY
    )
    return (
        paid_ids.join(inputs.notes.select(KEY).distinct(), KEY)
        .orderBy(KEY)
        .limit(limit)
    )


def sync_vehicle_facts(
    tables: Tables,
    destination: Destination,
    as_of: date,
    force_full: bool = False,
    dry_run: bool = False,
    limit: int | None = None,
) -> RunReport:
    """Append the facts of applications above the destination's id high-water mark, in one commit.

    Rows above the high-water mark are counted first; a dry run stops there. Late-arriving payments and history for
    lower ids are loaded by ``vehicle_backfill``, or with ``force_full``, which rebuilds the table. Facts are stored in
    application id order, so reloading a few applications rewrites only the nearby id ranges.

    ``limit`` restricts a trial run to the first paid applications. Each is loaded in full, so the next run can resume.
    """
    destination.require_columns(to_struct_type(FACT_SCHEMA).fieldNames())
    with nullcontext() if dry_run else destination.exclusive():
        high_water_marks = destination.marks(KEY)
        after_id, source_count, loaded_count = (
            None if force_full else high_water_marks.max_id,
            None,
            0,
        )
        if limit is not None:
            tables = filter_sources_by_application(
                tables,
                VEHICLE,
                materialize(_get_first_ids_with_facts(tables, after_id, limit)),
            )
        if dry_run or after_id is not None:
            source_count = count_vehicle_facts(tables, after_id)
        if source_count != 0 and not dry_run:
            if after_id is None:
                destination.expect_ids(
                    KEY, get_source(tables, "vehicle_applications").marks("id")
                )
            facts = vehicle_facts(tables, as_of, after_id)
            loaded_count = (
                destination.replace(facts)
                if force_full
                else destination.append(facts, [KEY])
            )
        load_mode = Mode.FULL if after_id is None else Mode.INCREMENTAL
        report = RunReport(
            mode=Mode.DRY_RUN if dry_run else load_mode,
            rows_before=high_water_marks.row_count,
            rows_after=destination.count(),
            extracted=loaded_count if source_count is None else source_count,
            loaded=loaded_count,
            mark_id=high_water_marks.max_id,
        )
        return finish_run(destination, report)


def vehicle_facts_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vehicle facts into an empty table and return its contents."""
    destination = ParquetTable.in_workspace(spark, "vehicle_facts")
    destination.create(FACT_SCHEMA)
    sync_vehicle_facts(ParquetTables(spark, data_dir), destination, REPORT_DATE)
    return destination.read()
