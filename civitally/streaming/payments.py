"""Join the vehicle application and voucher streams.

Either side can be arbitrarily late, so a stream-stream join would have to keep every row it has ever seen in executor
state. That state is instead stored in two tables alongside the destination: a four-column projection of the
applications, and only those vouchers whose application hasn't arrived yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.dates import days_between, to_date_or_null
from civitally.operators.merge import null_safe_semi_join, null_safe_anti_join
from civitally.operators.shaping import conform_to_schema
from civitally.operators.skew import join_parents
from civitally.plans.systems import VEHICLE, paid_vouchers
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import VEHICLE_APPLICATIONS, VOUCHERS
from civitally.streaming.batches import Batch
from civitally.streaming.inbox import Inbox, catch_up
from civitally.workspace import materialize

MATCH_SCHEMA = """
    voucher_id bigint, application_id bigint, service_id bigint, district_id bigint, total_amount decimal(15,2),
    payment_date date, days_to_pay int
"""
_APPLICATION_SCHEMA = (
    "application_id bigint, service_id bigint, district_id bigint, applied_on date"
)
_PAYMENT_SCHEMA = "voucher_id bigint, application_id bigint, total_amount decimal(15,2), payment_date date"


def stream_payment_matches(
    applications: Inbox, vouchers: Inbox, matches: ParquetTable, checkpoint: str
) -> None:
    """Append one row per paid vehicle voucher, in the first batch where both it and its application are available."""
    known_applications = ParquetTable(
        matches.spark, matches.folder.path_of("known_applications")
    )
    pending_payments = waiting_payments(matches)
    for table, schema in (
        (matches, MATCH_SCHEMA),
        (known_applications, _APPLICATION_SCHEMA),
        (pending_payments, _PAYMENT_SCHEMA),
    ):
        table.create(schema)

    applications_df = conform_to_schema(
        applications.stream(VEHICLE_APPLICATIONS),
        _APPLICATION_SCHEMA,
        {"application_id": "id", "applied_on": to_date_or_null("created_at")},
    )
    payments_df = conform_to_schema(
        paid_vouchers(vouchers.stream(VOUCHERS), VEHICLE),
        _PAYMENT_SCHEMA,
        {"voucher_id": "id"},
    )
    events_df = applications_df.unionByName(
        payments_df, allowMissingColumns=True
    ).filter(F.col("application_id").isNotNull())
    catch_up(
        events_df,
        checkpoint,
        lambda batch_df, _: _match_payments(
            batch_df, known_applications, pending_payments, matches
        ),
    )


def waiting_payments(matches: ParquetTable) -> ParquetTable:
    """Return the table of paid vouchers whose application hasn't arrived yet."""
    return ParquetTable(matches.spark, matches.folder.path_of("waiting_payments"))


def _match_payments(
    batch_df: DataFrame,
    known_applications: ParquetTable,
    pending_payments: ParquetTable,
    matches: ParquetTable,
) -> None:
    """Match one batch. All three writes are idempotent, and a voucher stays pending until its match is committed.

    Pending vouchers are looked up only by the batch's application ids, so old unmatched vouchers add no cost.
    """
    is_payment = F.col("voucher_id").isNotNull()
    join_key = "application_id"
    applications = Batch(
        conform_to_schema(batch_df.filter(~is_payment), _APPLICATION_SCHEMA), join_key
    )
    known_applications.append(applications.unseen_in(known_applications), [join_key])

    resolved_df = null_safe_semi_join(
        applications.related(pending_payments), applications.rows, [join_key]
    )
    payments = Batch(
        conform_to_schema(batch_df.filter(is_payment), _PAYMENT_SCHEMA).unionByName(
            resolved_df
        ),
        join_key,
    )
    candidates_df = payments.related(known_applications).withColumn(
        "found", F.lit(True)
    )
    new_payments_df = payments.unseen_in(matches, "voucher_id")
    with materialize(
        join_parents(new_payments_df, candidates_df, join_key, rows=payments.size)
    ) as joined:
        days_to_pay = days_between("applied_on", "payment_date")
        matches.append(
            conform_to_schema(
                joined.frame.filter("found"), MATCH_SCHEMA, {"days_to_pay": days_to_pay}
            ),
            [join_key],
        )
        unmatched_df = conform_to_schema(
            joined.frame.filter(F.isnull("found")), _PAYMENT_SCHEMA
        )
        pending_payments.swap(
            resolved_df.select(join_key),
            null_safe_anti_join(
                unmatched_df, payments.related(pending_payments), ["voucher_id"]
            ),
        )
