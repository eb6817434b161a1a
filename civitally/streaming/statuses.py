"""Tables updated incrementally from the stream of status changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.dedup import keep_last
from civitally.operators.merge import null_safe_semi_join
from civitally.operators.shaping import normalize_nulls, conform_to_schema
from civitally.plans.sync.hunting_history import (
    KEY,
    get_daily_statuses,
    get_paid_applications,
)
from civitally.plans.systems import APPLICATION_KEY, HUNTING, filter_by_system
from civitally.sources.catalog import Tables
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import APPLICATION_HISTORIES
from civitally.streaming.batches import Batch
from civitally.streaming.inbox import Inbox, catch_up

PAID_HISTORY_SCHEMA = """
    application_id bigint, status_id bigint, status_update_date date, history_id bigint, status_title string,
    status_created_date date, user_id bigint, total_amount decimal(15,2), payment_date date
"""

CURRENT_STATUS_SCHEMA = """
    source_db string, application_id bigint, history_id bigint, status_id bigint, to_department_id bigint,
    updated_at timestamp_ntz, history_rows bigint
"""


def stream_paid_history(
    inbox: Inbox, tables: Tables, destination: ParquetTable, checkpoint: str
) -> None:
    """Enrich hunting history with application, payment and status title, keeping the highest ``history_id`` per key.

    ``tables`` provides the hunting applications, vouchers and lookups. Records of unpaid applications are dropped.
    """
    destination.create(PAID_HISTORY_SCHEMA)

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        batch = Batch(batch_df, "application_id")
        applications = batch.related(
            tables["hunting_applications"].withColumnRenamed("id", "application_id")
        )
        paid_applications = get_paid_applications(
            applications, batch.related(tables["vouchers"])
        )
        enriched_df = get_daily_statuses(batch_df, tables["lookups"]).join(
            paid_applications, "application_id"
        )
        batch.merge_latest(
            destination,
            normalize_nulls(conform_to_schema(enriched_df, PAID_HISTORY_SCHEMA)),
            KEY,
            ["history_id"],
        )

    catch_up(
        filter_by_system(inbox.stream(APPLICATION_HISTORIES), HUNTING),
        checkpoint,
        merge_batch,
    )


def stream_latest_status(
    inbox: Inbox, destination: ParquetTable, checkpoint: str
) -> None:
    """Maintain the history record with the highest id and the record count for each application.

    Incrementing a count is not idempotent, so records are first deduplicated by id into a journal of numbered entries.
    Every commit to the destination then stores the number of the last entry applied.
    """
    destination.create(CURRENT_STATUS_SCHEMA)
    stream_df = inbox.stream(APPLICATION_HISTORIES).filter(
        F.isnotnull("application_id")
    )
    history_df = conform_to_schema(
        stream_df, CURRENT_STATUS_SCHEMA, {"history_id": "id"}
    ).drop("history_rows")
    journal = ParquetTable(destination.spark, destination.folder.path_of("journal"))
    journal.create(history_df.schema.toNullable().add("entry", "long"))

    def apply_last_entry() -> int:
        latest = journal.note() or {"entry": 0}
        if latest["entry"] > destination.note().get("entry", 0):
            entry_df = (
                journal.between("history_id", *latest["ids"])
                .filter(F.col("entry") == latest["entry"])
                .drop("entry")
            )
            existing_df = null_safe_semi_join(
                Batch(entry_df, "application_id").related(destination),
                entry_df,
                APPLICATION_KEY,
            )
            updates_df = _get_latest_history_record(
                entry_df.withColumn("history_rows", F.lit(1)).unionByName(existing_df)
            )
            destination.upsert(
                updates_df, APPLICATION_KEY, note={"entry": latest["entry"]}
            )
        return latest["entry"]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch = Batch(batch_df, "history_id")
        entry_id = apply_last_entry() + 1
        metadata = {
            "entry": entry_id,
            "ids": [batch.span.min_id or 0, batch.span.max_id or 0],
        }
        journal.expect_ids("history_id", batch.span)
        journal.append(
            batch.unseen_in(journal).withColumn("entry", F.lit(entry_id)),
            ["history_id"],
            metadata,
        )
        apply_last_entry()

    catch_up(history_df, checkpoint, process_batch)


def _get_latest_history_record(df: DataFrame) -> DataFrame:
    latest_df = keep_last(
        df, APPLICATION_KEY, ["history_id"], counted=F.sum("history_rows")
    )
    return latest_df.drop("history_rows").withColumnRenamed("counted", "history_rows")
