"""Streaming replication of the wide tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.dedup import keep_last
from civitally.operators.shaping import (
    SchemaLike,
    to_dataframe_schema,
    add_source_column,
)
from civitally.plans.sync.driving_replica import LINEAGE_COLUMN, SOURCE_TABLE
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import DRIVING_LICENSES
from civitally.streaming.batches import Batch
from civitally.streaming.inbox import Inbox, catch_up, get_stream_id


def stream_mirror(
    inbox: Inbox, destination: Destination, checkpoint: str, key: str = "id"
) -> None:
    """Read incoming rows with the destination's schema and upsert them by key, keeping the latest file's row."""
    arrival_order = F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"
    )
    stream_df = inbox.stream(to_dataframe_schema(destination.layout())).withColumn(
        "_arrival", arrival_order
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        destination.upsert(
            keep_last(batch_df, [key], ["_arrival"]).drop("_arrival"), [key]
        )

    catch_up(stream_df, checkpoint, upsert_batch)


def stream_latest_versions(
    inbox: Inbox,
    destination: ParquetTable,
    checkpoint: str,
    layout: SchemaLike = DRIVING_LICENSES,
) -> None:
    """Keep the version with the latest ``updated_at`` for each id, regardless of arrival order."""
    destination.create(layout)
    catch_up(
        inbox.stream(layout),
        checkpoint,
        lambda batch_df, _: upsert_latest_versions(destination, batch_df),
    )


def upsert_latest_versions(destination: Destination, versions: DataFrame) -> None:
    """Upsert the latest version of each id, unless the destination already has the same or a newer one."""
    Batch(versions, "id").merge_latest(
        destination, keep_last(versions, ["id"], ["updated_at"]), ["id"], ["updated_at"]
    )


def stream_version_archive(
    inbox: Inbox,
    archive: ParquetTable,
    checkpoint: str,
    layout: SchemaLike = DRIVING_LICENSES,
    source_name: str = SOURCE_TABLE,
) -> None:
    """Append every version (id and ``updated_at``) exactly once. See ``read_batch_metrics`` for per-batch counts.

    Rows are deduplicated against the archive itself, so duplicates are detected no matter how late they arrive.
    """
    stream_df = add_source_column(inbox.stream(layout), LINEAGE_COLUMN, source_name)
    archive.create(stream_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = {
            "stream": get_stream_id(archive.spark, checkpoint),
            "batch": batch_id,
        }
        if not progress.items() <= archive.note().items():
            batch = Batch(batch_df, "id")
            archive.expect_ids("id", batch.span)
            archive.append(
                batch.unseen_in(archive, "updated_at"),
                ["id"],
                note=progress | {"received": batch.size},
            )

    catch_up(stream_df, checkpoint, append_batch)


def read_batch_metrics(archive: ParquetTable) -> DataFrame:
    """Return the received, inserted and skipped row counts of each batch, read from its commit metadata."""
    commits = archive.versions.read(
        "inserted bigint, note struct<stream: string, batch: bigint, received: bigint>"
    )
    skipped = F.col("note.received") - F.col("inserted")
    return commits.filter(F.col("note.batch").isNotNull()).select(
        "note.*", "inserted", skipped.alias("skipped")
    )
