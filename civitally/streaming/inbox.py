"""Stream incoming Parquet files until all available data has been processed.

Spark delivers each batch to the sink at least once, so every sink in this package is idempotent. Rows written to a
table are never filtered by an event-time watermark, because offices can submit data months late.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from civitally.operators.shaping import SchemaLike
from civitally.sources.files import Folder

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_UNBOUNDED_DAYS = 36_500


@dataclass(frozen=True)
class Inbox:
    """A landing directory for incoming files. ``files_per_batch`` keeps a large backlog from becoming one huge batch.

    A stream tracks every file it has processed, unless ``memory_days`` limits that history. It then ignores files
    modified more than that many days before the newest one, so set it only if files arrive freshly written.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    memory_days: int | None = None

    def stream(self, schema: SchemaLike) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.option(
            "maxFileAge", f"{self.memory_days or _UNBOUNDED_DAYS}d"
        ).parquet(self.path)


def catch_up(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], object],
    state_partitions: int | None = None,
) -> None:
    """Process all data that has arrived since the offsets saved in ``checkpoint``, then stop.

    For a streaming aggregation, batches contain the updated groups and ``state_partitions`` sizes the state store.
    """
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(availableNow=True)
        .outputMode("update")
    )
    with (
        _override_shuffle_partitions(stream_df.sparkSession, state_partitions)
        if state_partitions
        else nullcontext()
    ):
        query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count. A query copies the session config at start and has no such option."""
    original_count = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
    spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, count)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original_count)


def get_stream_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the id of the query that owns a checkpoint. Batch ids are only unique within a query."""
    return Folder(spark, checkpoint).read_json("metadata")["id"]
