"""Corpus-wide lookups for keys too numerous to store as Spark rows, such as one key per few bytes of text.

Documents are partitioned into blocks of a few megabytes, and the key space into the same number of shards. Each block
reduces its keys locally and sends each shard its keys as one compressed row, a *message*. Spark groups the messages by
receiver into one partition per task, and each task processes its receivers sequentially. A shard responds in request
order, so responses need no keys. The larger the corpus, the fewer records a message holds, down to one per row.

A block is either materialized, or determined by its rows' contents and sorted by them. A retried task therefore sends
the same requests as the original attempt.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    configure_allocator,
    stable_argsort,
)
from civitally.llm.texts import total_text_bytes
from civitally.operators.shaping import create_empty_df
from civitally.operators.skew import task_count
from civitally.workspace import Materialized, materialize, create_scratch_folder

MESSAGE_SCHEMA = "sender int, receiver int, kind string, payload binary"

_MIN_PARTITION_BYTES = 128 << 10
# Starting a Python task costs about as much as running a lightweight step on one block.
_GROUPS_PER_TASK = 12
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Message payloads are already compressed.
    "spark.sql.parquet.compression.codec": "uncompressed",
    # Arrow pools small buffers, but makes a new allocation for each large one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
}

Step = Callable[[int, pa.Table], pa.Table]


def choose_partition_count(
    spark: SparkSession, total_bytes: int, max_partition_bytes: int
) -> int:
    """Return a partition count that respects ``max_partition_bytes`` and, given enough data, keeps every task busy."""
    return max(
        1,
        math.ceil(total_bytes / max_partition_bytes),
        min(task_count(spark), total_bytes // _MIN_PARTITION_BYTES),
    )


def group_round_robin(
    df: DataFrame, group_col: str, num_groups: int | None = None
) -> GroupedData:
    """Assign numbered groups to tasks round-robin. If ``num_groups`` is known, each task gets several groups.

    Hash partitioning would skew the load, and adaptive query execution assumes that small inputs mean little work.
    """
    spark = df.sparkSession
    num_tasks = task_count(df.sparkSession)
    if num_groups is not None:
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(
            num_tasks,
            num_cores * math.ceil(max(num_groups, 1) / (num_cores * _GROUPS_PER_TASK)),
        )
    return df.repartitionById(num_tasks, group_col).groupBy(group_col)


@dataclass(frozen=True)
class Blocks:
    """Rows from ``to_text_rows`` grouped into ``count`` blocks. All passes in a query reuse one shuffle of the texts."""

    groups: GroupedData
    count: int

    @classmethod
    def of(cls, df: DataFrame, block_bytes: int) -> "Blocks":
        num_blocks = choose_partition_count(
            df.sparkSession, total_text_bytes(df), block_bytes
        )
        block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
        return cls(
            group_round_robin(df.withColumn("block", block_id), "block"), num_blocks
        )

    def ask(self, step: Step) -> DataFrame:
        """Apply ``step`` to each block's id and rows, and return the messages it produces."""
        return self.groups.applyInArrow(
            lambda key, rows: step(key[0].as_py(), _sort_block(rows)), MESSAGE_SCHEMA
        )

    def hear(
        self,
        responses: DataFrame,
        step: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Apply ``step`` to each block's id, rows and received messages (responses and notes), producing ``schema``."""
        keyed_responses = responses.withColumn(
            "block", F.expr("greatest(receiver, ~receiver)")
        )
        return self.groups.cogroup(
            group_round_robin(keyed_responses, "block")
        ).applyInArrow(
            lambda key, rows, received: step(
                key[0].as_py(), _sort_block(rows), received
            ),
            schema,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.drop_columns("block").sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )


def map_by_receiver(
    messages: DataFrame,
    step: Step,
    num_receivers: int | None = None,
    schema: str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Apply ``step`` to each receiver's id and messages, producing ``schema``. Notes pass through unchanged."""

    def process_group(key: tuple, received: pa.Table) -> pa.Table:
        return (
            step(receiver_id, received)
            if (receiver_id := key[0].as_py()) >= 0
            else received
        )

    return group_round_robin(messages, "receiver", num_receivers).applyInArrow(
        process_group, schema
    )


def map_each_message(
    messages: DataFrame, kind: str, step: Step, schema: str = MESSAGE_SCHEMA
) -> DataFrame:
    """Like ``map_by_receiver`` but without a shuffle, for a ``kind`` that has one message per receiver."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_allocator()
        for message in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            yield from step(
                message["receiver"][0].as_py(), pa.table(message)
            ).to_batches()

    return filter_by_kind(messages, kind).mapInArrow(process_batches, schema)


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    return messages.filter(F.col("kind").isin(*kinds))


def replicate_shards(shards: DataFrame, num_replicas: int) -> DataFrame:
    """Replicate each stored shard to serve more blocks than it was built for.

    Block ``b`` queries replica ``b % num_replicas``.
    """
    first_replica = F.col("receiver") * num_replicas
    return shards.withColumn(
        "receiver",
        F.explode(F.sequence(first_replica, first_replica + num_replicas - 1)),
    )


def store(df: DataFrame, **metrics: Column) -> Materialized:
    """Materialize ``df`` and delete its shuffle files immediately instead of waiting for garbage collection.

    Spark only offers this as a session setting, so the query runs in a copy of its session to avoid affecting others.
    """
    spark = df.sparkSession
    isolated_session = df.sparkSession.newSession()
    for key, value in (spark.conf.getAll | _MATERIALIZE_CONF).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    materialized = materialize(
        create_empty_df(isolated_session, df.schema).union(df),
        create_scratch_folder(spark, "step"),
        **metrics,
    )
    return replace(
        materialized,
        frame=spark.read.schema(df.schema).parquet(materialized.folder.path),
    )


def pack_note(records: np.ndarray, block_id: int) -> pa.Table:
    """Pack a 'note': a message from a block to itself, delivered with its next responses.

    The receiver id is negative, so it never matches a shard.
    """
    return pack_state(records, ~block_id, "note")


def pack_state(records: np.ndarray, owner_id: int, kind: str) -> pa.Table:
    """Pack a block's or shard's own records into a single message for storage."""
    return pack_messages(records, np.full(len(records), owner_id, np.int32), 0, kind)


def pack_messages(
    records: np.ndarray, receivers: np.ndarray, sender: int, kind: str = ""
) -> pa.Table:
    """Serialize NumPy records into one ``MESSAGE_SCHEMA`` row per receiver. Records must be sorted by receiver."""
    starts = np.flatnonzero(run_start_mask(receivers))
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = np.empty(len(starts), object)
    for count, indices in _group_by_size(np.diff(starts, append=len(records))):
        rows = records.take(starts[indices, None] + np.arange(count))
        record_bytes = rows.view(np.uint8).reshape(len(indices), count, -1)
        packed = np.empty(rows.nbytes, np.uint8)
        for record_view, packed_view in _fields(record_bytes, packed, records.dtype):
            packed_view[:] = record_view
        payloads[indices] = np.fromiter(
            map(compress, packed.reshape(len(indices), -1)), object
        )
    columns = {
        "sender": np.full(len(starts), sender, np.int32),
        "receiver": receivers[starts].astype(np.int32),
        "kind": pa.repeat(kind, len(starts)),
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def unpack_messages(
    messages: pa.Table, dtype: np.dtype, kind: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the messages of one ``kind``. Return the records and each record's sender, sorted by sender."""
    selected = np.flatnonzero(pc.equal(messages["kind"], kind))
    selected = selected[np.argsort(messages["sender"].to_numpy()[selected])]
    compressed = messages["payload"].take(selected).to_numpy()
    payloads = np.fromiter(
        map(zstandard.ZstdDecompressor().decompress, compressed), object
    )
    counts = np.fromiter(map(len, payloads), np.int64) // dtype.itemsize
    offsets = lengths_to_offsets(counts)
    records = np.empty(counts.sum(), f"V{dtype.itemsize}")
    for count, indices in _group_by_size(counts):
        record_bytes = np.empty((len(indices), count, dtype.itemsize), np.uint8)
        for record_view, packed_view in _fields(
            record_bytes, np.frombuffer(b"".join(payloads[indices]), np.uint8), dtype
        ):
            record_view[:] = packed_view
        records.put(
            offsets[indices, None] + np.arange(count), record_bytes.view(records.dtype)
        )
    return records.view(dtype), np.repeat(
        messages["sender"].to_numpy()[selected], counts
    )


def _group_by_size(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Group message indices by record count, so that many small messages take only a few vectorized operations."""
    order = stable_argsort(counts)
    groups = np.split(order, np.flatnonzero(run_start_mask(counts[order])))[1:]
    return ((int(counts[indices[0]]), indices) for indices in groups)


def _fields(
    record_bytes: np.ndarray, packed: np.ndarray, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching views of each field's bytes in the record and packed layouts, indexed by message, record and byte.

    Numeric values (signed or floating point) are byte-shuffled, which groups their similar high bytes together.
    Hashes and text (unsigned) are packed value by value, which lets the compressor find repeated values.
    """
    num_messages, count, _ = record_bytes.shape
    for field_dtype, offset in dtype.fields.values():
        field_bytes = packed.reshape(num_messages, -1)[
            :, count * offset : count * (offset + field_dtype.itemsize)
        ]
        if field_dtype.base.kind == "u":
            yield record_bytes[
                :, :, offset : offset + field_dtype.itemsize
            ], field_bytes.reshape(num_messages, count, -1)
        else:
            byte_planes = field_bytes.reshape(num_messages, -1, count)
            yield from (
                (record_bytes[:, :, offset + byte], byte_planes[:, byte])
                for byte in range(field_dtype.itemsize)
            )
