"""Utilities for passing documents to tasks as batches of UTF-8 bytes and splitting them into words."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.llm.arrays import lengths_to_offsets, slices_by_size

BATCH_BYTES = 2 << 20
WHITESPACE = b" \t\n\v\f\r"


def to_text_rows(
    docs: DataFrame, carry: bool = False, **extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes (null becomes empty), and any ``extra_columns`` computed from ``docs``.

    With ``carry``, all input columns are passed through in the ``row`` struct to avoid name collisions. The struct
    replaces the text with a not-null flag so that no text is transferred twice.
    """
    aliases = [f"c{index}" for index in range(len(docs.columns))]
    doc_id_col, text_col = (
        aliases[_position(docs, name)] for name in ("doc_id", "text")
    )
    select_exprs = [
        f"bigint({doc_id_col}) AS doc_id",
        f"binary(coalesce(string({text_col}), '')) AS text",
    ]
    if carry:
        fields = [
            f"{name} IS NOT NULL AS {name}" if name == text_col else name
            for name in aliases
        ]
        select_exprs.append(f"struct({', '.join(fields)}) AS row")
    return (
        docs.select("*", *extra_columns.values())
        .toDF(*aliases, *extra_columns)
        .selectExpr(*select_exprs, *extra_columns)
    )


def restore_original_rows(text_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Invert ``to_text_rows(docs, carry=True)`` for the remaining rows, using their current ``text``."""
    fields = [F.col(f"row.c{index}") for index in range(len(docs.columns))]
    text_index = _position(docs, "text")
    fields[text_index] = F.when(fields[text_index], F.col("text").cast("string"))
    return text_df.select(*fields).toDF(*docs.columns)


def _position(docs: DataFrame, name: str) -> int:
    if name not in docs.columns:
        raise ValueError(
            f"documents need a column named {name}, but have only {docs.columns}"
        )
    return docs.columns.index(name)


def total_text_bytes(text_df: DataFrame) -> int:
    return text_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has at most ``max_bytes`` of text. An oversized text is kept whole in its own batch."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def coalesce_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Like ``split_text_batches``, but also merge small batches. All columns count towards the merged size."""
    buffer: list[pa.RecordBatch] = []
    for batch in split_text_batches(batches, max(max_bytes // 8, 1)):
        if (
            buffer
            and sum(buffered.nbytes for buffered in buffer) + batch.nbytes > max_bytes
        ):
            yield pa.Table.from_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_texts(
    text_df: DataFrame,
    compute_columns: Callable[[pa.RecordBatch], Sequence],
    columns_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns ``compute_columns`` returns for each batch of ``to_text_rows`` output, without a shuffle.

    The ``text`` column is retained only if the input has the ``row`` struct of pass-through columns.
    """
    passthrough_cols = [
        name for name in text_df.columns if name != "text" or "row" in text_df.columns
    ]
    schema = StructType(
        [*text_df.select(passthrough_cols).schema, *StructType.fromDDL(columns_ddl)]
    )
    output_cols = schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, batch_bytes):
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *compute_columns(batch)],
                output_cols,
            )

    return text_df.mapInArrow(process_batches, schema)


def iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    """Yield space-joined, ASCII-lowercased shingles of ``size`` words. A shorter text with any words yields one."""
    words = text.lower().split()
    return map(
        b" ".join,
        zip(
            *(islice(words, offset, None) for offset in range(min(size, len(words)))),
            strict=False,
        ),
    )


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive 64-bit offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.LargeBinaryArray
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> "Words":
        """Lowercase ASCII letters and split each text into maximal runs of bytes that are not ``separators``."""
        data = separators[:1].join([b"", *texts, b""]).lower()
        is_word_byte = np.frombuffer(
            data.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        encoded = to_binary_array(
            data.translate(None, separators), lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def terminated(self) -> "Words":
        """Return a copy with a terminator appended to each text: the empty word, added last in the vocabulary."""
        vocabulary = pa.concat_arrays(
            [self.vocabulary, pa.array([b""], pa.large_binary())]
        )
        ids = np.insert(self.ids, self.offsets[1:], len(self.vocabulary))
        return Words(vocabulary, ids, lengths_to_offsets(self.counts + 1))
