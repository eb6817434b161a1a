"""On-disk storage of token ids, sorted by ``doc_id``, with random access to individual documents.

A store is a directory of seekable Zstandard files with one frame per document. Each file's metadata holds the byte
width of a token id, the number of leading documents with a null ``doc_id``, and the ``doc_id`` of the rest. The Parquet
``manifest`` has one row per file, with its ``doc_id`` range and global token offset. The manifest is written last, so
its presence marks the store as complete.
"""

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm import arrays
from civitally.llm.seekable_zstd import SeekableReader, SeekableWriter
from civitally.llm.storage import create_file, open_file
from civitally.llm.texts import split_text_batches, to_text_rows, total_text_bytes
from civitally.llm.token_encoder import TokenEncoder
from civitally.operators.joins import join_as_of
from civitally.operators.ordered import SlicedWindow, RunningTotal
from civitally.operators.skew import task_count
from civitally.sources.files import Folder
from civitally.workspace import materialize

MANIFEST_DIR = "manifest"

_MANIFEST_SCHEMA = (
    "file string, first_id long, last_id long, documents long, tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_METADATA_HEADER_FORMAT = "<QQ"
_READ_BYTES = 4 << 20


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = 64 << 20,
    level: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write a new store at ``path``, and return its manifest.

    Files are streamed and hold about the same number of documents, averaging ``file_bytes`` of text. A null or empty
    text is stored as just ``end_id``, and no text is truncated. Every row is stored, sorted by ``doc_id`` (nulls first)
    and then by text. Other columns are ignored. Empty input produces a store with no token files.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = Folder(spark, path)
    if MANIFEST_DIR in folder:
        raise FileExistsError(f"{path} already holds a token store")
    uri, text_df = folder.uri, to_text_rows(docs)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # groupby yields one group per non-empty partition, so empty partitions write no file.
        for partition_id, group in groupby(
            split_text_batches(batches), lambda _: TaskContext.get().partitionId()
        ):
            yield _write_file(
                uri,
                f"tokens-{partition_id:010d}.zst",
                group,
                TokenEncoder(tokenizer_json),
                end_id,
                level,
            )

    partitioned_df = text_df.repartitionByRange(
        max(1, math.ceil(total_text_bytes(text_df) / file_bytes)), "doc_id"
    )
    with materialize(
        partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
    ) as files:
        totals_df = SlicedWindow(files.frame, [], ["file"], files.rows).scan(
            files.frame, end=RunningTotal("tokens")
        )
        manifest_df = totals_df.selectExpr(
            *files.frame.columns, "end - tokens AS start"
        )
        manifest_df.write.parquet(folder.path_of(MANIFEST_DIR))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        Folder(spark, path).path_of(MANIFEST_DIR)
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose ``doc_id`` is in ``doc_ids_df``.

    Only the selected frames are read and validated. Each row has ``doc_id``, ``start`` (the global token offset),
    ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers. Null, duplicate or unknown requested ids add
    no rows.
    """
    manifest_df = read_manifest(spark, path)
    uri = Folder(spark, path).uri
    if doc_ids_df is None:
        requests_df = manifest_df.selectExpr(
            "file", "start", "CAST(NULL AS array<long>) AS doc_ids"
        )
    else:
        keys_df = doc_ids_df.selectExpr(
            "0 AS store", "bigint(doc_id) AS doc_id"
        ).distinct()
        joined_df = join_as_of(
            keys_df,
            manifest_df.selectExpr("0 AS store", "*"),
            ["store"],
            "doc_id",
            "first_id",
            ["file"],
        )
        in_range_df = joined_df.filter("doc_id <= last_id")
        requests_df = in_range_df.groupBy("file", "start").agg(
            F.collect_list("doc_id").alias("doc_ids")
        )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for request in (request for batch in batches for request in batch.to_pylist()):
            yield from _read_file(
                f"{uri}/{request['file']}", request["start"], request["doc_ids"]
            )

    return requests_df.repartition(task_count(spark)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _write_file(
    folder: str,
    name: str,
    batches: Iterable[pa.RecordBatch],
    encoder: TokenEncoder,
    end_id: int,
    level: int,
) -> pa.RecordBatch:
    end_token = np.array(end_id, encoder.dtype).tobytes()
    doc_ids = []
    doc_count = 0
    token_count = 0
    with create_file(f"{folder}/{name}") as out:
        writer = SeekableWriter(out, level)
        for batch in batches:
            for token_bytes in encoder.encode(batch["text"].to_pylist()):
                writer.add(token_bytes + end_token)
                token_count += len(token_bytes) // len(end_token) + 1
            doc_ids += batch["doc_id"].drop_null().to_pylist()
            doc_count += len(batch)
        header = struct.pack(
            _METADATA_HEADER_FORMAT, len(end_token), doc_count - len(doc_ids)
        )
        writer.finish(header + np.array(doc_ids, "<i8").tobytes())
    first_id, last_id = (doc_ids[0], doc_ids[-1]) if doc_ids else (None, None)
    stats = {
        "first_id": first_id,
        "last_id": last_id,
        "documents": doc_count,
        "tokens": token_count,
    }
    return pa.record_batch(
        {"file": [name]}
        | {key: pa.array([value], pa.int64()) for key, value in stats.items()}
    )


def _read_file(
    uri: str, start: int, requested_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as file:
        reader = SeekableReader(file, uri)
        width, null_id_count = struct.unpack_from(_METADATA_HEADER_FORMAT, reader.note)
        non_null_ids = np.frombuffer(
            reader.note, "<i8", offset=struct.calcsize(_METADATA_HEADER_FORMAT)
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(null_id_count, pa.int64()), pa.array(non_null_ids)]
        )
        lengths = reader.sizes // width
        index = pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + np.cumsum(lengths) - lengths,
                "n_tokens": lengths,
            }
        )

        frame_indices = (
            np.arange(len(lengths))
            if requested_ids is None
            else null_id_count + np.flatnonzero(np.isin(non_null_ids, requested_ids))
        )
        for span_start, span_end in zip(
            *arrays.merge_spans(frame_indices, frame_indices + 1), strict=True
        ):
            for chunk in arrays.slices_by_size(
                reader.sizes[span_start:span_end], _READ_BYTES
            ):
                frames = reader.frames(
                    span_start + chunk.start, span_start + chunk.stop
                )
                token_ids = [
                    np.frombuffer(frame, f"<u{width}").astype("<u4").tobytes()
                    for frame in frames
                ]
                yield index[span_start:span_end][chunk].append_column(
                    "ids", pa.array(token_ids, pa.binary())
                )
