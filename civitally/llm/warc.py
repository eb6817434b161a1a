"""WARC 1.1 record serialization and parsing, and readers for directories of WARC archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.llm.arc import ArchiveError, open_archive, read_exact
from civitally.operators.skew import join_parents
from civitally.workspace import materialize

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"

_HTTP_HEAD_PATTERN = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = (
    "file string, record_type string, record_id string, date string, target_uri string, refers_to string, "
    "payload_sha1 string, http_head string, payload_bytes long, payload binary"
)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line and headers) and payload. A non-HTTP block is all payload."""
    head = _HTTP_HEAD_PATTERN.match(block)
    return (head[0], block[head.end() :]) if head else (b"", block)


def labelled_digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def compress_record(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to any record."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block), level, wbits=31
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its block, validated against its SHA-1 digest."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/1."):
            raise ArchiveError(f"a record begins with {line[:20]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        if not fields.get("content-length", "").isdigit():
            raise ArchiveError(
                f"record {fields.get('warc-record-id')} declares no length"
            )
        block = read_exact(stream, int(fields["content-length"]))
        if _parse_sha1_hex(fields.get("warc-block-digest")) not in (
            None,
            hashlib.sha1(block).hexdigest(),
        ):
            raise ArchiveError(
                f"record {fields.get('warc-record-id')} doesn't match its digest"
            )
        yield fields, block


def list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of every plain or gzipped file in the folder with the given extension."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return spark.read.load(folder, "binaryFile", **options).select("path")


def scan_archives(
    files_df: DataFrame,
    parse_file: Callable[[str, BinaryIO], Iterable[tuple[dict, int]]],
    schema_ddl: str,
) -> DataFrame:
    """Read each file with ``parse_file(path, stream)``, which yields (row, size) pairs. Sizes are used for batching."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, buffered_bytes = [], 0
            with open_archive(path) as stream:
                try:
                    for row, size in parse_file(path, stream):
                        rows.append(row)
                        if (
                            buffered_bytes := buffered_bytes + size + len(path)
                        ) > _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, buffered_bytes = [], 0
                except (ArchiveError, EOFError, zlib.error) as error:
                    raise ArchiveError(f"{path} is damaged: {error}") from error
            yield pa.RecordBatch.from_pylist(rows, schema)

    return files_df.mapInArrow(scan_partition, schema_ddl)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Return one row per record in the folder's WARC archives.

    Files are streamed, and a corrupt file fails the job with an error that names it. ``payload_sha1`` is the declared
    digest in hex. ``payload_bytes`` and ``payload`` (null unless ``payloads`` is true) describe the payload stored in
    the record itself, which is empty for a revisit.
    """

    def parse_file(path: str, stream: BinaryIO) -> Iterator[tuple[dict, int]]:
        for fields, block in parse_records(stream):
            is_http = fields.get("content-type", "").startswith("application/http")
            head, payload = split_http_response(block) if is_http else (b"", block)
            row = {
                "file": path,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "date": fields.get("warc-date"),
                "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to"),
                "payload_sha1": _parse_sha1_hex(fields.get("warc-payload-digest")),
                "http_head": head.decode("latin-1"),
                "payload_bytes": len(payload),
                "payload": payload if payloads else None,
            }
            yield row, len(block)

    return scan_archives(
        list_archives(spark, folder, "warc"), parse_file, _RECORD_SCHEMA
    )


def read_captures(
    spark: SparkSession, folder: str, name: Column | str = "record_id"
) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit to the response that stores its payload.

    ``name`` is an expression over the ``read_warc`` columns that identifies a capture. The result has ``name``, the
    full payload's ``payload_bytes`` and ``payload_sha1``, ``record_type``, and, for a revisit, the original response's
    name in ``refers_to``. If that response isn't in the folder, ``refers_to`` and ``payload_bytes`` are null.
    """
    records_df = read_warc(spark, folder, payloads=False).where(
        "record_type IN ('response', 'revisit')"
    )
    name_col = F.col(name) if isinstance(name, str) else name
    join_key = F.coalesce("refers_to", "record_id").alias("holder")
    captures = materialize(
        records_df.select(
            name_col.alias("name"),
            "record_type",
            "payload_sha1",
            "payload_bytes",
            join_key,
        )
    )
    responses_df = captures.frame.where("record_type = 'response'").selectExpr(
        "holder", "name AS original", "payload_bytes"
    )
    return join_parents(
        captures.frame.drop("payload_bytes"), responses_df, "holder", rows=captures.rows
    ).selectExpr(
        "name",
        "payload_bytes",
        "payload_sha1",
        "record_type",
        "if(record_type = 'revisit', original, NULL) refers_to",
    )


def _parse_sha1_hex(digest: str | None) -> str | None:
    """Convert a labelled base32 or base16 SHA-1 digest to hex. Return None if it is missing or not SHA-1."""
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )
