"""Convert legacy ARC archives to WARC, deduplicating payloads.

The archives are streamed twice and payloads are never shuffled. The first pass collects digests, which Spark uses to
select the original record for each payload. The second writes one WARC file per ARC file, with the same records in
the same order. File names and record IDs are derived from the input, so task retries and reruns write identical bytes.
"""

import hashlib
import ipaddress
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.arc import ArcRecord, open_archive, read_arc
from civitally.llm.storage import create_file
from civitally.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    compress_record,
    labelled_digest,
    list_archives,
    scan_archives,
    split_http_response,
)
from civitally.operators.skew import join_parents, task_count
from civitally.sources.files import Folder
from civitally.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_CAPTURE_SCHEMA = "path string, offset long, record_id string, url string, date string, http_head string, digest binary"
_REPORT_SCHEMA = "source string, warc string, records long, revisits long"


def convert_arc(
    spark: SparkSession,
    source: str,
    destination: str,
    min_revisit_bytes: int = 1000,
    keep_least: Column | str = "date",
    gzip_level: int = 1,
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under ``source`` to WARC. Return one row per file with its
    ``source`` and ``warc`` paths and its ``records`` and ``revisits`` counts.

    A version block becomes a warcinfo record, an HTTP response a response record, and anything else a resource record.
    Responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: one keeps its payload and the
    others become revisit records that refer to it. The original is the one with the lowest ``keep_least``, an
    expression over ``date``, ``url`` and ``http_head``; nulls sort last, and ties are broken by file path and offset.

    Empty payloads and duplicate records get no special handling, and a directory without archives returns no rows.
    A corrupt archive fails the job before anything is written, with an error that names the file.
    """
    files_df = list_archives(spark, source, "arc")
    output_dir = Folder(spark, destination).uri
    source_prefix = f"{Folder(spark, source).uri}/"
    Folder(spark, destination).create()

    def extract_captures(path: str, stream: BinaryIO) -> Iterator[tuple[dict, int]]:
        for record in read_arc(stream):
            http_head, payload = split_http_response(record.content)
            if http_head and len(payload) >= min_revisit_bytes:
                row = {
                    "path": path,
                    "offset": record.offset,
                    **_identity_fields(path.removeprefix(source_prefix), record),
                }
                # SHA-1 has known collisions, so compare payloads by SHA-256.
                yield row | {
                    "http_head": http_head.decode("latin-1"),
                    "digest": hashlib.sha256(payload).digest(),
                }, len(http_head)

    def convert_group(key: tuple, revisits: pa.Table) -> pa.Table:
        path = key[0].as_py()
        originals = dict(
            zip(
                revisits["offset"].to_pylist(),
                revisits["original"].to_pylist(),
                strict=True,
            )
        )
        return pa.Table.from_pylist(
            [
                _convert_file(
                    path,
                    path.removeprefix(source_prefix),
                    output_dir,
                    originals,
                    gzip_level,
                )
            ]
        )

    captures_df = scan_archives(files_df, extract_captures, _CAPTURE_SCHEMA)
    rank = F.col(keep_least) if isinstance(keep_least, str) else keep_least
    with materialize(captures_df.withColumn("rank", rank).drop("http_head")) as ranked:
        original = F.expr(
            "min_by(struct(record_id, url, date), struct(isnull(rank), rank, path, offset))"
        )
        payloads_df = ranked.frame.groupBy("digest").agg(
            original.alias("original"), F.count("*").alias("copies")
        )
        duplicates_df = join_parents(
            ranked.frame,
            payloads_df.filter("copies > 1"),
            "digest",
            "inner",
            ranked.rows,
        )
        revisits_df = duplicates_df.filter("record_id != original.record_id").select(
            "path", "offset", "original"
        )
        # These few rows represent entire files, so adaptive query execution must not coalesce their partitions.
        tasks_df = revisits_df.unionByName(
            files_df, allowMissingColumns=True
        ).repartition(task_count(spark), "path")
        return materialize(
            tasks_df.groupBy("path").applyInArrow(convert_group, _REPORT_SCHEMA)
        ).frame


def _convert_file(
    path: str,
    relative_path: str,
    output_dir: str,
    originals: dict[int, dict],
    gzip_level: int,
) -> dict:
    stem = relative_path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
    file_name = (
        f"{stem}-{hashlib.sha1(relative_path.encode()).hexdigest()[:12]}.warc.gz"
    )
    report = {
        "source": path,
        "warc": f"{output_dir}/{file_name}",
        "records": 0,
        "revisits": 0,
    }
    with open_archive(path) as stream, create_file(report["warc"]) as out:
        for record in read_arc(stream):
            identity = _identity_fields(relative_path, record)
            if record.is_version_block:
                warcinfo_id = identity["record_id"]
                fields, block = _build_warcinfo_record(record, relative_path, file_name)
            else:
                fields, block = _build_capture_record(
                    record, originals.get(record.offset)
                )
                fields |= {
                    "WARC-Target-URI": identity["url"],
                    "WARC-Warcinfo-ID": warcinfo_id,
                }
            fields |= {
                "WARC-Record-ID": identity["record_id"],
                "WARC-Date": identity["date"],
            }
            out.write(compress_record(fields, block, gzip_level))
            report["records"] += 1
            report["revisits"] += record.offset in originals
    return report


def _identity_fields(relative_path: str, record: ArcRecord) -> dict[str, str]:
    """Return the WARC record's ID, URL and date. The ID is derived from the ARC path, offset, date and URL."""
    url = quote(record.url, _URI_SAFE_CHARS)
    date = f"{record.date.isoformat()}Z"
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{relative_path} {record.offset} {date} {url}"
    )
    return {"record_id": f"<{record_id.urn}>", "url": url, "date": date}


def _build_warcinfo_record(
    record: ArcRecord, relative_path: str, file_name: str
) -> tuple[dict[str, str], bytes]:
    """Build a warcinfo record with one field per non-blank line of the ARC version block."""
    lines = [
        b"format: WARC File Format 1.1",
        b"converted-from: " + quote(relative_path).encode(),
    ]
    lines += [
        b"arc-version-block: " + line
        for line in record.content.splitlines()
        if line.strip()
    ]
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return fields, b"".join(line + b"\r\n" for line in lines)


def _build_capture_record(
    record: ArcRecord, original: dict[str, str] | None
) -> tuple[dict[str, str], bytes]:
    http_head, payload = split_http_response(record.content)
    if http_head:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
        }
    else:
        content_type = (
            " ".join(record.content_type.split())
            if "/" in record.content_type
            else None
        )
        fields = {
            "WARC-Type": "resource",
            "Content-Type": content_type or "application/octet-stream",
        }
    if _is_known_ip_address(record.ip):
        fields["WARC-IP-Address"] = record.ip
    fields |= {f"ARC-{name.title()}": value for name, value in record.details.items()}
    fields["WARC-Payload-Digest"] = labelled_digest(payload)
    if not original:
        return fields, record.content
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Truncated": "length",
    }
    return fields | revisit_fields, http_head


def _is_known_ip_address(address: str) -> bool:
    """Check for a valid, specified IP address. ARC files record an unknown address as 0.0.0.0 or a dash."""
    try:
        return not ipaddress.ip_address(address).is_unspecified
    except ValueError:
        return False
