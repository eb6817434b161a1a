"""Reader for the legacy ARC web archive format, versions 1 and 2."""

import gzip
import io
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from civitally.llm.storage import open_file

# Header line patterns by version. Old crawlers left spaces in URLs and content types, so the patterns anchor on
# the date and on the end of the line.
_HEADER_PREFIX_PATTERN = (
    rb"(?P<url>.*?) (?P<ip>\S+) (?P<date>\d{14}|\d{12}) (?P<content_type>.*)"
)
_HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX_PATTERN + rb" (?P<length>\d+)\s*"),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + rb" (?P<status>\S+) (?P<checksum>\S+) (?P<location>\S+) \S+ \S+ (?P<length>\d+)\s*"
    ),
}
_VERSION_BLOCK_PREFIX = b"filedesc://"
_GZIP_MAGIC = b"\x1f\x8b"


class ArchiveError(ValueError):
    """Raised when an archive is malformed, so its remaining records can't be located."""


@dataclass(frozen=True)
class ArcRecord:
    """A parsed ARC record. ``offset`` is in uncompressed bytes. ``details`` holds the version 2-only header fields."""

    offset: int
    url: bytes
    ip: str
    date: datetime
    content_type: str
    details: dict[str, str]
    content: bytes
    is_version_block: bool


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, decompressing it if it consists of gzip members."""
    with io.BufferedReader(open_file(uri), 1 << 20) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_exact(stream: BinaryIO, length: int) -> bytes:
    content = stream.read(length)
    if len(content) < length:
        raise ArchiveError(
            f"a record declares {length} bytes, but only {len(content)} are left"
        )
    return content


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield each record in the stream. A version block sets the header format for itself and subsequent records.

    Records are delimited only by their declared lengths, so content that resembles a header is never parsed as one.
    """
    version, position = None, 0
    while line := stream.readline():
        offset, position = position, position + len(line)
        if line.isspace():
            continue
        length = line.split()[-1]
        if not length.isdigit():
            raise ArchiveError(
                f"the header line at byte {offset} doesn't end in a length"
            )
        content = read_exact(stream, int(length))
        position += len(content)

        version_match = line.startswith(_VERSION_BLOCK_PREFIX) and re.match(
            rb"(\d+) \d+ ", content
        )
        version = int(version_match[1]) if version_match else version
        if version not in _HEADER_PATTERNS:
            raise ArchiveError(
                f"no version block of version 1 or 2 precedes byte {offset}"
            )
        yield _parse_record(offset, line, version, content, bool(version_match))


def _parse_record(
    offset: int, line: bytes, version: int, content: bytes, is_version_block: bool
) -> ArcRecord:
    header = _HEADER_PATTERNS[version].fullmatch(line)
    if not header:
        raise ArchiveError(
            f"the line at byte {offset} isn't a header of version {version}"
        )
    fields = {
        name: value.decode("latin-1") for name, value in header.groupdict().items()
    }
    try:
        date = datetime.fromisoformat(f"{fields['date'][:8]}T{fields['date'][8:]}")
    except ValueError:
        raise ArchiveError(
            f"the header at byte {offset} has the impossible date {fields['date']}"
        ) from None
    details = {
        name: fields[name]
        for name in ("status", "checksum", "location")
        if fields.get(name, "-") != "-"
    }
    ip = fields["ip"]
    content_type = fields["content_type"]
    return ArcRecord(
        offset,
        header["url"],
        ip,
        date,
        content_type,
        details,
        content,
        is_version_block,
    )
