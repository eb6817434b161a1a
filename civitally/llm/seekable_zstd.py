"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

Any Zstandard tool can decompress the whole file, because the seek table is stored in a skippable frame.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from civitally.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts of the format.
_NOTE_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_BYTES, _ENTRY_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames fails an integrity check."""


class SeekableWriter:
    def __init__(self, out: BinaryIO, level: int):
        self._out, self._entries = out, bytearray()
        self._compress = zstandard.ZstdCompressor(level=level).compress

    def add(self, content: bytes) -> None:
        self._append(self._compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Finish the file by writing ``metadata`` in a skippable frame, followed by the seek table."""
        self._append(
            _build_skippable_frame(
                _NOTE_MAGIC, metadata + struct.pack("<I", _checksum(metadata))
            ),
            b"",
        )
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_BYTES, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._out.write(_build_skippable_frame(_TABLE_MAGIC, self._entries + footer))

    def _append(self, frame: bytes, content: bytes) -> None:
        self._out.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class SeekableReader:
    """Reads the seek table and metadata when opened, then reads frames on demand.

    ``sizes`` holds the decompressed size of each data frame, and ``note`` holds the writer's metadata.
    """

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        footer_offset = file.size() - _FOOTER_BYTES
        self._decompress = zstandard.ZstdDecompressor().decompress
        num_frames, descriptor, magic = (
            struct.unpack(_FOOTER, file.read_at(_FOOTER_BYTES, footer_offset))
            if footer_offset >= 0
            else (0, 0, 0)
        )
        table_offset = footer_offset - num_frames * _ENTRY_BYTES
        self._require(
            (descriptor, magic) == (_CHECKSUM_FLAG, _FOOTER_MAGIC)
            and 0 <= table_offset < footer_offset,
            "its footer",
        )
        entries = (
            np.frombuffer(
                file.read_at(footer_offset - table_offset, table_offset), "<u4"
            )
            .reshape(-1, 3)
            .astype(np.int64)
        )
        self._offsets = lengths_to_offsets(entries[:, 0])
        self.sizes = entries[:-1, 1]
        self._checksums = entries[:-1, 2]
        self._require(
            self._offsets[-1] + _HEADER_BYTES == table_offset, "its seek table"
        )

        metadata_payload = self._stored(num_frames - 1, num_frames)[_HEADER_BYTES:]
        self.note = metadata_payload[:-4]
        self._require(
            struct.pack("<I", _checksum(self.note)) == metadata_payload[-4:], "its note"
        )

    def frames(self, start: int, stop: int) -> list[bytes]:
        """Fetch frames ``[start, stop)`` in a single read, then decompress them and verify their checksums."""
        compressed = memoryview(self._stored(start, stop))
        offsets = self._offsets[start : stop + 1] - self._offsets[start]
        contents = []
        for frame_index, begin, end in zip(
            range(start, stop), offsets.tolist(), offsets[1:].tolist(), strict=False
        ):
            try:
                content = self._decompress(compressed[begin:end])
            except zstandard.ZstdError:
                content = None
            self._require(
                content is not None
                and _checksum(content) == self._checksums[frame_index],
                f"frame {frame_index}",
            )
            contents.append(content)
        return contents

    def _stored(self, start: int, stop: int) -> bytes:
        return self._file.read_at(
            self._offsets[stop] - self._offsets[start], self._offsets[start]
        )

    def _require(self, condition: bool, section: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} is damaged in {section}")


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF
