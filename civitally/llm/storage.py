"""Reading and writing shared files from inside tasks, through PyArrow's file systems."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from civitally.workspace import materialize


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a location as Hadoop writes it, which is without percent-encoding."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    system, path = resolve_uri(uri)
    return system.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write under a hidden name and rename when done, so that a lost or repeated task leaves no partial file."""
    system, path = resolve_uri(uri)
    folder = path.rpartition("/")[0]
    attempt = f"{folder}/.attempt-{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(
        attempt, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    system.move(attempt, path)


class SharedBlocks:
    """Stored rows that every task goes through, ``block_rows`` at a time. Unlike a broadcast, they may be many."""

    def __init__(self, uri: str, rows: int, block_rows: int):
        self._uri = uri
        self._block_rows = block_rows
        self._is_one_block = rows <= block_rows
        self._held: list[pa.Table] | None = None

    def __iter__(self) -> Iterator[pa.Table]:
        if self._is_one_block and self._held is None:
            self._held = list(self._read())
        return iter(self._held) if self._is_one_block else self._read()

    def _read(self) -> Iterator[pa.Table]:
        system, folder = resolve_uri(self._uri)
        files = [
            file.path
            for file in system.get_file_info(fs.FileSelector(folder))
            if file.extension == "parquet"
        ]
        gathered: list[pa.RecordBatch] = []
        for path in sorted(files):
            with pq.ParquetFile(path, filesystem=system) as file:
                for batch in file.iter_batches(self._block_rows, use_threads=False):
                    if sum(map(len, gathered)) + len(batch) > self._block_rows:
                        yield pa.Table.from_batches(gathered)
                        gathered = []
                    gathered.append(batch)
        if gathered:
            yield pa.Table.from_batches(gathered)


def share(df: DataFrame, block_rows: int) -> SharedBlocks:
    """Store a set of queries in the shared workspace, for tasks to read."""
    stored = materialize(df)
    return SharedBlocks(stored.folder.uri, stored.rows, block_rows)
