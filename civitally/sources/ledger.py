"""Lightweight job state on shared storage: an append-only ledger, and a lease that prevents concurrent runs."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame

from civitally.operators.shaping import SchemaLike, create_empty_df
from civitally.sources.files import Folder, OwnFolder

log = logging.getLogger(__name__)

LEASE_SECONDS = 60.0
_ENTRY_FILE = "entry.json"


class ConcurrentRunError(RuntimeError):
    """Raised when another run is writing to the same destination, or has just committed to it."""


class Ledger:
    """An append-only log of JSON entries numbered from 1. Entries are written atomically and are immutable."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen: dict[str, Any] | None = None

    def entry(self, number: int) -> dict[str, Any]:
        if self._last_seen and self._last_seen["number"] == number:
            return self._last_seen
        return (self._folder / _format_entry_name(number)).read_json(_ENTRY_FILE)

    def latest(self) -> dict[str, Any] | None:
        """Return the latest entry, if any. Numbers are contiguous, so after one listing it only probes for the next."""
        if self._last_seen:
            number = self._last_seen["number"]
            while _format_entry_name(number + 1) in self._folder:
                number += 1
        else:
            number = max(
                (int(name) for name in self._folder.names() if name.isdigit()),
                default=0,
            )
        self._last_seen = self.entry(number) if number else None
        return self._last_seen

    def append(
        self, entry: dict[str, Any], after: dict[str, Any] | None
    ) -> dict[str, Any]:
        """Commit ``entry`` as the successor of ``after``. Raise if another writer has committed that number first."""
        number = after["number"] + 1 if after else 1
        entry = {**entry, "number": number}
        staging_folder = self._folder.fresh("_draft")
        staging_folder.write_json(_ENTRY_FILE, entry)
        if not staging_folder.rename_to(self._folder / _format_entry_name(number)):
            staging_folder.remove()
            raise ConcurrentRunError(
                f"another run has already written entry {number} of {self._folder.path}"
            )
        self._last_seen = entry
        return entry

    def read(self, schema: SchemaLike) -> DataFrame:
        spark = self._folder.spark
        if self.latest() is None:
            return create_empty_df(spark, schema)
        return (
            spark.read.schema(schema)
            .options(recursiveFileLookup=True, mode="FAILFAST")
            .json(self._folder.path)
        )


def _format_entry_name(number: int) -> str:
    return f"{number:012d}"


@contextmanager
def lease(folder: Folder, seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lease in ``folder``, failing immediately if another run holds one.

    Each run renews its own marker with a heartbeat. A killed run's marker expires, so no manual cleanup is needed.
    """
    marker = folder.fresh("run")
    marker.write_json(_ENTRY_FILE, {})
    finished = threading.Event()
    heartbeat_thread = threading.Thread(
        target=_renew_lease, args=(marker, seconds / 4, finished), daemon=True
    )
    heartbeat_thread.start()
    try:
        expiry_cutoff = marker.modified_at(_ENTRY_FILE) - seconds
        for other_marker in (folder / name for name in folder.names()):
            if (
                other_marker.path != marker.path
                and (other_marker.modified_at(_ENTRY_FILE) or expiry_cutoff)
                > expiry_cutoff
            ):
                raise ConcurrentRunError(f"another run is active: {other_marker.path}")
        yield
    finally:
        finished.set()
        heartbeat_thread.join()
        marker.remove()


def _renew_lease(marker: OwnFolder, interval: float, finished: threading.Event) -> None:
    while not finished.wait(interval):
        try:
            marker.write_json(_ENTRY_FILE, {})
        except Exception:
            log.warning(
                "could not renew the lease %s; trying again", marker.path, exc_info=True
            )
