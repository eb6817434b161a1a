"""Sync run reports, and the run log and quarantine table stored alongside each destination."""

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame

from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = """
    number int, mode string, mark_id bigint, first_id bigint, last_id bigint, rows_before bigint, extracted bigint,
    loaded bigint, failed bigint, skipped bigint, rows_after bigint, net_new bigint, duplicate_skips bigint,
    shrank boolean, read_up_to string
"""


class Mode(StrEnum):
    FULL = "full"
    FORCE_FULL = "force_full"
    INCREMENTAL = "incremental"
    BACKFILL = "backfill"
    CHANGES = "changes"
    DELETE = "delete"
    DRY_RUN = "dry_run"

    @classmethod
    def of_flags(cls, force_full: bool, dry_run: bool) -> "Mode":
        if dry_run:
            return cls.DRY_RUN
        return cls.FORCE_FULL if force_full else cls.INCREMENTAL


@dataclass(frozen=True)
class RunReport:
    """Row counts for a single sync run.

    ``rows_before`` and ``rows_after`` are counted in the destination itself. ``extracted`` rows were read from
    the source, ``loaded`` rows were written, and ``failed`` rows were rejected.

    Where applicable, jobs also report the high-water mark they resumed from (``mark_id``), the id range they planned
    to read (``first_id`` to ``last_id``), and the timestamp from which the next run resumes (``read_up_to``).
    """

    mode: Mode
    rows_before: int
    rows_after: int
    extracted: int
    loaded: int = 0
    failed: int = 0
    mark_id: int | None = None
    first_id: int | None = None
    last_id: int | None = None
    read_up_to: datetime | None = None

    @property
    def skipped(self) -> int:
        return max(0, self.extracted - self.loaded - self.failed)

    @property
    def net_new(self) -> int:
        return self.rows_after - self.rows_before

    @property
    def duplicate_skips(self) -> int:
        return self.extracted - self.net_new

    @property
    def shrank(self) -> bool:
        return self.net_new < 0

    def as_dict(self) -> dict:
        """Return all fields and derived metrics as JSON-serialisable values."""
        derived = {
            name: getattr(self, name)
            for name in ("skipped", "net_new", "duplicate_skips", "shrank")
        }
        string_fields = {
            "mode": str(self.mode),
            "read_up_to": self.read_up_to and self.read_up_to.isoformat(" "),
        }
        return asdict(self) | string_fields | derived


def finish_run(destination: Destination, report: RunReport) -> RunReport:
    """Log a run's counts and, unless it was a dry run, append them to the destination's run log."""
    log.info("%s: %s", destination.name, report.as_dict())
    if report.shrank:
        log.warning(
            "%s shrank from %d to %d rows",
            destination.name,
            report.rows_before,
            report.rows_after,
        )
    if report.mode != Mode.DRY_RUN:
        destination.run_log.append(report.as_dict(), after=destination.run_log.latest())
    return report


def read_run_log(destination: Destination) -> DataFrame:
    """Return one row per completed run, numbered by ``run_no``."""
    return destination.run_log.read(_RUN_LOG_SCHEMA).withColumnRenamed(
        "number", "run_no"
    )


def quarantine(destination: Destination) -> ParquetTable:
    """Return the quarantine table, which holds rows rejected by the destination, each with a ``reason``."""
    return ParquetTable(destination.spark, destination.folder.path_of("quarantine"))
