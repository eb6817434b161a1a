"""Cube storage, partitioned by system and month to support monthly restatements and partition pruning.

A restatement overwrites only the partitions it has cells for. Spark's dynamic partition overwrite deletes and renames
partitions one at a time, so a failure could lose some months. Instead, new data is staged alongside the existing data,
and a single atomic commit points all affected months at their new directories.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import struct_of
from civitally.operators.checksums import find_mismatched_keys
from civitally.operators.shaping import to_struct_type, conform_to_schema
from civitally.plans.impact.filters import ALL, CubeFilters, slice_cube
from civitally.sources.destination import DestinationError
from civitally.sources.files import Folder
from civitally.sources.ledger import Ledger
from civitally.sources.partitions import WriteResult, read_partitions, write_partitions
from civitally.workspace import create_scratch_folder

CUBE_SCHEMA = """
    system_name string, ym string, district string, gender string, service string, payment string, status string,
    apps bigint, rev decimal(25,2), restated boolean
"""
MONTH_KEY = ["system_name", "ym"]

# A partition value that is null or unsafe as a directory name is stored under this prefix plus its hash.
_HASHED_PREFIX = "~"


@dataclass(frozen=True)
class RestatedMonth:
    system_name: str | None
    ym: str | None
    cells_before: int
    cells_after: int


class StoredCube:
    """A versioned cube in ``CUBE_SCHEMA``. Every write is atomic, and superseded directories are not deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self.name = path
        self._data = Folder(spark, path) / "data"
        self._versions = Ledger(Folder(spark, path) / "versions")
        self._last_read: tuple[list[str], DataFrame] | None = None

    @classmethod
    def in_workspace(cls, spark: SparkSession) -> "StoredCube":
        return cls(spark, create_scratch_folder(spark, "cube").path)

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def read(self) -> DataFrame:
        return self._read(self._current()["months"].values())

    def slice(self, filters: CubeFilters) -> DataFrame:
        """Return the cells matching the six filters, pruning partitions by system and period before listing files."""

        def may_match(partition: str) -> bool:
            system, ym = partition.split("/")
            in_period = filters.period == ALL or ym.startswith(
                (filters.period, _HASHED_PREFIX)
            )
            return in_period and (
                filters.system in (ALL, system) or system.startswith(_HASHED_PREFIX)
            )

        partitions = self._current()["months"]
        return slice_cube(
            self._read(
                folder
                for partition, folder in partitions.items()
                if may_match(partition)
            ),
            filters,
        )

    def replace(
        self, cells: DataFrame, approve: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Overwrite the cube with ``cells`` and return the row count, unless ``approve`` raises on the staged data."""
        base_version = self._versions.latest()
        staged = self._write(cells, restated=False)
        if approve:
            with staged.folder.removed_on_failure():
                approve(self._read(staged.parts.values()))
        self._versions.append({"months": staged.parts}, after=base_version)
        return staged.rows

    def restate(self, cells: DataFrame) -> list[RestatedMonth]:
        """Overwrite each (system, month) partition present in ``cells`` and return the ones that changed."""
        base_version = self._current()
        staged = self._write(cells, restated=True)
        incoming_df = self._read(staged.parts.values())
        existing_df = self._read(
            base_version["months"][partition]
            for partition in staged.parts
            if partition in base_version["months"]
        )
        keyed_dfs = (
            df.withColumn("month", struct_of(MONTH_KEY))
            for df in (incoming_df, existing_df)
        )
        changed_months = (
            find_mismatched_keys(*keyed_dfs, "month")
            .select("month.*", "target_rows", "source_rows")
            .collect()
        )
        if changed_months:
            self._versions.append(
                {"months": base_version["months"] | staged.parts}, after=base_version
            )
        else:
            staged.folder.remove()
        return sorted((RestatedMonth(*row) for row in changed_months), key=str)

    def _current(self) -> dict:
        if (version := self._versions.latest()) is None:
            raise DestinationError(f"{self.name} doesn't exist")
        return version

    def _read(self, folders: Iterable[str]) -> DataFrame:
        """Read partition directories. They are immutable, so the last read is reused to avoid relisting the same ones."""
        folders = list(folders)
        if self._last_read is None or self._last_read[0] != folders:
            self._last_read = folders, read_partitions(
                folders, self._data, to_struct_type(CUBE_SCHEMA)
            )
        return self._last_read[1]

    def _write(self, cells: DataFrame, restated: bool) -> WriteResult:
        partition_by = {
            "system": _partition_dir_name("system_name"),
            "month": _partition_dir_name("ym"),
        }
        conformed_df = conform_to_schema(
            cells, CUBE_SCHEMA, {"restated": F.lit(restated)}
        )
        return write_partitions(
            conformed_df, self._data, partition_by, ["district"], are_small=True
        )


def _partition_dir_name(col_name: str) -> Column:
    hashed = F.concat_ws("", F.lit(_HASHED_PREFIX), F.sha2(col_name, 256))
    return F.when(
        F.col(col_name).rlike(r"\A[a-z0-9][a-z0-9_-]{0,63}\z"), F.col(col_name)
    ).otherwise(hashed)
