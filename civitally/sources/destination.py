"""The interface for a sync job's target table, backed by either Parquet files or a relational database."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.operators.bloom import BloomFilter
from civitally.operators.checksums import find_mismatched_keys
from civitally.operators.incremental import (
    EMPTY_HIGH_WATER_MARKS,
    HighWaterMarks,
    get_high_water_marks,
    numeric_id,
)
from civitally.operators.merge import null_safe_anti_join
from civitally.operators.shaping import SchemaLike, create_empty_df
from civitally.sources.files import Folder
from civitally.sources.ledger import Ledger, lease
from civitally.workspace import Materialized, materialize


class DestinationError(RuntimeError):
    """Raised when the destination doesn't exist or doesn't match the table that the job expects."""


@dataclass(frozen=True)
class MergeCounts:
    """The number of keys in a delta that were inserted, and the number that matched existing rows."""

    inserted: int
    matched: int

    @property
    def total(self) -> int:
        return self.inserted + self.matched


@dataclass(frozen=True)
class SwapCounts:
    removed: int
    added: int


class Destination(ABC):
    """A target table with atomic writes. Writing to a table that doesn't exist creates it.

    Appends and upserts count rows while staging them, and are no-ops if the input is empty.
    ``folder`` holds the table's run log and leases, and must be on durable storage.
    """

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder
        self.spark = folder.spark
        self.run_log = Ledger(folder / "runs")

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def create(self, schema: SchemaLike) -> None:
        """Create an empty table if it doesn't already exist."""

    @abstractmethod
    def layout(self) -> StructType:
        """Return the declared schema, including any ``varchar`` lengths and ``not null`` constraints."""

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the row count. ``df`` may be derived from the table itself."""

    @abstractmethod
    def append(self, df: DataFrame, keys: Sequence[str] = ()) -> int:
        """Append ``df`` and return its row count. ``keys`` are the columns that later lookups will use."""

    @abstractmethod
    def swap(self, keys_df: DataFrame, df: DataFrame | None = None) -> SwapCounts:
        """Atomically delete every stored row that matches a row of ``keys_df`` and insert ``df``."""

    @abstractmethod
    def upsert(
        self, df: DataFrame, keys: Sequence[str], update: Sequence[str] | None = None
    ) -> MergeCounts:
        """Upsert ``df``, which must have one row per key. See ``operators.merge.upsert`` for the semantics."""

    @abstractmethod
    def refresh_statistics(self, columns: Sequence[str] | None = None) -> None:
        """Recompute the query optimizer's statistics for at least ``columns``, or for all columns by default."""

    def count(self) -> int:
        """Return the row count, or 0 if the table doesn't exist."""
        return self.read().count() if self.exists() else 0

    def marks(self, key: str, changed_at: str | None = None) -> HighWaterMarks:
        """Return the table's high-water marks. A missing table is treated as empty."""
        return (
            get_high_water_marks(self.read(), key, changed_at)
            if self.exists()
            else EMPTY_HIGH_WATER_MARKS
        )

    def expect_ids(self, key: str, id_range: HighWaterMarks) -> None:
        """Hint the id range of the next write, so that a table partitioned by id can skip computing it."""

    def between(self, key: str, min_id: int, max_id: int) -> DataFrame:
        """Return the rows in an inclusive id range."""
        return self.read().filter(numeric_id(key).between(min_id, max_id))

    def near(self, df: DataFrame, key: str, id_range: HighWaterMarks) -> DataFrame:
        """Return a superset of the stored rows that share an id with ``df``, whose high-water marks are ``id_range``."""
        return self.between(key, id_range.min_id or 0, id_range.max_id or 0)

    def swap_differing(
        self, ids_df: DataFrame, id_range: HighWaterMarks, df: DataFrame
    ) -> tuple[Materialized, SwapCounts]:
        """Atomically replace the stored rows for the ids in ``ids_df``, whose high-water marks are ``id_range``, with ``df``.

        The ids must be distinct and non-null, and must cover every row of ``df``. Returns the ids whose rows differed,
        with row counts for those ids only. If no rows differ, the table is left untouched.
        """
        (key,) = ids_df.columns
        with materialize(df) as source:
            mismatches = self._differing(ids_df, id_range, source.frame)
            if not mismatches.rows:
                return mismatches, SwapCounts(0, 0)
            changed_ids = mismatches.frame.select(key)
            return mismatches, self.swap(
                changed_ids,
                BloomFilter(changed_ids, mismatches.rows).matches(source.frame, key),
            )

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], within: tuple[int, int] | None = None
    ) -> int:
        """Append the rows of ``df`` (one per key) whose key isn't in the table yet, and return their count.

        ``within`` is an inclusive range covering every value of the first key in ``df``. It avoids a full table scan.
        """
        self.require_columns(df.columns)
        target_df = self.read() if within is None else self.between(keys[0], *within)
        return self.append(null_safe_anti_join(df, target_df, keys), keys)

    def read_or_empty(self, schema: SchemaLike) -> DataFrame:
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def exclusive(self) -> AbstractContextManager[None]:
        """Acquire an exclusive lease. Jobs that append past a high-water mark need it to avoid duplicate appends."""
        return lease(self.folder / "leases")

    def require_exists(self) -> None:
        if not self.exists():
            raise DestinationError(f"{self.name} doesn't exist")

    def require_columns(self, expected: Sequence[str]) -> None:
        """Raise if the table doesn't exist, or if its column names or their order differ from ``expected``."""
        actual = self.layout().fieldNames()
        if actual == list(expected):
            return
        missing = [name for name in expected if name not in actual]
        extra = [name for name in actual if name not in expected]
        problem = (
            f"missing columns {missing}, extra columns {extra}"
            if missing or extra
            else "columns out of order"
        )
        raise DestinationError(f"{self.name} has {problem}; expected {list(expected)}")

    def _differing(
        self,
        ids_df: DataFrame,
        id_range: HighWaterMarks,
        df: DataFrame,
        **metrics: Column,
    ) -> Materialized:
        """Materialize the ids whose rows differ between ``df`` and the table, with ``removed`` and ``added`` row counts."""
        (key,) = ids_df.columns
        target_df = BloomFilter(ids_df, id_range.row_count).candidates(
            self.near(ids_df, key, id_range), key
        )
        # Aggregate checksums before the exact join on ids, so that the stored rows themselves are never shuffled.
        mismatched_df = find_mismatched_keys(df, target_df, key).join(ids_df, key)
        return materialize(
            mismatched_df,
            removed=F.sum("target_rows"),
            added=F.sum("source_rows"),
            **metrics,
        )
