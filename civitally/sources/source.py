"""Source tables for sync jobs, providing high-water marks and reads by id range."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.incremental import (
    HighWaterMarks,
    delta_by_id,
    get_high_water_marks,
    numeric_id,
    require_positive_width,
)
from civitally.sources.catalog import Tables
from civitally.sources.database import Database


class Source:
    """A DataFrame-backed source. Spark computes its high-water marks and pushes range filters down to the files."""

    # Whether new rows can arrive while a job runs. A DataFrame's files are listed only once, when it is created.
    is_live = False

    def __init__(self, rows: DataFrame):
        self.rows = rows

    def marks(self, key: str, above: int | None = None) -> HighWaterMarks:
        """Return the high-water marks of all rows, or only of those with an id greater than ``above``."""
        return get_high_water_marks(delta_by_id(self.rows, key, above), key)

    def marks_and_pending(
        self, key: str, watermark: int | None
    ) -> tuple[HighWaterMarks, HighWaterMarks]:
        """Compute the high-water marks of all rows and of those above ``watermark`` in a single pass."""
        conditions = (
            F.lit(True),
            F.lit(True) if watermark is None else numeric_id(key) > watermark,
        )
        id_col = numeric_id(key)
        aggs = (
            F.struct(
                F.count_if(cond),
                F.min(F.when(cond, id_col)),
                F.max(F.when(cond, id_col)),
            )
            for cond in conditions
        )
        total_stats, pending_stats = self.rows.agg(*aggs).first()
        return HighWaterMarks(*total_stats, None), HighWaterMarks(*pending_stats, None)

    def above(self, key: str, watermark: int | None) -> DataFrame:
        return delta_by_id(self.rows, key, watermark)

    def between(
        self, key: str, min_id: int, max_id: int, width: int | None = None
    ) -> DataFrame:
        """Return the rows in an inclusive id range. Database sources fetch them ``width`` ids at a time."""
        return self.rows.filter(numeric_id(key).between(min_id, max_id))

    def chunks(
        self, key: str, min_id: int, max_id: int, width: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield inclusive ranges of ``width`` ids covering ``min_id`` to ``max_id``, in ascending order.

        A sync that commits after each chunk resumes from the last completed one. Each chunk still runs as a parallel
        job. Without ``width`` there is a single chunk. Gaps in the ids are skipped.
        """
        width = max_id - min_id + 1 if width is None else width
        require_positive_width(width)
        start: int | None = min_id
        while start is not None and start <= max_id:
            end = min(max_id, start + width - 1)
            yield start, end
            start = self.marks(key, above=end).min_id if end < max_id else None


class DatabaseSource(Source):
    """A database table. Aggregates are pushed down, and id ranges are read in parallel over all connections."""

    is_live = True

    def __init__(self, database: Database, name: str):
        super().__init__(database[name])
        self._database, self._name = database, name

    def marks(self, key: str, above: int | None = None) -> HighWaterMarks:
        return self._database.marks(self._name, key, above=above)

    def marks_and_pending(
        self, key: str, watermark: int | None
    ) -> tuple[HighWaterMarks, HighWaterMarks]:
        total_stats = self.marks(key)
        return total_stats, (
            total_stats if watermark is None else self.marks(key, above=watermark)
        )

    def above(self, key: str, watermark: int | None) -> DataFrame:
        if watermark is None or not self._is_integer(key):
            return super().above(key, watermark)
        return delta_by_id(
            self._database.table(self._name, key, first=watermark), key, watermark
        )

    def between(
        self, key: str, min_id: int, max_id: int, width: int | None = None
    ) -> DataFrame:
        if not self._is_integer(key):
            return super().between(key, min_id, max_id)
        return self._database.table(self._name, key, min_id, max_id, width)

    def _is_integer(self, key: str) -> bool:
        return dict(self.rows.dtypes)[key].endswith("int")


def as_source(rows: DataFrame | Source) -> Source:
    return rows if isinstance(rows, Source) else Source(rows)


def get_source(tables: Tables, name: str) -> Source:
    return (
        DatabaseSource(tables, name)
        if isinstance(tables, Database)
        else Source(tables[name])
    )
