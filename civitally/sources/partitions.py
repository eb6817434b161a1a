"""Read and write partitioned Parquet directories, and define the id ranges used to partition them."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions.columns import quoted
from civitally.operators.incremental import HighWaterMarks
from civitally.operators.shaping import create_empty_df
from civitally.operators.skew import task_count
from civitally.sources.files import Folder, OwnFolder
from civitally.workspace import counted

# Headroom for the ranges beyond each end of the current id span, as a multiple of that span.
_GROWTH_FACTOR = 3


@dataclass(frozen=True)
class WriteResult:
    """The result of a write. ``parts`` maps slash-joined partition values to directories relative to the table's."""

    folder: OwnFolder
    rows: int
    parts: dict[str, str]


def write_partitions(
    df: DataFrame,
    base_folder: Folder,
    partition_by: Mapping[str, Column],
    sort_by: Sequence[str] = (),
    are_small: bool = False,
) -> WriteResult:
    """Write ``df`` to a new subdirectory. ``partition_by`` values must be path-safe; if empty, the only partition is ''.

    Rows are shuffled by partition to keep the file count low, and Spark splits partitions too large for one task.
    It would also coalesce many small partitions into one task, so ``are_small`` spreads them across all tasks instead.
    """
    folder = base_folder.fresh("batch")
    if partition_by:
        df = df.withColumns(dict(partition_by))
        # The rebalance hint is a no-op without adaptive query execution, which may be disabled for micro-batches.
        use_rebalance = (
            not are_small
            and df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        )
        df = (
            df.hint("rebalance", *partition_by)
            if use_rebalance
            else df.repartition(task_count(df.sparkSession), *partition_by)
        )
    observed_df, observation = counted(df)
    if partition_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    with folder.removed_on_failure():
        observed_df.write.partitionBy(*partition_by).parquet(folder.path)
    subfolders = {(): folder}
    for name in partition_by:
        subfolders = {
            (*values, entry.removeprefix(f"{name}=")): subfolder / entry
            for values, subfolder in subfolders.items()
            for entry in subfolder.names()
            if entry.startswith(f"{name}=")
        }
    if not (subfolders and observation.get["rows"]):
        folder.remove()
        return WriteResult(folder, 0, {})
    locations = {
        "/".join(values): subfolder.path.removeprefix(base_folder.path_of(""))
        for values, subfolder in subfolders.items()
    }
    return WriteResult(folder, observation.get["rows"], locations)


def get_partition_path(location: str, base_folder: Folder) -> str:
    """Resolve a partition location. Managed ones are relative so the table can be moved; external ones are full URIs."""
    return location if ":" in location else base_folder.path_of(location)


def read_partitions(
    locations: Iterable[str], base_folder: Folder, schema: StructType
) -> DataFrame:
    """Read the given partition directories without listing or opening any others."""
    paths = [get_partition_path(location, base_folder) for location in locations]
    return (
        base_folder.spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(base_folder.spark, schema)
    )


@dataclass(frozen=True)
class IdRanges:
    """Range partitions of ``width`` ids, numbered ``low`` to ``high``. The two outermost also hold out-of-range ids."""

    key: str
    width: int
    low: int
    high: int

    @classmethod
    def covering(cls, key: str, id_stats: HighWaterMarks, num_tasks: int) -> "IdRanges":
        """Cover the ids with one range per task, capped at the cube root of the row count for small tables."""
        num_ranges = max(1, min(num_tasks, round(math.cbrt(id_stats.row_count))))
        min_id = id_stats.min_id or 0
        max_id = id_stats.max_id or 0
        width = min((max_id - min_id) // num_ranges + 2, 2**63 - 1)
        headroom = _GROWTH_FACTOR * num_ranges + 2
        return cls(key, width, min_id // width - headroom, max_id // width + headroom)

    def number(self) -> Column:
        """Return each row's range number. Null ids are assigned to the first bounded range."""
        unclamped = f"coalesce({quoted(self.key)} div {self.width}L, {self.low + 1}L)"
        return F.expr(f"least({self.high}L, greatest({self.low}L, {unclamped}))")

    def numbers_between(self, min_id: int, max_id: int) -> range:
        first_range, last_range = (
            abs(bound) // self.width * (1 if bound > 0 else -1)
            for bound in (min_id, max_id)
        )
        return range(
            min(self.high, max(self.low, first_range)),
            max(self.low, min(self.high, last_range)) + 1,
        )
