"""A destination table stored as plain Parquet directories, range-partitioned by id.

Spark can neither merge into a Parquet directory nor safely overwrite one that is being read. Every write therefore goes
to a new directory and then commits a ledger entry listing the current directories of each partition. Until the commit,
readers see the previous version, and a failed write changes nothing. A merge is an anti-join and a union over the
partitions that contain one of its keys. Superseded directories are left to the storage's retention policy.

Ledger entries don't list individual files. The number of partitions and of directories per partition are both bounded,
and a write lists files only in the partitions it affects.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from civitally.operators import merge
from civitally.operators.incremental import HighWaterMarks, get_high_water_marks
from civitally.operators.key_sets import KeySet, key_set_for
from civitally.operators.shaping import (
    SchemaLike,
    to_struct_type,
    conform_to_schema,
    to_dataframe_schema,
    create_empty_df,
)
from civitally.operators.skew import task_count
from civitally.sources import metastore
from civitally.sources.destination import (
    Destination,
    DestinationError,
    MergeCounts,
    SwapCounts,
)
from civitally.sources.files import Folder
from civitally.sources.ledger import Ledger
from civitally.sources.partitions import (
    IdRanges,
    WriteResult,
    get_partition_path,
    read_partitions,
    write_partitions,
)
from civitally.workspace import Materialized, materialize, create_scratch_folder

Version = dict[str, Any]
CommitMetadata = dict[str, Any]
PartitionFolders = dict[str, list[str]]

# Partition for rows that were adopted, or written before the table had an integer key. It may contain any id.
UNPARTITIONED = ""
# A partition with this many directories is compacted on the next write to it.
MAX_FOLDERS_PER_RANGE = 8

_EMPTY_TABLE_VERSION = {"parts": {}, "ranges": None, "catalog": None, "last_note": {}}


class ParquetTable(Destination):
    """A versioned Parquet table. A write can atomically commit metadata (``note``), such as a stream offset."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(path, Folder(spark, path))
        self.versions = Ledger(self.folder / "versions")
        self._data = self.folder / "data"
        self._held: Version | None = None
        self._expected: IdRanges | None = None

    @classmethod
    def in_workspace(
        cls, spark: SparkSession, label: str, df: DataFrame | None = None
    ) -> "ParquetTable":
        """A new table in the shared workspace, which starts with ``rows`` or else doesn't exist yet."""
        table = cls(spark, create_scratch_folder(spark, label).path)
        if df is not None:
            table.replace(df)
        return table

    def exists(self) -> bool:
        return self._latest() is not None

    def create(self, schema: SchemaLike) -> None:
        if not self.exists():
            self._publish(None, layout=to_struct_type(schema).jsonValue())

    def adopt(self, path: str) -> "ParquetTable":
        """Create the table over an existing Parquet file or flat directory, which is not copied and must not change."""
        source_folder = Folder(self.spark, path)
        if self.exists() or any("=" in name for name in source_folder.names()):
            raise DestinationError(
                f"{self.name} can adopt {path} only if it is new and the files aren't partitioned"
            )
        self._publish(
            None,
            layout=self.spark.read.parquet(path).schema.jsonValue(),
            parts={UNPARTITIONED: [source_folder.uri]},
        )
        return self

    def expect_ids(self, key: str, id_stats: HighWaterMarks) -> None:
        self._expected = (
            IdRanges.covering(key, id_stats, task_count(self.spark))
            if id_stats.row_count
            else None
        )

    def layout(self) -> StructType:
        return StructType.fromJson(self._current()["layout"])

    def version(self) -> int:
        return self._current()["number"]

    def note(self) -> CommitMetadata:
        """Return the most recent commit metadata, or an empty dict if none has been written."""
        return (self._latest() or _EMPTY_TABLE_VERSION)["last_note"]

    def read(self) -> DataFrame:
        version = self._current()
        return self._read(version, version["parts"])

    def between(self, key: str, min_id: int, max_id: int) -> DataFrame:
        version = self._current()
        if (ranges := _get_id_ranges(version)) is None or ranges.key != key:
            return super().between(key, min_id, max_id)
        pruned_df = self._read(
            version, [UNPARTITIONED, *map(str, ranges.numbers_between(min_id, max_id))]
        )
        return pruned_df.filter(F.col(key).between(min_id, max_id))

    def near(self, df: DataFrame, key: str, id_stats: HighWaterMarks) -> DataFrame:
        """Read only the partitions containing an id in ``df``, so a few late ids don't force a wide range scan."""
        version = self._current()
        min_id = id_stats.min_id or 0
        max_id = id_stats.max_id or 0
        ranges = _get_compatible_ranges(_get_id_ranges(version), df.select(key))
        if ranges is None or len(ranges.numbers_between(min_id, max_id)) <= 2:
            return self.between(key, min_id, max_id)
        (partitions,) = df.agg(F.collect_set(ranges.number().cast("string"))).first()
        return self._read(version, [UNPARTITIONED, *partitions]).filter(
            F.col(key).between(min_id, max_id)
        )

    def replace(self, df: DataFrame, note: CommitMetadata | None = None) -> int:
        """Overwrite the table's data and schema with those of ``df``."""
        base = self._latest()
        schema = to_dataframe_schema(df.schema)
        ranges = _get_compatible_ranges(
            self._expected or _get_id_ranges(base or _EMPTY_TABLE_VERSION), df
        )
        written = self._write(df, ranges)
        if base is not None and to_dataframe_schema(self.layout()) == schema:
            schema = self.layout()
        self._commit(
            base,
            schema,
            ranges,
            _add_written_partitions({}, written),
            inserted=written.rows,
            note=note,
        )
        return written.rows

    def append(
        self,
        df: DataFrame,
        keys: Sequence[str] = (),
        note: CommitMetadata | None = None,
        new_columns: bool = False,
    ) -> int:
        """Append ``df``. With ``new_columns``, it may add trailing columns, which are null for existing rows."""
        base, df = self._prepare(df, new_columns)
        ranges = self._ranges_for(base, df, keys)
        written = self._write(df, ranges)
        self._apply(base, ranges, written, note=note)
        return written.rows

    def swap(self, keys_df: DataFrame, df: DataFrame | None = None) -> SwapCounts:
        schema = self.layout()
        base, df = self._prepare(
            create_empty_df(self.spark, schema) if df is None else df
        )
        ranges = self._ranges_for(base, keys_df, keys_df.columns)
        metrics = (
            {"parts": F.collect_set(ranges.number().cast("string"))}
            if _get_compatible_ranges(ranges, keys_df)
            else {}
        )
        with materialize(keys_df.distinct(), **metrics) as delete_keys:
            written = self._write(df, ranges)
            partitions = delete_keys.measures.get("parts", base["parts"])
            deleted_count = self._swap_in(
                base, ranges, written, delete_keys.frame, delete_keys.rows, partitions
            )
        return SwapCounts(removed=deleted_count, added=written.rows)

    def swap_differing(
        self, ids_df: DataFrame, id_stats: HighWaterMarks, df: DataFrame
    ) -> tuple[Materialized, SwapCounts]:
        """Write ``df`` once and diff the written data. If any id in a partition differs, commit all its new rows."""
        if (
            ranges := _get_compatible_ranges(_get_id_ranges(self._current()), ids_df)
        ) is None:
            return super().swap_differing(ids_df, id_stats, df)
        base, df = self._prepare(df)
        written, schema, partition_col = (
            self._write(df, ranges),
            to_dataframe_schema(df.schema),
            ranges.number().cast("string"),
        )
        with written.folder.removed_on_failure():
            staged_df = read_partitions(written.parts.values(), self._data, schema)
            diff = self._differing(
                ids_df, id_stats, staged_df, parts=F.collect_set(partition_col)
            )
        if not diff.rows:
            written.folder.remove()
            return diff, SwapCounts(0, 0)
        partitions = list(diff.measures["parts"])
        if (
            changed_folders := {
                name: written.parts[name]
                for name in partitions
                if name in written.parts
            }
        ) != written.parts:
            written = WriteResult(
                written.folder,
                read_partitions(changed_folders.values(), self._data, schema).count(),
                changed_folders,
            )
        self._swap_in(
            base,
            ranges,
            written,
            ids_df.filter(partition_col.isin(partitions)),
            id_stats.row_count,
            partitions,
        )
        return diff, SwapCounts(
            removed=diff.measures["removed"], added=diff.measures["added"]
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        update: Sequence[str] | None = None,
        note: CommitMetadata | None = None,
    ) -> MergeCounts:
        """Upsert ``df``, computing and writing it once, then reading its keys back to find the rows to replace."""
        base, df = self._prepare(df)
        ranges = self._ranges_for(base, df, keys)
        written = self._write(
            (
                df
                if update is None
                else merge.restrict_update_columns(self.read(), df, keys, update)
            ),
            ranges,
        )
        keys_df = read_partitions(
            written.parts.values(), self._data, to_dataframe_schema(df.schema)
        ).select(*keys)
        partitions = written.parts if ranges and ranges.key in keys else base["parts"]
        matched_count = self._apply(
            base, ranges, written, KeySet(keys_df, written.rows), partitions, note
        )
        return MergeCounts(inserted=written.rows - matched_count, matched=matched_count)

    def compact(self, keys: Sequence[str]) -> None:
        """Rewrite the table with one directory per partition, repartitioning on the first integer column in ``keys``."""
        base, df = self._current(), self.read()
        ranges = _compute_id_ranges(df, keys)
        self._commit(
            base,
            self.layout(),
            ranges,
            _add_written_partitions({}, self._write(df, ranges)),
        )

    def refresh_statistics(
        self, columns: Sequence[str] | None = None, catalog_name: str | None = None
    ) -> None:
        """Register the table in the Spark catalog and compute its statistics. Every later commit updates the entry.

        The name and analysed columns are saved for the next refresh. The initial default name is derived from the path.
        """
        unpartitioned_folders = self._current()["parts"].get(UNPARTITIONED, [])
        if any(
            Folder(self.spark, get_partition_path(folder, self._data)).is_file()
            for folder in unpartitioned_folders[:1]
        ):
            # The catalog only supports directories, so copy an adopted single file into one.
            self.replace(self.read())
        base = self._current()
        previous_entry = base["catalog"] or {
            "name": metastore.get_catalog_name(self.folder),
            "columns": [],
        }
        stats_columns = [
            name
            for name in self.layout().names
            if not columns or name in (*columns, *previous_entry["columns"])
        ]
        entry = {
            "name": catalog_name or previous_entry["name"],
            "columns": stats_columns,
        }
        metastore.check_name_ownership(self.spark, entry["name"])
        if entry == base["catalog"]:
            self._show_in_catalog(base)
        else:
            self._publish(base, catalog=entry)
        metastore.analyze_table(
            self.spark,
            metastore.get_versioned_name(self.folder, self.version()),
            stats_columns,
        )

    def statistics(self) -> DataFrame:
        """Return the catalog's row_count, null_count and estimated distinct_count for each analysed column."""
        table_name = metastore.get_versioned_name(self.folder, self.version())
        if (
            stats_df := metastore.get_column_statistics(
                self.spark, table_name, self._catalog_entry()["columns"]
            )
        ) is None:
            raise DestinationError(
                f"{self.name} hasn't been analysed since it last changed"
            )
        return stats_df

    def catalog_name(self) -> str:
        return self._catalog_entry()["name"]

    def unused_folders(self) -> list[str]:
        """List data directories outside the current version. They can be deleted once no reader or writer is active."""
        referenced, all_folders = {
            folder
            for folders in self._current()["parts"].values()
            for folder in folders
        }, []
        for batch in self._data.names():
            all_folders += [
                f"{batch}/{name}"
                for name in (self._data / batch).names()
                if "=" in name
            ] or [batch]
        return [
            self._data.path_of(folder)
            for folder in all_folders
            if folder not in referenced
        ]

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Lock the table and base each write on the version this run last saw, so an expired lease can't duplicate it."""
        with super().exclusive():
            self._held = self.versions.latest()
            try:
                yield
            finally:
                self._held = None

    def _latest(self) -> Version | None:
        return self._held or self.versions.latest()

    def _current(self) -> Version:
        if (version := self._latest()) is None:
            raise DestinationError(f"{self.name} doesn't exist")
        return version

    def _catalog_entry(self) -> dict[str, Any]:
        if (entry := self._current()["catalog"]) is None:
            raise DestinationError(f"{self.name} hasn't been analysed")
        return entry

    def _read(self, version: Version, partitions: Iterable[str]) -> DataFrame:
        folders = (
            folder
            for partition in partitions
            for folder in version["parts"].get(partition, [])
        )
        return read_partitions(
            folders,
            self._data,
            to_dataframe_schema(StructType.fromJson(version["layout"])),
        )

    def _prepare(
        self, df: DataFrame, new_columns: bool = False
    ) -> tuple[Version, DataFrame]:
        input_schema = to_dataframe_schema(df.schema)
        self.create(input_schema)
        table_schema = self.layout()
        self.require_columns(
            input_schema.names[: len(table_schema) if new_columns else None]
        )
        merged_schema = StructType([*table_schema, *input_schema[len(table_schema) :]])
        return self._current() | {
            "layout": merged_schema.jsonValue()
        }, conform_to_schema(df, merged_schema)

    def _ranges_for(
        self, base: Version, df: DataFrame, keys: Sequence[str]
    ) -> IdRanges | None:
        ranges = _get_id_ranges(base) or _get_compatible_ranges(self._expected, df)
        return ranges or _compute_id_ranges(
            self.read().select(*keys).unionByName(df.select(*keys)), keys
        )

    def _write(self, df: DataFrame, ranges: IdRanges | None) -> WriteResult:
        if ranges is None:
            return write_partitions(df, self._data, {})
        return write_partitions(
            df, self._data, {"_range": ranges.number()}, [ranges.key]
        )

    def _swap_in(
        self,
        base: Version,
        ranges: IdRanges | None,
        written: WriteResult,
        keys_df: DataFrame,
        key_count: int,
        partitions: Collection[str],
    ) -> int:
        """Run ``_apply`` for a potentially large key set in which each key may match many existing rows."""
        # A partition that receives new rows may be compacted even if it contains none of the keys.
        affected_df = self._read(
            base, sorted({UNPARTITIONED, *partitions, *written.parts})
        )
        with key_set_for(affected_df, keys_df, key_count) as delete_keys:
            return self._apply(base, ranges, written, delete_keys, partitions)

    def _apply(
        self,
        base: Version,
        ranges: IdRanges | None,
        written: WriteResult,
        delete_keys: KeySet | None = None,
        partitions: Collection[str] = (),
        note: CommitMetadata | None = None,
    ) -> int:
        """Commit ``written``, delete rows matching ``delete_keys`` in ``partitions``, and return the deleted count."""
        match_counts = (
            self._count_matches(base, delete_keys, partitions)
            if delete_keys and delete_keys.rows
            else {}
        )
        to_compact = (
            partition
            for partition in written.parts
            if len(base["parts"].get(partition, [])) >= MAX_FOLDERS_PER_RANGE
        )
        to_rewrite = {
            *match_counts,
            *(partition for partition in to_compact if partition != UNPARTITIONED),
        }
        partition_folders = {
            partition: folders
            for partition, folders in base["parts"].items()
            if partition not in to_rewrite
        }
        if to_rewrite:
            existing_df = self._read(base, sorted(to_rewrite))
            retained_df = (
                delete_keys.outside(existing_df) if match_counts else existing_df
            )
            partition_folders = _add_written_partitions(
                partition_folders, self._write(retained_df, ranges)
            )
        deleted_count = sum(match_counts.values())
        schema = StructType.fromJson(base["layout"])
        if written.rows or deleted_count or note:
            self._commit(
                base,
                schema,
                ranges,
                _add_written_partitions(partition_folders, written),
                inserted=written.rows - deleted_count,
                note=note,
            )
        return deleted_count

    def _count_matches(
        self, base: Version, delete_keys: KeySet, partitions: Collection[str]
    ) -> dict[str, int]:
        """Count rows matching ``delete_keys`` per partition, omitting partitions with none. Reads only key columns."""
        keys = delete_keys.keys.columns
        range_partitions = [
            name
            for name in partitions
            if name != UNPARTITIONED and name in base["parts"]
        ]
        existing_df = self._read(base, [UNPARTITIONED]).select(
            *keys, F.lit(UNPARTITIONED).alias("_part")
        )
        if range_partitions:
            existing_df = existing_df.union(
                self._read(base, range_partitions).select(
                    *keys, _get_id_ranges(base).number().cast("string")
                )
            )
        elif UNPARTITIONED not in base["parts"]:
            return {}
        return dict(delete_keys.inside(existing_df).groupBy("_part").count().collect())

    def _commit(
        self,
        base: Version | None,
        schema: StructType,
        ranges: IdRanges | None,
        partition_folders: PartitionFolders,
        **kwargs: Any,
    ) -> None:
        """Commit a version, repartitioning if ids overflow the ranges. That is rare: the id span must grow fourfold."""
        if ranges and not partition_folders.keys().isdisjoint(
            [str(ranges.low), str(ranges.high)]
        ):
            df = self._read(
                {"layout": schema.jsonValue(), "parts": partition_folders},
                partition_folders,
            )
            ranges = _compute_id_ranges(df, [ranges.key])
            partition_folders = _add_written_partitions({}, self._write(df, ranges))
        self._publish(
            base,
            layout=schema.jsonValue(),
            ranges=ranges and asdict(ranges),
            parts=partition_folders,
            **kwargs,
        )
        self._expected = None

    def _publish(
        self,
        base: Version | None,
        inserted: int = 0,
        note: CommitMetadata | None = None,
        **changed: Any,
    ) -> None:
        entry = (
            (base or _EMPTY_TABLE_VERSION)
            | changed
            | {"inserted": inserted, "note": note}
        )
        version = self.versions.append(
            entry | {"last_note": note or entry["last_note"]}, after=base
        )
        if self._held:
            self._held = version
        if version["catalog"]:
            self._show_in_catalog(version)

    def _show_in_catalog(self, version: Version) -> None:
        schema = to_dataframe_schema(StructType.fromJson(version["layout"]))
        paths = [
            get_partition_path(folder, self._data)
            for folders in version["parts"].values()
            for folder in folders
        ]
        table_name = metastore.register_version(
            self.folder, version["number"], schema, paths
        )
        metastore.create_or_replace_view(
            self.spark, version["catalog"]["name"], table_name, schema.names
        )


def _get_id_ranges(version: Version) -> IdRanges | None:
    return version["ranges"] and IdRanges(**version["ranges"])


def _is_integer(df: DataFrame, key: str) -> bool:
    return key in df.columns and isinstance(df.schema[key].dataType, IntegralType)


def _get_compatible_ranges(ranges: IdRanges | None, df: DataFrame) -> IdRanges | None:
    return ranges if ranges and _is_integer(df, ranges.key) else None


def _compute_id_ranges(df: DataFrame, keys: Sequence[str]) -> IdRanges | None:
    key = next((key for key in keys if _is_integer(df, key)), None)
    if key is None or not (id_stats := get_high_water_marks(df, key)).row_count:
        return None
    return IdRanges.covering(key, id_stats, task_count(df.sparkSession))


def _add_written_partitions(
    partition_folders: PartitionFolders, written: WriteResult
) -> PartitionFolders:
    return partition_folders | {
        name: [*partition_folders.get(name, []), folder]
        for name, folder in written.parts.items()
    }
