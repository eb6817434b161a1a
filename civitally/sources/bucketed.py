"""Related tables stored bucketed and sorted by their join key, so that jobs on them avoid a shuffle.

Each bucket is read by a single task, so skewed keys (those with more rows than an average bucket) are stored separately
as plain Parquet. A job runs a second time on just those rows, with its usual shuffle and skew handling.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.functions.columns import quoted
from civitally.operators.shaping import (
    conform_to_schema,
    to_dataframe_schema,
    union_all,
)
from civitally.operators.skew import min_slice_rows, task_count
from civitally.session import run_together
from civitally.sources import metastore
from civitally.sources.catalog import Tables
from civitally.sources.destination import DestinationError
from civitally.sources.files import Folder
from civitally.sources.ledger import Ledger, lease
from civitally.sources.partitions import read_partitions, write_partitions

Version = dict[str, Any]


class BucketedCopy:
    """Bucketed tables committed together atomically. Any session can open them; catalog entries are created on demand."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._versions = Ledger(self.folder / "versions")

    def exists(self) -> bool:
        return self._versions.latest() is not None

    def exclusive(self) -> AbstractContextManager[None]:
        """Acquire an exclusive lease on the copy, so that concurrent runs can't append the same new rows."""
        return lease(self.folder / "leases")

    def store(
        self, tables: Tables, join_keys: Mapping[str, str], buckets: int | None = None
    ) -> None:
        """Overwrite the copy with the tables in ``join_keys``, bucketed by integer key (default: one bucket per task)."""
        buckets = buckets or task_count(self.spark)
        all_keys = union_all(
            tables[name].select(F.col(key).cast("long").alias("key"))
            for name, key in join_keys.items()
        )
        skew_threshold = max(min_slice_rows(self.spark), all_keys.count() // buckets)
        # Safe to collect: the number of keys above the threshold is always less than the number of buckets.
        skewed_keys = [
            row.key
            for row in all_keys.groupBy("key")
            .count()
            .filter(F.col("count") > skew_threshold)
            .collect()
        ]
        empty_entries = {
            name: {
                "key": key,
                "layout": to_dataframe_schema(tables[name].schema).jsonValue(),
                "bucketed": [],
                "apart": [],
            }
            for name, key in join_keys.items()
        }
        self._add(
            self._versions.latest(),
            {"buckets": buckets, "crowded": skewed_keys, "tables": empty_entries},
            tables,
        )

    def append(self, tables: Tables) -> None:
        """Append rows to any of the tables. Only the new rows are shuffled, into new files in the same buckets."""
        base_version = self._current()
        self._add(base_version, base_version, tables)

    def build(self, job: Callable[[Tables], DataFrame]) -> DataFrame:
        """Run ``job`` on the bucketed and skewed rows and union the results. It must only combine rows with the same key."""
        version = self._current()
        job_inputs = [
            {name: self._bucketed(version, name) for name in version["tables"]}
        ]
        if version["crowded"]:
            job_inputs.append(
                {name: self._apart(version, name) for name in version["tables"]}
            )
        return union_all(map(job, job_inputs))

    def read(self, name: str) -> DataFrame:
        version = self._current()
        return self._bucketed(version, name).unionByName(self._apart(version, name))

    def _current(self) -> Version:
        if (version := self._versions.latest()) is None:
            raise DestinationError(f"{self.folder.path} doesn't exist")
        return version

    def _bucketed(self, version: Version, name: str) -> DataFrame:
        entry = version["tables"][name]
        folder = self.folder / name
        schema = StructType.fromJson(entry["layout"])
        key = quoted(entry["key"])
        bucket_clause = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version['buckets']} BUCKETS"
        )
        partition_paths = list(map(folder.path_of, entry["bucketed"]))
        catalog_name = metastore.register_version(
            folder, version["number"], schema, partition_paths, bucket_clause
        )
        return self.spark.table(quoted(catalog_name)).select(*map(quoted, schema.names))

    def _apart(self, version: Version, name: str) -> DataFrame:
        entry = version["tables"][name]
        return read_partitions(
            entry["apart"], self.folder / name, StructType.fromJson(entry["layout"])
        )

    def _add(
        self, base_version: Version | None, version: Version, tables: Tables
    ) -> None:
        names = [name for name in version["tables"] if name in tables]
        updated_entries = run_together(
            self.spark,
            *(partial(self._write, version, name, tables[name]) for name in names),
        )
        self._versions.append(
            version
            | {
                "tables": version["tables"]
                | dict(zip(names, updated_entries, strict=True))
            },
            base_version,
        )

    def _write(self, version: Version, name: str, df: DataFrame) -> dict[str, Any]:
        """Write ``df`` and return the table's updated metadata entry."""
        entry = version["tables"][name]
        folder = self.folder / name
        buckets = version["buckets"]
        df = conform_to_schema(df, StructType.fromJson(entry["layout"]))
        key = entry["key"]
        skewed_parts = []
        if skewed_keys := version["crowded"]:
            in_skewed_keys = F.col(key).isin(
                [value for value in skewed_keys if value is not None]
            )
            is_skewed = F.when(F.isnull(key), None in skewed_keys).otherwise(
                in_skewed_keys
            )
            skewed_parts = write_partitions(
                df.filter(is_skewed), folder, {}
            ).parts.values()
            df = df.filter(~is_skewed)

        # Spark can only write bucketed data through the catalog. Dropping the external table keeps its files.
        output_folder = folder.fresh("buckets")
        temp_table = quoted(metastore.get_catalog_name(output_folder))
        with output_folder.removed_on_failure():
            writer = (
                df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
            )
            writer.saveAsTable(temp_table, format="parquet", path=output_folder.uri)
        self.spark.sql(f"DROP TABLE {temp_table}")
        bucketed_parts = (
            [output_folder.name]
            if any(file.endswith(".parquet") for file in output_folder.names())
            else []
        )
        if not bucketed_parts:
            output_folder.remove()
        return entry | {
            "bucketed": [*entry["bucketed"], *bucketed_parts],
            "apart": [*entry["apart"], *skewed_parts],
        }
