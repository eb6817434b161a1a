"""Source table lookup by name. Jobs accept any mapping from names to DataFrames, including a plain dict."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from civitally.sources.files import Folder

Tables = Mapping[str, DataFrame]

SUFFIX = ".parquet"


class MissingSourceError(KeyError):
    """Raised when a required table or column is missing from the source."""

    def __str__(self) -> str:
        return self.args[0]


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<name>.parquet``, which may be a file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}{SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


class ParquetTables(Tables):
    """A mapping of the Parquet tables in a folder. Each table is loaded lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._folder = Folder(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: object) -> bool:
        return name in self._opened or f"{name}{SUFFIX}" in self._folder

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise MissingSourceError(f"{self._folder.path} has no table {name}")
        if name not in self._opened:
            self._opened[name] = read_table(self._folder.spark, self._folder.path, name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return (
            name.removesuffix(SUFFIX)
            for name in self._folder.names()
            if name.endswith(SUFFIX)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)
