"""Materialize intermediate results in the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civitally.session import is_local
from civitally.sources.files import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RUN_FOLDER_SETTING = "spark.civitally.runFolder"


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a unique scratch folder under ``spark.checkpoint.dir``."""
    return Folder(
        spark, spark.conf.get(_RUN_FOLDER_SETTING, "") or _get_shared_root(spark)
    ).fresh(label)


@contextmanager
def temporary_workspace(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate results in a temporary folder that is deleted on exit.

    DataFrames returned by jobs may read from this folder, so write any output you need before leaving the block.
    """
    previous_path = spark.conf.get(_RUN_FOLDER_SETTING, "")
    folder = create_scratch_folder(spark, "run")
    spark.conf.set(_RUN_FOLDER_SETTING, folder.path)
    try:
        yield
    finally:
        spark.conf.set(_RUN_FOLDER_SETTING, previous_path)
        folder.remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civitally-"))
    return sc.getCheckpointDir()


def counted(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the row count (``rows``) and the given aggregates during the next action."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        df.observe(observation, F.count(F.lit(1)).alias("rows"), *metric_cols),
        observation,
    )


@dataclass(frozen=True)
class Materialized:
    """A DataFrame materialized as Parquet, with the metrics observed during the write.

    When used as a context manager, it deletes its files on exit.
    """

    frame: DataFrame
    rows: int
    measures: dict[str, Any]
    folder: OwnFolder

    def discard(self) -> None:
        self.folder.remove()

    def __enter__(self) -> "Materialized":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialize(
    df: DataFrame, folder: OwnFolder | None = None, /, **measures: Column
) -> Materialized:
    """Write ``df`` to a new folder and read it back, truncating its lineage.

    This gives Spark accurate size statistics, so it broadcasts the result only when it is small.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark, "step")
    observed_df, observation = counted(df, **measures)
    with folder.removed_on_failure():
        observed_df.write.parquet(folder.path)
    metrics = dict(observation.get)
    return Materialized(
        spark.read.schema(df.schema).parquet(folder.path),
        metrics.pop("rows"),
        metrics,
        folder,
    )
