"""Salted joins that keep partitions balanced when one join key holds a large share of the rows.

Adaptive query execution (AQE) splits some skewed joins automatically, but not the nullable side of an outer join,
nor a join whose other side is an aggregate on the same key. These operators salt such keys explicitly. Sampling
only affects partitioning; it never changes a result.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import sql_column_list, alias_columns
from civitally.operators.shaping import create_literal_df, union_with_source
from civitally.workspace import counted

MIN_SLICE_ROWS_SETTING = "spark.civitally.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 50

# A key has high fan-out if its ratio of join output rows to input rows exceeds this factor.
_JOIN_FANOUT_FACTOR = 10


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks that a hot key can usefully be split across."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is faster to process in one task than to split."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))


def coalesce_for_row_count(df: DataFrame, rows: int | None) -> DataFrame:
    """Coalesce ``df`` based on its approximate row count ``rows``, to avoid excess tasks and small files."""
    return (
        df if rows is None else df.coalesce(rows // min_slice_rows(df.sparkSession) + 1)
    )


def sample_for_slicing(df: DataFrame, rows: int | None = None) -> DataFrame | None:
    """Sample ``df`` so that every ``SAMPLES_PER_SLICE`` rows represent one slice, a quarter of a task's average load.

    The sample size depends on the task count, not on the data volume. Returns None if ``df`` fits in one slice.
    """
    spark = df.sparkSession
    rows = df.count() if rows is None else rows
    rows_per_slice = max(min_slice_rows(spark), rows // _slice_count(spark))
    if rows <= rows_per_slice:
        return None
    return df.sample(fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0)


def freeze_summary(summary_df: DataFrame) -> DataFrame | None:
    """Materialize a sample summary on the driver so that every stage and retry sees the same data.

    The summary has at most one entry per slice, so it is safe to collect and broadcast. Returns None if it is empty.
    """
    arrow_table = summary_df.toArrow()
    return (
        summary_df.sparkSession.createDataFrame(arrow_table, summary_df.schema)
        if arrow_table.num_rows
        else None
    )


@dataclass(frozen=True)
class JoinSide:
    """One input to ``join_spread``, with join type ``how``: 'inner' or 'left'.

    The input is checked for skew only if ``may_be_hot`` is set. ``rows`` is its row count, if already known.
    """

    frame: DataFrame
    how: str = "inner"
    may_be_hot: bool = True
    rows: int | None = None

    def __post_init__(self):
        if self.how not in ("inner", "left"):
            raise ValueError(
                f"hot keys can be spread in inner and left joins, not in {self.how!r} joins"
            )


class SkewJoin:
    """Joins ``others`` to ``first`` on ``key``, shuffling each side once regardless of skewed or null keys.

    A key is hot if it has many input rows, or if its rows on several sides fan out to many output rows. Each hot key
    gets a grid of salt cells with one axis per side. A row is hashed to one bucket on its own axis and replicated
    along the others, so each combination of rows is joined in exactly one cell. All other keys use a single cell.

    If several sides may be hot, their keys are counted and ``largest_groups`` holds each side's maximum rows per key.
    """

    def __init__(self, key: str, first: JoinSide, *others: JoinSide):
        others = [
            replace(side, frame=side.frame.filter(F.isnotnull(key))) for side in others
        ]
        self._key = key
        self._spark = first.frame.sparkSession
        self._sides = {
            f"_slices_{index}": side for index, side in enumerate([first, *others])
        }
        self.largest_groups = [1] * len(self._sides)
        self._multiplies = False
        key_dfs = {
            axis: side.frame.select(key).toDF("_hot_key")
            for axis, side in self._sides.items()
            if side.may_be_hot
        }
        self._grids = (
            self._counted_grids(key_dfs)
            if len(key_dfs) > 1
            else self._sampled_grids(key_dfs)
        )

    def rows(self) -> DataFrame:
        (first_axis, first), *others = self._sides.items()
        if self._grids is None:
            joined_df = first.frame
            for _, side in others:
                joined_df = joined_df.join(side.frame, self._key, side.how)
            return joined_df

        joined_df = self._placed(first_axis)
        for axis, side in others:
            salted_df = (
                self._placed(axis).drop(*self._sides).withColumn("_found", F.lit(True))
            )
            joined_df = joined_df.join(salted_df, [self._key, "_cell"], side.how)
            # A key salted on this axis always has rows on this side, so an empty cell doesn't mean it is unmatched.
            joined_df = joined_df.filter(f"_found OR coalesce({axis}, 1) = 1").drop(
                "_found"
            )
        return joined_df.drop("_cell", *self._sides)

    def _placed(self, axis: str) -> DataFrame:
        salted_df = _add_salt_cells(
            self._sides[axis].frame, self._key, self._grids, list(self._sides), axis
        )
        # AQE only sees the join's input size, so it would coalesce small cells regardless of their fan-out.
        return (
            salted_df.repartition(_slice_count(self._spark), self._key, "_cell")
            if self._multiplies
            else salted_df
        )

    def _sampled_grids(self, key_dfs: Mapping[str, DataFrame]) -> DataFrame | None:
        """Sample the only side that may be hot and return buckets per axis for each key that spans several slices."""
        for axis, key_df in key_dfs.items():
            if (
                sample := sample_for_slicing(key_df, self._sides[axis].rows)
            ) is not None:
                bucket_counts = dict.fromkeys(self._sides, F.expr("1L")) | {
                    axis: F.ceil(F.count("*") / SAMPLES_PER_SLICE)
                }
                return freeze_summary(
                    sample.groupBy("_hot_key")
                    .agg(*alias_columns(bucket_counts))
                    .filter(F.col(axis) > 1)
                )
        return None

    def _counted_grids(self, key_dfs: Mapping[str, DataFrame]) -> DataFrame | None:
        """Return buckets per axis for each hot key, using one exact count over the key columns.

        Sampling would miss keys with only a few hundred rows per side that fan out to millions.
        """
        axes = list(self._sides)
        num_slices = _slice_count(self._spark)
        min_rows = min_slice_rows(self._spark)
        count_exprs = {
            axis: F.greatest(F.count_if(F.col("axis") == axis), F.lit(1))
            for axis in axes
        }
        key_counts_df = (
            union_with_source(key_dfs, "axis")
            .groupBy("_hot_key")
            .agg(*alias_columns(count_exprs))
        )
        output_counts_df, observation = counted(
            key_counts_df.withColumn(
                "made", math.prod(map(F.col, axes), start=F.lit(1.0))
            ),
            made=F.sum("made"),
            **{axis: F.max(axis) for axis in axes},
        )
        top_keys = output_counts_df.orderBy(F.desc("made")).take(num_slices)
        if not top_keys:
            return None
        metrics = observation.get
        self.largest_groups, rows_per_slice = [metrics[axis] for axis in axes], max(
            min_rows, metrics["made"] / num_slices
        )
        hot_keys = [
            (key, counts, output_rows)
            for key, *counts, output_rows in top_keys
            if output_rows > rows_per_slice
        ]
        self._multiplies = any(
            output_rows > _JOIN_FANOUT_FACTOR * sum(counts)
            for _, counts, output_rows in hot_keys
        )
        grids = [
            (key, *_compute_salt_grid(counts, output_rows / rows_per_slice))
            for key, counts, output_rows in hot_keys
        ]
        return (
            create_literal_df(self._spark, grids, key_counts_df.schema)
            if grids
            else None
        )


def join_spread(key: str, first: JoinSide, *others: JoinSide) -> DataFrame:
    """Join the inputs on ``key`` using a ``SkewJoin`` and return the result."""
    return SkewJoin(key, first, *others).rows()


def join_parents(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    how: str = "left",
    rows: int | None = None,
) -> DataFrame:
    """Run a many-to-one ``join_spread``. ``parent_df`` has one row per key; ``rows`` is the child count, if known."""
    return join_spread(
        key, JoinSide(child_df, rows=rows), JoinSide(parent_df, how, may_be_hot=False)
    )


def _slice_count(spark: SparkSession) -> int:
    return 4 * task_count(spark)


def _compute_salt_grid(row_counts: Sequence[int], min_cells: float) -> list[int]:
    """Return the number of salt buckets per axis for a grid of at least ``min_cells`` cells.

    Splitting the side with the most rows per bucket minimizes replication.
    """
    bucket_counts = [1] * len(row_counts)
    while math.prod(bucket_counts) < min_cells:
        bucket_counts[
            max(
                range(len(row_counts)),
                key=lambda axis: row_counts[axis] / bucket_counts[axis],
            )
        ] += 1
    return bucket_counts


def _add_salt_cells(
    df: DataFrame, key: str, grids_df: DataFrame, axes: Sequence[str], salt_axis: str
) -> DataFrame:
    """Replicate hot-key rows and add each replica's ``_cell``, a mixed-radix id with one bucket digit per axis."""
    sizes = [F.col(axis) for axis in axes]
    index, one = axes.index(salt_axis), F.lit(1)
    stride = math.prod(sizes[:index], start=one)
    size = sizes[index]
    outer_size = math.prod(sizes[index + 1 :], start=one)
    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = F.expr(
        f"pmod(xxhash64(spark_partition_id(), {sql_column_list(df.columns)}), {salt_axis})"
    )
    replica_id = F.col("_copy")
    low_digits = replica_id % stride
    return (
        df.join(F.broadcast(grids_df), F.equal_null(key, "_hot_key"), "left")
        .withColumn(
            "_copy", F.explode_outer(F.sequence(F.lit(0), stride * outer_size - 1))
        )
        .withColumn(
            "_cell",
            F.zeroifnull((replica_id - low_digits) * size + salt * stride + low_digits),
        )
        .drop("_hot_key", "_copy")
    )
