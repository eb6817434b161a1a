"""Skew-resistant window functions that never send a large group to a single task.

A standard window sends all of a group's rows to one task, and a single outlier application can account for a third
of the status log. ``SlicedWindow`` range-partitions such groups into slices, using boundaries chosen from a sample.
The window runs within each slice, and a summary table with one row per slice carries values across the boundaries.
Small groups are not split, and if no group needs splitting, the plan is just the standard window.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civitally.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    struct_of,
)
from civitally.operators.skew import (
    SAMPLES_PER_SLICE,
    freeze_summary,
    sample_for_slicing,
)
from civitally.workspace import materialize


@dataclass(frozen=True)
class WindowScan(ABC):
    """A window function over ``value`` that can be evaluated per slice and then merged."""

    value: ColumnOrName

    @abstractmethod
    def within_slice(self, rows: WindowSpec) -> Column:
        """Return the partial result computed from the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the aggregate of this slice that the other slices need."""

    @abstractmethod
    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from the summaries of the other slices in its group."""

    def finish(self, partial: Column, carried: Column) -> Column:
        return F.coalesce(partial, carried)


class Lag(WindowScan):
    """The value from the previous row in the group, or null for the first row."""

    _offset = 1

    @property
    def _boxed(self) -> Column:
        # Wrap the value in a struct to distinguish an adjacent row with a null value from no adjacent row.
        return F.struct(as_column(self.value).alias("value"))

    def within_slice(self, rows: WindowSpec) -> Column:
        return F.lag(self._boxed, self._offset).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self._boxed, sort_key)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.lag(summary, self._offset).over(slice_window)

    def finish(self, partial: Column, carried: Column) -> Column:
        return F.coalesce(partial, carried)["value"]


class Lead(Lag):
    """The value from the next row in the group, or null for the last row."""

    _offset = -1

    def summary(self, sort_key: Column) -> Column:
        return F.min_by(self._boxed, sort_key)


class RunningTotal(WindowScan):
    """The cumulative sum from the group's first row through the current row. Nulls count as zero."""

    def within_slice(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.sum(summary).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def finish(self, partial: Column, carried: Column) -> Column:
        return F.zeroifnull(partial) + F.zeroifnull(carried)


class RowNumber(RunningTotal):
    """The 1-based row number within the group, as a 64-bit integer."""

    def __init__(self):
        super().__init__(F.lit(1))


class ForwardFill(WindowScan):
    """The last non-null value up to and including the current row."""

    def within_slice(self, rows: WindowSpec) -> Column:
        return F.last(self.value, ignorenulls=True).over(
            rows.rowsBetween(Window.unboundedPreceding, 0)
        )

    def summary(self, sort_key: Column) -> Column:
        return F.max_by(self.value, F.when(as_column(self.value).isNotNull(), sort_key))

    def carry(self, summary: Column, slice_window: WindowSpec) -> Column:
        return F.last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


class SlicedWindow:
    """A window partitioned by ``by`` and sorted by ``order`` (ascending, nulls first), with large groups sliced.

    An empty ``by`` treats the whole table as one group. Slice boundaries are sampled from ``df`` and are valid for
    any DataFrame with the same columns. Rows that tie on ``order`` can't be split across slices, so end it with a
    unique column. ``rows`` is the row count of ``df``, if already known.
    """

    def __init__(
        self,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        rows: int | None = None,
    ):
        self.by, self.order = list(by), list(order)
        self.slice_column = f"_slice_{uuid.uuid4().hex[:8]}"
        self._cuts = self._choose_cuts(df, rows)
        self.most_slices = 1
        if self._cuts is not None:
            self.most_slices += max(
                size for (size,) in self._cuts.select(F.size("_cuts")).collect()
            )

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per window function in ``scans``.

        The result may also include ``slice_column``. Keep it to avoid another shuffle in a subsequent scan.
        """
        if self._cuts is None:
            group_window = Window.partitionBy(*self.by).orderBy(*self.order)
            return df.withColumns(
                {
                    name: scan.finish(scan.within_slice(group_window), F.lit(None))
                    for name, scan in scans.items()
                }
            )
        sliced_df = self.with_slices(df)
        row_window = Window.partitionBy(*self.by, self.slice_column).orderBy(
            *self.order
        )
        partial_df = sliced_df.withColumns(
            {name: scan.within_slice(row_window) for name, scan in scans.items()}
        )
        join_condition = (self._group() == F.col("_group")) & (
            F.col(self.slice_column) == F.col("_slice")
        )
        return (
            partial_df.join(
                F.broadcast(self._carries(sliced_df, scans)), join_condition, "left"
            )
            .withColumns(
                {
                    name: scan.finish(F.col(name), F.col("_carry")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_group", "_slice", "_carry")
        )

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``slice_column``: the number of boundaries at or before the row, or null if its group is not split."""
        if self.slice_column in df.columns:
            return df
        if self._cuts is None:
            return df.withColumn(self.slice_column, F.lit(None).cast("int"))
        if self.by:
            df = df.join(
                F.broadcast(self._cuts), self._group() == F.col("_group"), "left"
            ).drop("_group")
        else:
            df = df.withColumn("_cuts", self._cuts.select("_cuts").scalar())
        is_split = F.isnotnull("_cuts")
        df = df.withColumns(
            {
                "_reached": F.when(is_split, 0),
                "_position": F.when(is_split, self._position()),
            }
        )
        # Binary search over the boundaries, unrolled so that it runs in generated code.
        for power in reversed(range((self.most_slices - 1).bit_length())):
            probe = f"_reached + {2**power}"
            step = F.expr(
                f"if(try_element_at(_cuts, {probe}) <= _position, {probe}, _reached)"
            )
            df = df.withColumn("_reached", step)
        # The generator blocks predicate pushdown. A filter pushed into the search would triple in size at every step.
        return df.withColumn(self.slice_column, F.explode(F.array("_reached"))).drop(
            "_cuts", "_reached", "_position"
        )

    def _group(self) -> Column:
        return struct_of(self.by) if self.by else F.lit(True)

    def _position(self) -> Column:
        return struct_of(self.order)

    def _choose_cuts(self, df: DataFrame, rows: int | None) -> DataFrame | None:
        sample = sample_for_slicing(
            df.select(
                self._group().alias("_group"), self._position().alias("_position")
            ),
            rows,
        )
        if sample is None:
            return None
        sorted_keys = F.sort_array(F.collect_list("_position"))
        boundaries = F.filter(
            sorted_keys, lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0)
        )
        return freeze_summary(
            sample.groupBy("_group")
            .agg(boundaries.alias("_cuts"))
            .filter(F.size("_cuts") > 0)
        )

    def _carries(self, sliced_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return the carried values, one row per slice of each split group, so at most two rows per boundary."""
        summaries = (
            sliced_df.filter(F.col(self.slice_column).isNotNull())
            .groupBy(
                self._group().alias("_group"), F.col(self.slice_column).alias("_slice")
            )
            .agg(
                *alias_columns(
                    {
                        name: scan.summary(self._position())
                        for name, scan in scans.items()
                    }
                )
            )
        )
        slice_window = Window.partitionBy("_group").orderBy("_slice")
        carry_cols = alias_columns(
            {
                name: scan.carry(F.col(name), slice_window)
                for name, scan in scans.items()
            }
        )
        return summaries.select(
            "_group", "_slice", F.struct(*carry_cols).alias("_carry")
        )


def rank_rows(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. Negate a numeric column in ``order`` to sort it descending."""
    sort_keys = {
        f"_sort_{index}": as_column(column) for index, column in enumerate(order)
    }
    report = materialize(df.withColumns(sort_keys))
    ranked_df = SlicedWindow(report.frame, by, sort_keys, report.rows).scan(
        report.frame, _rank=RowNumber()
    )
    return ranked_df.select(F.col("_rank").cast("int").alias(name), *df.columns)


def top_n_per_group(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in ``position``.

    Spark applies limits of up to 1000 in each task before the shuffle, so no task receives a large group in full.
    """
    position = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def keyset_page(
    df: DataFrame, key: str, page_size: int, after: object = None
) -> DataFrame:
    """Return the first ``page_size`` rows in key order past the cursor ``after``, numbered in ``position``.

    Without a cursor, this returns the first page. Unlike an offset, the cursor filter is pushed down to the scan.
    """
    remaining_df = df if after is None else df.filter(F.col(key) > after)
    return (
        remaining_df.orderBy(key)
        .limit(page_size)
        .select(F.row_number().over(Window.orderBy(key)).alias("position"), "*")
    )
