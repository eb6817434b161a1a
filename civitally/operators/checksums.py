"""Compare two tables using additive checksums, so that matching rows are never shuffled.

Each row is hashed to a 64-bit digest, which is added for the source and subtracted for the target. A group sums to zero
if both sides contain the same rows, in any order, and each task can pre-aggregate its own rows. Null equals null, NaN
equals NaN, and strings are compared exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import (
    ColumnOrName,
    first_matching_label,
    quoted,
    row_hash,
)
from civitally.operators.bloom import BloomFilter
from civitally.operators.incremental import require_positive_width
from civitally.operators.reconcile import CHANGED, EXTRA, MISSING
from civitally.operators.shaping import conform_to_schema, union_all
from civitally.workspace import counted, materialize

_MISMATCH_CONDITION = "source_rows != target_rows OR _is_unbalanced"
# Digests are summed in parts of this many bits. A long, which is much faster than a decimal, can then sum two trillion
# parts without overflowing.
_CHECKSUM_PART_BITS = 22


@dataclass(frozen=True)
class RangeLevelStats:
    """Statistics for one range ``width``: the number of ranges compared, rows in them, and ranges that differ."""

    width: int
    compared: int
    rows: int
    differing: int


@dataclass(frozen=True)
class RangeReconciliation:
    """``ranges`` lists each mismatched ``range_width`` and ``range_no`` with both row counts and a ``verdict``."""

    ranges: DataFrame
    levels: list[RangeLevelStats]


def find_mismatched_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` whose rows differ, counting duplicates, with its ``source_rows`` and ``target_rows``."""
    return (
        _aggregate_checksums(_signed_digests(source, target, key), key)
        .filter(_MISMATCH_CONDITION)
        .drop("_is_unbalanced")
    )


def reconcile_ranges(
    source: DataFrame, target: DataFrame, key: str, widths: Sequence[int]
) -> RangeReconciliation:
    """Compare id ranges from widest to narrowest, drilling down only into those whose checksums differ.

    Each width must divide the previous one, and a final width of 1 finds the individual mismatched ids. An id belongs
    to range ``floor(id / width)``; rows with a null id are ignored. Each table is scanned once, and only hashed.
    """
    require_positive_width(min(widths, default=0))
    if any(
        parent_width <= child_width or parent_width % child_width
        for parent_width, child_width in pairwise(widths)
    ):
        raise ValueError(
            f"each width must be a proper divisor of the one before, unlike in {list(widths)}"
        )
    signed_df = _signed_digests(source, target, key).selectExpr(
        f"bigint({quoted(key)}) AS id", "_sign", "_digest"
    )
    mismatch_dfs, levels, parent_width = [], [], None
    with materialize(signed_df.filter("id IS NOT NULL")) as digests:
        for width in widths:
            candidates_df = digests.frame
            if parent_width:
                parent_filter = BloomFilter(
                    mismatch_dfs[-1].select("range_no"), levels[-1].differing
                )
                candidates_df = parent_filter.candidates(
                    candidates_df.withColumn("parent", _floor_div("id", parent_width)),
                    "parent",
                )
            checksums_df = _aggregate_checksums(
                candidates_df, _floor_div("id", width).alias("range_no")
            )
            if parent_width:
                checksums_df = parent_filter.matches(
                    checksums_df.withColumn(
                        "parent", _floor_div("range_no", parent_width // width)
                    ),
                    "parent",
                )
            observed_df, observation = counted(
                checksums_df, held=F.expr("zeroifnull(sum(source_rows + target_rows))")
            )
            mismatches = materialize(
                _with_verdict(observed_df.filter(_MISMATCH_CONDITION), width)
            )
            mismatch_dfs.append(mismatches.frame)
            levels.append(
                RangeLevelStats(
                    width,
                    observation.get["rows"],
                    observation.get["held"],
                    mismatches.rows,
                )
            )
            if not mismatches.rows:
                break
            parent_width = width
    return RangeReconciliation(
        union_all(mismatch_dfs),
        levels + [RangeLevelStats(width, 0, 0, 0) for width in widths[len(levels) :]],
    )


def _signed_digests(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    dfs_by_sign = {1: source, -1: conform_to_schema(target, source.schema)}
    digest = row_hash(source.columns).alias("_digest")
    return union_all(
        df.select(quoted(key), F.lit(sign).alias("_sign"), digest)
        for sign, df in dfs_by_sign.items()
    )


def _aggregate_checksums(signed_df: DataFrame, group_by: ColumnOrName) -> DataFrame:
    parts = (
        f"shiftrightunsigned(_digest, {shift}) & {2**_CHECKSUM_PART_BITS - 1}"
        for shift in range(0, 64, _CHECKSUM_PART_BITS)
    )
    return signed_df.groupBy(group_by).agg(
        F.expr("count_if(_sign > 0) AS source_rows"),
        F.expr("count_if(_sign < 0) AS target_rows"),
        F.expr(" OR ".join(f"sum(({part}) * _sign) != 0" for part in parts)).alias(
            "_is_unbalanced"
        ),
    )


def _floor_div(dividend: str, divisor: int) -> Column:
    return F.expr(f"{dividend} div {divisor}L - if({dividend} % {divisor}L < 0, 1, 0)")


def _with_verdict(checksums_df: DataFrame, width: int) -> DataFrame:
    count_diff = F.col("source_rows") - F.col("target_rows")
    verdict = first_matching_label(
        {MISSING: count_diff > 0, EXTRA: count_diff < 0, CHANGED: count_diff == 0}
    ).alias("verdict")
    return checksums_df.select(
        F.expr(f"{width}L AS range_width"),
        "range_no",
        "source_rows",
        "target_rows",
        verdict,
    )
