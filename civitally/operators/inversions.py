"""Count each row's inversions between two orderings of its group, without generating row pairs.

Written in base 16, two rows' ranks in the first ordering share a prefix and then differ at one digit. For each digit
position, rows with the same prefix are scanned in the second ordering, with a running count of lower digits. Each pair
is counted at exactly one position, and all positions share one sliced window, so a group of any size is distributed
across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.merge import null_safe_join
from civitally.operators.ordered import SlicedWindow, RowNumber, RunningTotal
from civitally.workspace import materialize

_DIGIT_BITS = 4
_BASE = 2**_DIGIT_BITS


def count_inversions(
    df: DataFrame,
    partition_by: Sequence[str],
    arrival_order: Sequence[str],
    departure_order: Sequence[str],
    unique: str,
) -> DataFrame:
    """Add ``overtook``, the number of rows in the group that arrived strictly earlier and departed strictly later, and
    ``overtaken_by``, the reverse. Both orderings are ascending, nulls first. ``unique`` names a unique id column.
    """
    num_rows = df.count()
    # Break ties in each ordering with the other, so tied rows never count as inversions.
    ranked = SlicedWindow(
        df, partition_by, [*arrival_order, *departure_order, unique], num_rows
    ).scan(df, _came=RowNumber())
    ranked = SlicedWindow(
        df, partition_by, [*departure_order, *arrival_order, unique], num_rows
    ).scan(ranked, _left=RowNumber())
    ranked = materialize(
        ranked.select(*df.columns, "_came", "_left"), largest=F.max("_came")
    )

    shifts = list(range(0, (ranked.measures["largest"] or 1).bit_length(), _DIGIT_BITS))
    digits_df = ranked.frame.select(
        *partition_by,
        "_came",
        F.expr("-_left AS _later"),
        F.explode(F.lit(shifts)).alias("_shift"),
    )
    digits_df = digits_df.selectExpr(
        "*",
        f"shiftright(_came, _shift) div {_BASE} AS _above",
        f"int(shiftright(_came, _shift) % {_BASE}) AS _digit",
    )
    running_counts = {
        f"_below_{digit}": RunningTotal(F.expr(f"int(_digit < {digit})"))
        for digit in range(1, _BASE)
    }
    scanned_df = SlicedWindow(
        digits_df,
        [*partition_by, "_shift", "_above"],
        ["_later"],
        num_rows * len(shifts),
    ).scan(digits_df, **running_counts)
    totals_df = scanned_df.groupBy(*partition_by, "_came").agg(
        F.sum(F.get(F.array(F.lit(0), *running_counts), "_digit")).alias("overtook")
    )
    joined_df = null_safe_join(
        ranked.frame, totals_df, [*partition_by, "_came"], "inner"
    )
    return joined_df.select(
        *df.columns, "overtook", F.expr("overtook + _left - _came AS overtaken_by")
    )
