"""Change data capture: represent table changes as removed and added rows, and propagate them to derived results."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import alias_columns
from civitally.operators.bloom import BloomFilter
from civitally.operators.checksums import find_mismatched_keys
from civitally.workspace import materialize

# The change types that mark a row's before image and after image in a change feed.
RETRACTING = ("delete", "update_before")
ASSERTING = ("insert", "update_after")


@dataclass(frozen=True)
class Changes:
    """A change set. ``retracted`` holds deletes and before images; ``asserted`` holds inserts and after images."""

    retracted: DataFrame
    asserted: DataFrame

    @classmethod
    def from_feed(
        cls, feed_df: DataFrame, change_type_col: str = "change"
    ) -> "Changes":
        """Build a change set from a feed of full rows in any order. An unknown change type fails the job that reads it."""
        change_type = F.col(change_type_col)
        unknown_type_error = F.raise_error(
            F.concat(
                F.lit("unknown kind of change: "),
                F.coalesce(change_type, F.lit("null")),
            )
        )
        is_retraction = (
            F.when(change_type.isin(*RETRACTING), True)
            .when(change_type.isin(*ASSERTING), False)
            .otherwise(unknown_type_error)
        )
        return cls(
            feed_df.filter(is_retraction).drop(change_type_col),
            feed_df.filter(~is_retraction).drop(change_type_col),
        )

    @classmethod
    def between(
        cls, old_df: DataFrame, new_df: DataFrame, key: str = "id"
    ) -> "Changes":
        """Diff two full snapshots of a table with no change feed. For unchanged rows, only digests are shuffled."""
        side_flags = {
            "_in_old": F.col("source_rows") > 0,
            "_in_new": F.col("target_rows") > 0,
        }
        changed_keys = materialize(
            find_mismatched_keys(old_df, new_df, key).select(
                key, *alias_columns(side_flags)
            ),
            **{flag: F.count_if(flag) for flag in side_flags}
        )

        def get_changed_rows(snapshot_df: DataFrame, flag: str) -> DataFrame:
            return BloomFilter(
                changed_keys.frame.filter(flag).select(key), changed_keys.measures[flag]
            ).matches(snapshot_df, key)

        return cls(
            get_changed_rows(old_df, "_in_old"), get_changed_rows(new_df, "_in_new")
        )

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> "Changes":
        """Propagate the changes through a transform that only filters and projects row by row."""
        return Changes(transform(self.retracted), transform(self.asserted))

    def keys(self, key: str) -> DataFrame:
        """Return the affected values of a join key, including both the old and new value if a row's key changed.

        Changes that cancel out, such as an update to a column that was projected away, affect no key. Null keys are
        excluded because they never match in a join.
        """
        return (
            find_mismatched_keys(self.asserted, self.retracted, key)
            .select(key)
            .filter(F.isnotnull(key))
        )
