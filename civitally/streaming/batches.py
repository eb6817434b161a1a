"""Apply a micro-batch to a large table at a cost proportional to the batch size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import struct_of
from civitally.operators.dedup import keep_first
from civitally.operators.incremental import get_high_water_marks
from civitally.operators.joins import prefilter_by_parent_keys
from civitally.operators.merge import null_safe_join, null_safe_anti_join
from civitally.sources.destination import Destination


class Batch:
    """A micro-batch with its row count (``size``) and the bounds (``span``) of its numeric ``key``."""

    def __init__(self, rows: DataFrame, key: str):
        self.rows, self.key = rows, key
        self.span = get_high_water_marks(rows, key)
        self.size = self.span.row_count

    def related(self, table: DataFrame | Destination) -> DataFrame:
        """Prune ``table`` to the rows that can match the batch, so other files aren't read or other rows shuffled."""
        if isinstance(table, Destination):
            pruned_df = table.near(self.rows, self.key, self.span)
        else:
            pruned_df = table.filter(
                F.col(self.key).between(self.span.min_id, self.span.max_id)
            )
        return prefilter_by_parent_keys(pruned_df, self.rows, self.key, self.size)

    def unseen_in(self, table: DataFrame | Destination, *extra_keys: str) -> DataFrame:
        """Deduplicate the batch on its key plus ``extra_keys``, and return the rows not already in ``table``."""
        keys = [self.key, *extra_keys]
        return null_safe_anti_join(
            keep_first(self.rows, keys, keys), self.related(table), keys
        )

    def merge_latest(
        self,
        table: Destination,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> None:
        """Upsert the ``rows`` that are new, or newer by ``order_by``. They must derive from this batch, one per key."""
        existing_df = self.related(table).select(
            *keys, struct_of(order_by).alias("_stored")
        )
        is_newer = F.isnull("_stored") | (struct_of(order_by) > F.col("_stored"))
        table.expect_ids(self.key, self.span)
        table.upsert(
            null_safe_join(rows, existing_df, keys, "left")
            .filter(is_newer)
            .drop("_stored"),
            keys,
        )
