"""Filter a table by membership in a key set without shuffling its rows. Null keys are treated as equal.

A join with too many keys to broadcast would shuffle and sort full rows, sending all rows of a key to one task. Instead,
the keys are loaded into a Bloom filter, which is first tested against the table's distinct keys. The few keys it
misclassifies are broadcast alongside it as corrections, which makes the result exact for that table.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import quoted
from civitally.operators.bloom import BloomFilter
from civitally.operators.joins import fits_broadcast
from civitally.operators.merge import (
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from civitally.workspace import materialize


@dataclass(frozen=True)
class KeySet:
    """A set of at most ``rows`` keys, tested for membership with a join. The keys are broadcast if they fit."""

    keys: DataFrame
    rows: int

    def inside(self, df: DataFrame) -> DataFrame:
        return null_safe_semi_join(df, self._probe(), self.keys.columns)

    def outside(self, df: DataFrame) -> DataFrame:
        return null_safe_anti_join(df, self._probe(), self.keys.columns)

    def _probe(self) -> DataFrame:
        return (
            F.broadcast(self.keys)
            if fits_broadcast(self.keys, self.rows)
            else self.keys
        )


@dataclass(frozen=True)
class _BloomFilteredKeySet(KeySet):
    misjudged: DataFrame

    def inside(self, df: DataFrame) -> DataFrame:
        return self._where(df, "_passes = (_misjudged IS NULL)")

    def outside(self, df: DataFrame) -> DataFrame:
        return self._where(df, "_passes != (_misjudged IS NULL)")

    def _where(self, df: DataFrame, condition: str) -> DataFrame:
        (key,) = self.keys.columns
        flagged_df = BloomFilter(self.keys, self.rows).flagged(df, key, "_passes")
        corrections_df = F.broadcast(
            self.misjudged.withColumn("_misjudged", F.lit(True))
        )
        return (
            null_safe_join(flagged_df, corrections_df, [key], "left")
            .filter(condition)
            .drop("_passes", "_misjudged")
        )


@contextmanager
def key_set_for(table: DataFrame, keys: DataFrame, rows: int) -> Iterator[KeySet]:
    """Yield a ``KeySet`` that is valid only for rows of ``table``. ``rows`` is an upper bound on the number of keys.

    Falls back to a regular join for composite keys, or when even the misclassified keys are too many to broadcast.
    """
    if len(keys.columns) > 1 or fits_broadcast(keys, rows):
        yield KeySet(keys, rows)
        return
    (key,) = keys.columns
    flagged_df = BloomFilter(keys, rows).flagged(
        table.select(quoted(key)).distinct(), key, "_passes"
    )
    membership_df = null_safe_join(
        flagged_df, keys.withColumn("_listed", F.lit(True)), [key], "left"
    )
    with materialize(
        membership_df.filter("_passes = (_listed IS NULL)")
        .select(quoted(key))
        .distinct()
    ) as misclassified:
        can_broadcast = fits_broadcast(misclassified.frame, misclassified.rows)
        yield (
            _BloomFilteredKeySet(keys, rows, misclassified.frame)
            if can_broadcast
            else KeySet(keys, rows)
        )
