"""Bloom filter semi-joins for key sets that are too large to broadcast.

This is a split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame: each key sets one bit in
each of the eight words of one row. Building it is an aggregation and probing it is a broadcast join, so both run in
generated code. It uses two bytes per key, regardless of key type, and has a false positive rate of about 0.1%.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import quoted

MAX_FILTER_BYTES_KEY = "spark.civitally.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 128 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_KEYS_PER_BLOCK = 32
# At this many keys per block, the false positive rate reaches 50%.
_MAX_KEYS_PER_BLOCK = 160


def get_max_filter_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast Bloom filter, in bytes."""
    return int(spark.conf.get(MAX_FILTER_BYTES_KEY, str(DEFAULT_MAX_FILTER_BYTES)))


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over the single column of ``keys``, which has at most ``rows`` rows. Null keys are ignored."""

    keys: DataFrame
    rows: int

    def candidates(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows with a matching key, plus a few false positives, without shuffling ``df``.

        A filter capped by ``get_max_filter_bytes`` has more false positives. If most rows would pass, no filter is
        built and ``df`` is returned unchanged.
        """
        if (probe := self._lookup(df, key)) is None:
            return df
        filter_df, join_condition, all_bits_set = probe
        return df.join(filter_df, join_condition & all_bits_set, "left_semi")

    def flagged(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true for the rows ``candidates`` would return."""
        if (probe := self._lookup(df, key)) is None:
            return df.withColumn(flag_col, F.lit(True))
        filter_df, join_condition, all_bits_set = probe
        flagged_df = df.join(filter_df, join_condition, "left").withColumn(
            flag_col, F.coalesce(all_bits_set, F.lit(False))
        )
        return flagged_df.drop(*filter_df.columns)

    def matches(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows with a matching key, with no false positives. Only candidate rows are shuffled."""
        return self.candidates(df, key).join(
            self.keys.toDF("_wanted"), F.expr(f"{quoted(key)} = _wanted"), "left_semi"
        )

    def _lookup(
        self, df: DataFrame, key: str
    ) -> tuple[DataFrame, Column, Column] | None:
        """Return the filter DataFrame, the block join condition and the bit test, or None if it would be saturated."""
        num_blocks = min(
            math.ceil((self.rows + 1) / _KEYS_PER_BLOCK),
            get_max_filter_bytes(df.sparkSession) // _BLOCK_BYTES,
        )
        if self.rows >= num_blocks * _MAX_KEYS_PER_BLOCK:
            return None
        # Cast both sides to a common type, because equal values of different types hash differently.
        key_type = self.keys.union(df.select(quoted(key))).dtypes[0][1]

        block_sql, bit_masks = _bit_positions_sql(
            f"CAST(_key AS {key_type})", num_blocks
        )
        word_aggs = (
            F.expr(f"bit_or({mask}) AS _word_{i}") for i, mask in enumerate(bit_masks)
        )
        filter_df = (
            self.keys.toDF("_key")
            .dropna()
            .groupBy(F.expr(f"{block_sql} AS _block"))
            .agg(*word_aggs)
        )

        block_sql, bit_masks = _bit_positions_sql(
            f"CAST({quoted(key)} AS {key_type})", num_blocks
        )
        bit_tests = (f"({mask} & _word_{i}) != 0" for i, mask in enumerate(bit_masks))
        return (
            F.broadcast(filter_df),
            F.expr(f"{block_sql} = _block"),
            F.expr(" AND ".join(bit_tests)),
        )


def _bit_positions_sql(value_sql: str, num_blocks: int) -> tuple[str, list[str]]:
    """Return SQL expressions for a value's block index and for its bit mask in each word of that block."""
    hash_sql = f"xxhash64({value_sql})"
    bit_masks = [
        f"shiftleft(1L, int(shiftright(xxhash64({hash_sql}), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
    return f"pmod({hash_sql}, {num_blocks}L)", bit_masks
