"""Fuzzy matching: find all pairs of strings at edit distance 1 without an all-pairs comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_one_edit_pairs(spellings: DataFrame) -> DataFrame:
    """Return candidate pairs (``a`` < ``b``) among distinct rows of (``spelling_id``, ``block``, ``text``).

    Two strings in a block are one edit apart if and only if deleting a code point from one gives the other, or deleting
    the same position from both makes them equal. Each string is therefore keyed by itself and its deletion variants,
    then self-joined on that key. Rows per key are bounded by the alphabet and string length, regardless of block size.

    The join keys are hashed so that a long string isn't shuffled once per code point. No pair is lost, but a hash
    collision can add a false positive, so verify the pairs when joining the strings back.
    """
    text = F.col("text")
    deleted_pos = F.col("deleted")
    variant = F.when(deleted_pos == 0, text).otherwise(
        F.overlay(text, F.lit(""), deleted_pos, 1)
    )
    variants_df = spellings.withColumn(
        "deleted", F.explode(F.sequence(F.lit(0), F.length(text)))
    ).select(F.xxhash64("block", variant).alias("key"), "deleted", "spelling_id")
    left_df = variants_df.toDF("key", "deleted_a", "a")
    right_df = variants_df.toDF("key", "deleted_b", "b")
    is_one_edit = (F.col("deleted_a") == F.col("deleted_b")) | (
        F.least("deleted_a", "deleted_b") == 0
    )
    # Force a sort-merge join: Spark underestimates the size of the exploded variants and might broadcast them.
    joined_df = left_df.join(right_df.hint("merge"), "key")
    return (
        joined_df.filter((F.col("a") < F.col("b")) & is_one_edit)
        .select("a", "b")
        .distinct()
    )
