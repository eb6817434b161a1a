"""Typo distance between two person profiles, and candidate pair generation for profiles that may be close.

A profile has an ``identity`` and, optionally, the ``digits`` of a national id, a ``name`` and a ``dob``.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.operators.skew import JoinSide, join_parents, join_spread

MAX_TYPOS = 2
# Minimum number of digits for a truncated id to be useful for matching.
MIN_ID_DIGITS = 8

# Up to this many anchors, comparing a member with all of them is cheaper than generating its blocking keys.
_SMALL_BLOCK_MAX_ANCHORS = 64


def count_typos(left: Column, right: Column) -> Column:
    """Count the typos needed to turn one profile into the other. Fields missing on either side count as zero."""

    def edit_distance(a: Column, b: Column) -> Column:
        distance = F.levenshtein(a, b, MAX_TYPOS)
        return F.zeroifnull(F.when(distance < 0, MAX_TYPOS + 1).otherwise(distance))

    is_prefix_match = left["digits"].startswith(right["digits"]) | right[
        "digits"
    ].startswith(left["digits"])
    id_typos = F.when(is_prefix_match, 0).otherwise(
        edit_distance(left["digits"], right["digits"])
    )
    # Clerks enter 1 January when the day is unknown. A year mismatch costs an extra typo, as it may indicate siblings.
    same_year = F.year(left["dob"]) == F.year(right["dob"])
    is_january_first = F.dayofyear(F.least(left["dob"], right["dob"])) == 1
    dob_typos = edit_distance(left["dob"].cast("string"), right["dob"].cast("string"))
    dob_typos = (
        F.when(same_year & is_january_first, 0)
        .when(~same_year, dob_typos + 1)
        .otherwise(dob_typos)
    )
    return id_typos + edit_distance(left["name"], right["name"]) + dob_typos


def find_candidate_pairs(members: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return (``block``, ``member``, ``anchor``) for all pairs of identities in a block possibly within ``MAX_TYPOS``.

    Pairs with two ids are joined on the variants left after deleting up to that many digits, or on the id prefix.
    Other pairs with two birth dates are joined on the year, or on the date with one year digit masked. The cost
    therefore scales with the number of people. In a large block, only pairs that can compare neither field are
    cross joined.
    """
    block_sizes = anchors.groupBy("block").agg(
        (F.count("*") > _SMALL_BLOCK_MAX_ANCHORS).alias("is_crowded")
    )

    def explode_join_keys(profiles: DataFrame, side: str) -> DataFrame:
        with_block_size = join_parents(
            profiles.select("block", "identity", "digits", "dob"),
            block_sizes,
            "block",
            "inner",
        )
        keys = F.when(F.col("is_crowded"), _keys(is_member=side == "member")).otherwise(
            F.array(F.lit(""))
        )
        keyed_df = with_block_size.select(
            "block", F.col("identity").alias(side), F.explode(keys).alias("key")
        )
        return keyed_df.withColumn("key", F.xxhash64("block", "key"))

    pairs = join_spread(
        "key",
        JoinSide(explode_join_keys(members, "member")),
        JoinSide(explode_join_keys(anchors, "anchor").drop("block").hint("merge")),
    )
    return (
        pairs.filter("member != anchor").select("block", "member", "anchor").distinct()
    )


def _keys(is_member: bool) -> Column:
    """Build a profile's blocking keys. Non-id keys encode which fields each side has, so only such pairs match."""
    id_variants = F.array("digits")
    for _ in range(MAX_TYPOS):
        id_variants = F.array_union(
            id_variants, F.flatten(F.transform(id_variants, _single_deletion_variants))
        )
    dob_string = F.col("dob").cast("string")
    dob_keys = F.array(
        F.year("dob").cast("string"),
        *(F.overlay(dob_string, F.lit("?"), pos) for pos in range(1, 5))
    )

    keys = [
        F.when(
            F.isnotnull("digits"),
            F.array_append(id_variants, F.left("digits", F.lit(MIN_ID_DIGITS))),
        )
    ]
    for other_has_id, other_has_dob in product([False, True], repeat=2):
        presence_flags = [
            [F.isnotnull("digits"), F.isnotnull("dob")],
            [F.lit(other_has_id), F.lit(other_has_dob)],
        ]
        key_prefix = F.concat_ws(
            " ", *presence_flags[not is_member], *presence_flags[is_member]
        )
        values = F.when(F.isnotnull("dob") & other_has_dob, dob_keys).otherwise(
            F.array(F.lit(""))
        )
        keys.append(
            F.when(
                ~(F.isnotnull("digits") & other_has_id),
                _prefix_each(key_prefix, values),
            )
        )
    return F.flatten(F.array_compact(F.array(*keys)))


def _single_deletion_variants(text: Column) -> Column:
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda pos: F.overlay(text, F.lit(""), pos, 1),
    )


def _prefix_each(prefix: Column, values: Column) -> Column:
    return F.transform(values, lambda value: F.concat_ws(" ", prefix, value))
