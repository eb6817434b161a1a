"""Record linkage: find the records of the four systems and the owner register that describe the same person.

Records with the same valid national id start out as one *identity*; a record without one is its own identity.
A *rule* is a blocking key made of other fields, and proposes links between identities that match on all of them.

There are no labelled links, so rules are evaluated against the national ids: when both sides of a proposed link have
one, the link is correct if typos explain every difference. The share of correct links is the rule's learned precision.
Phone plus address scores low where relatives share both; name plus birth date scores high unless the population is
large enough for collisions. Only high-precision rules may link identities that lack an id.

Mismatches also count. The typos needed to reconcile two identities' ids, names and birth dates are summed, and no
rule links them if the total exceeds ``MAX_TYPOS``. This separates siblings with similar names and adjacent ids.

All members of a block are compared with a single anchor, and those pairs are used to evaluate the rule. Members that
don't match the anchor get a new one, repeating until no pairs remain, so a relative or namesake with more records
can't mask a match. These members are joined only on keys that any compatible pair must share. Some rules also
require a similar id.
"""

import logging
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import (
    ColumnOrName,
    as_column,
    sql_column_list,
    alias_columns,
    row_count,
)
from civitally.functions.dates import parse_strict_date
from civitally.functions.identity import (
    NATIONAL_ID_DIGITS,
    parse_national_id,
    format_national_id,
    parse_phone_number,
)
from civitally.operators.dedup import keep_last
from civitally.operators.graph import resolve_chains
from civitally.operators.skew import JoinSide, join_parents, join_spread
from civitally.plans.citizens.registers import valid_birth_date, union_register_records
from civitally.plans.citizens.slips import (
    MAX_TYPOS,
    MIN_ID_DIGITS,
    find_candidate_pairs,
    count_typos,
)
from civitally.plans.citizens.spelling import (
    learn_transliteration,
    normalize_spelling,
    transliterate,
)
from civitally.sources.catalog import ParquetTables, Tables
from civitally.workspace import Materialized, materialize

log = logging.getLogger(__name__)

FIELDS = ("name", "father", "dob", "phone", "address")
TEXT_FIELDS = ("name", "father", "address")
RULES = [
    *combinations(FIELDS, 2),
    ("name", "father", "dob"),
    *(("like_id", f) for f in ("name", "phone", "address")),
]

# Strings that exports use for missing values.
NULL_PLACEHOLDERS = ("NULL", r"\N")

MIN_PRECISION = 0.8
# Smoothing prior: each rule starts with this many links at MIN_PRECISION, so a small sample can't skew its estimate.
PRIOR_LINKS = 2

_SIGN_BIT = -(2**63)


def link_records(tables: Tables) -> DataFrame:
    """Return one row per ``source_table`` and ``record_id``, with its ``person_id`` and that person's record count.

    A person is identified by their most frequent ``national_id``; a person without one has a negative ``person_id``.
    ``linked_by`` names the rule that linked the record's identity to another, and ``confidence`` is that rule's
    precision; both are null for the records of the person's canonical identity.
    """
    cleaned_records = materialize(person_records(tables))
    transliteration_map = learn_transliteration(
        cleaned_records.frame.filter(_has_id("identity")), "identity", "name"
    )
    records = cleaned_records.frame.withColumns(
        {field: transliterate(field, transliteration_map) for field in TEXT_FIELDS}
    )
    identities = materialize(_summarize_identities(records))
    with (
        materialize(_build_blocks(records, identities.frame)) as blocks,
        materialize(_with_anchors(blocks)) as pairs,
        materialize(_compare_pairs(pairs, identities.frame)) as comparisons,
    ):
        candidate_links = (
            comparisons.frame.drop("block", "rejected").distinct().drop("anchor")
        )
        links = materialize(
            _select_best_links(
                candidate_links, _relink_rejected_members(comparisons.frame)
            )
        ).frame

    # Links always point to a higher-ranked identity, so they form trees rooted at each person's canonical identity.
    roots = resolve_chains(
        links.select("identity", "linked_to", "linked_to").toDF("node", "next", "value")
    )
    persons = materialize(
        identities.frame.join(
            roots.select("node", "value").toDF("identity", "root"), "identity", "left"
        )
        .join(links, "identity", "left")
        .select(
            "identity",
            F.coalesce("root", "identity").alias("person_id"),
            "records",
            "linked_by",
            "confidence",
        )
    )
    record_counts = persons.frame.groupBy("person_id").agg(
        F.sum("records").alias("person_records")
    )
    persons_with_counts = join_parents(
        persons.frame, record_counts, "person_id", "inner", persons.rows
    )
    record_keys = records.select("source_table", "record_id", "identity")
    national_id = _national_id("person_id").alias("national_id")
    return join_parents(
        record_keys, persons_with_counts, "identity", "inner", cleaned_records.rows
    ).select(
        "source_table",
        "record_id",
        "person_id",
        national_id,
        "person_records",
        "linked_by",
        "confidence",
    )


def person_records(tables: Tables) -> DataFrame:
    """Return each record's cleaned identifying fields in a common schema, keeping the ``digits`` of truncated ids too.

    ``identity`` is the national id as a number or, if there is no valid id, a negative hash of the record's key.
    """
    digits = F.regexp_replace("national_id", "[^0-9]+", "")
    surrogate_id = F.xxhash64("source_table", "record_id").bitwiseOR(_SIGN_BIT)
    cleaned_columns = {
        "identity": F.coalesce(parse_national_id("national_id"), surrogate_id),
        "digits": F.when(
            F.length(digits).between(MIN_ID_DIGITS, NATIONAL_ID_DIGITS)
            & digits.rlike("[1-9]"),
            digits,
        ),
        "dob": valid_birth_date(parse_strict_date("dob")),
        "phone": parse_phone_number("phone"),
        **{
            field: normalize_spelling(
                F.when(~F.col(field).isin(*NULL_PLACEHOLDERS), F.col(field))
            )
            for field in TEXT_FIELDS
        },
    }
    return union_register_records(tables, ["national_id", *FIELDS]).select(
        "source_table", "record_id", *alias_columns(cleaned_columns)
    )


def _has_id(identity: ColumnOrName) -> Column:
    return as_column(identity) > 0


def _national_id(identity: ColumnOrName) -> Column:
    return F.when(_has_id(identity), format_national_id(identity))


def _summarize_identities(records: DataFrame) -> DataFrame:
    """Return each identity's digits, most frequent name and birth date, and record count."""
    group_keys = ["identity", "digits"]
    value_counts = records.groupingSets(
        [[*group_keys, "name"], [*group_keys, "dob"]], *group_keys, "name", "dob"
    ).count()
    modes = {
        field: F.max(F.struct(F.isnotnull(field), "count", field))[field]
        for field in ("name", "dob")
    }
    return value_counts.groupBy(*group_keys).agg(
        *alias_columns(modes), F.expr("sum(count) div 2 AS records")
    )


def _similar_id_keys(identities: DataFrame) -> DataFrame:
    """Return the ``like_id`` keys each ``identity`` shares with another: its id prefix or a single-digit deletion."""
    deletion_variants = f"transform(sequence(1, {NATIONAL_ID_DIGITS}), place -> overlay(digits, '', place, 1))"
    variants = f"array_distinct(array_append({deletion_variants}, left(digits, {MIN_ID_DIGITS})))"
    id_keys = identities.filter("digits IS NOT NULL").selectExpr(
        "identity", f"explode({variants}) AS like_id"
    )
    shared_keys = (
        id_keys.groupBy("like_id").count().filter("count > 1").select("like_id")
    )
    return materialize(join_parents(id_keys, shared_keys, "like_id", "inner")).frame


def _build_blocks(records: DataFrame, identities: DataFrame) -> DataFrame:
    """Count each identity's records per ``block``, that is, per rule and combination of field values.

    The block key is a 64-bit hash, so the largest shuffles in this job carry only numeric columns.
    """

    def explode_block_keys(df: DataFrame, use_like_id: bool) -> DataFrame:
        block_keys = []
        for rule_index, fields in enumerate(RULES):
            all_not_null = " AND ".join(f"{field} IS NOT NULL" for field in fields)
            block_key = f"if({all_not_null}, xxhash64({rule_index}, {sql_column_list(fields)}), NULL)"
            block_keys.append(
                F.expr(block_key if ("like_id" in fields) == use_like_id else "NULL")
            )
        return df.select(
            "identity", F.posexplode(F.array(*block_keys)).alias("rule", "block")
        )

    with_like_ids = join_spread(
        "identity", JoinSide(records), JoinSide(_similar_id_keys(identities))
    )
    blocks = explode_block_keys(records, False).unionByName(
        explode_block_keys(with_like_ids, True)
    )
    return (
        blocks.filter(F.isnotnull("block")).groupBy("block", "rule", "identity").count()
    )


def _with_anchors(blocks: Materialized) -> DataFrame:
    """Pair each ``identity`` with the ``anchor`` of its block for each ``rule``, and add its ``rank`` in that block.

    A block's anchor is the identity with a national id that has the most records in it, or any member if none has one.
    """
    tie_breaker = F.xxhash64("identity") / 2.0**65
    rank = F.when(_has_id("identity"), F.col("count")).otherwise(0) + tie_breaker
    anchors = (
        blocks.frame.groupBy("block")
        .agg(F.max_by("identity", rank).alias("anchor"), row_count().alias("members"))
        .filter(F.col("members") > 1)
    )
    return (
        join_parents(blocks.frame, anchors, "block", "inner", blocks.rows)
        .filter(F.col("identity") != F.col("anchor"))
        .select("block", "rule", "identity", "anchor", rank.alias("rank"))
    )


def _compare_pairs(pairs: Materialized, identities: DataFrame) -> DataFrame:
    """Convert each pair to a link, with the member's profile in ``rejected`` if typos can't explain the differences."""
    profile = F.struct(
        _has_id("identity").alias("has_id"),
        "records",
        "identity",
        "digits",
        "name",
        "dob",
    )
    enriched_pairs = pairs.frame
    for side in ("anchor", "identity"):
        profiles = identities.select(
            F.col("identity").alias(side), profile.alias(f"of_{side}")
        )
        enriched_pairs = join_parents(
            enriched_pairs, profiles, side, "inner", pairs.rows
        )

    rejected = F.when(
        ~F.col("is_plausible"), F.struct("rank", F.col("of_identity").alias("of"))
    )
    links = enriched_pairs.select(
        "block", "anchor", "rank", "of_identity", *_link_columns()
    )
    return links.withColumn("rejected", rejected).drop("rank", "of_identity")


def _link_columns() -> list[Column]:
    """Return the columns linking a pair's lower-ranked ``identity`` to the higher-ranked one, with comparison flags."""
    source = F.least("of_anchor", "of_identity")
    target = F.greatest("of_anchor", "of_identity")
    min_id_length = F.least(
        *(F.zeroifnull(F.length(side["digits"])) for side in (source, target))
    )
    return [
        F.col("rule"),
        source["identity"].alias("identity"),
        target["identity"].alias("linked_to"),
        (min_id_length >= NATIONAL_ID_DIGITS - 1).alias("is_judged"),
        (count_typos(F.col("of_anchor"), F.col("of_identity")) <= MAX_TYPOS).alias(
            "is_plausible"
        ),
    ]


def _relink_rejected_members(comparisons: DataFrame) -> DataFrame:
    """Link the members that didn't match their block's first anchor to new anchors chosen among them.

    A member becomes an anchor if it matches no remaining higher-ranked member. All such anchors are resolved in the
    same iteration, so the iteration count grows with the longest chain of typos rather than with the block size.
    """
    remaining_pairs = _find_compatible_pairs(comparisons)
    resolved_batches = []
    while remaining_pairs.rows or not resolved_batches:
        with remaining_pairs:
            pairs = remaining_pairs.frame
            anchor_pairs = pairs.join(
                pairs.selectExpr("block", "member AS anchor"),
                ["block", "anchor"],
                "left_anti",
            )
            assignments = materialize(
                anchor_pairs.groupBy("block", "rule", "member").agg(
                    F.max("anchor").alias("anchor")
                )
            ).frame
            for side in ("member", "anchor"):
                pairs = pairs.join(
                    assignments.select("block", F.col("member").alias(side)),
                    ["block", side],
                    "left_anti",
                )
            remaining_pairs = materialize(pairs)
        resolved_batches.append(
            assignments.selectExpr(
                "rule", "member.of AS of_identity", "anchor.of AS of_anchor"
            )
        )
    return reduce(DataFrame.unionByName, resolved_batches).select(*_link_columns())


def _find_compatible_pairs(comparisons: DataFrame) -> Materialized:
    """Pair each rejected ``member`` with every higher-ranked one in its block that is within ``MAX_TYPOS``.

    The higher-ranked member is a candidate ``anchor``. Among members with the same digits, name and birth date, only
    the highest-ranked can become an anchor.
    """
    members = comparisons.filter("rejected IS NOT NULL").selectExpr(
        "block", "rule", "rejected AS member"
    )
    by_profile = members.groupBy(
        "block", "member.of.digits", "member.of.name", "member.of.dob"
    )
    with materialize(
        by_profile.agg(F.max("member").alias("anchor")).select("block", "anchor")
    ) as anchors:
        sides = {"member": members, "anchor": anchors.frame}
        pairs = materialize(
            find_candidate_pairs(
                *(df.select("block", f"{side}.of.*") for side, df in sides.items())
            )
        )
        enriched_pairs = pairs.frame
        for side, df in sides.items():
            keyed_df = df.withColumn(
                "_key", F.struct("block", f"{side}.of.identity")
            ).drop("block")
            enriched_pairs = enriched_pairs.withColumn(
                "_key", F.struct("block", F.col(side).alias("identity"))
            ).drop(side)
            enriched_pairs = join_parents(
                enriched_pairs, keyed_df, "_key", "inner", pairs.rows
            ).drop("_key")
        with pairs:
            is_compatible = (
                count_typos(F.col("anchor.of"), F.col("member.of")) <= MAX_TYPOS
            )
            return materialize(
                enriched_pairs.filter(
                    (F.col("member") < F.col("anchor")) & is_compatible
                )
            )


def _select_best_links(
    candidate_links: DataFrame, fallback_links: DataFrame
) -> DataFrame:
    """Keep only each identity's highest-confidence link, so that an ambiguous record can't merge two people."""
    correct_count = F.count_if(F.col("is_judged") & F.col("is_plausible"))
    evaluated_count = F.count_if("is_judged")
    precision_rows = (
        candidate_links.groupBy("rule")
        .agg(
            (correct_count + PRIOR_LINKS * MIN_PRECISION)
            / (evaluated_count + PRIOR_LINKS)
        )
        .collect()
    )
    precisions = {
        "+".join(fields): dict(precision_rows).get(rule_index, MIN_PRECISION)
        for rule_index, fields in enumerate(RULES)
    }
    log.info("learned precision of the linking rules: %s", precisions)

    rule = F.col("rule")
    scored_links = candidate_links.unionByName(fallback_links).withColumns(
        {
            "linked_by": F.get(F.lit(list(precisions)), rule),
            "confidence": F.get(F.lit(list(precisions.values())), rule),
        }
    )
    accepted_links = scored_links.filter(
        f"is_plausible AND (is_judged OR confidence >= {MIN_PRECISION})"
    )
    order_by = ["confidence", "linked_by", "linked_to"]
    return keep_last(
        accepted_links.select("identity", *order_by), ["identity"], order_by
    )


def citizen_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every application and owner record to a person."""
    return link_records(ParquetTables(spark, data_dir))
