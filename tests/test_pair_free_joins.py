"""Test joins that avoid all-pairs comparison against brute-force results. All names and IDs are synthetic."""

import random
from datetime import date

from pyspark.sql import functions as F

from civitally.operators.inversions import count_inversions
from civitally.operators.substring_join import find_ngram_candidates, join_on_substring
from civitally.plans.citizens import slips
from civitally.plans.citizens.watchlist import search_names
from tests.frames import assert_rows, frame, rows_of
from tests.sample_sources import sources

SYLLABLES = "ka lo mi ne su tra ban dil gul zar ah med vé 語 😀".split()
EDGE_CASE_TEXTS = [
    "",
    " ",
    "%",
    "_",
    ".*",
    "\\",
    "a\nb",
    "\r",
    "😀",
    "?",
    "é",
    "é",
    "x" * 5000,
    "(?",
    None,
]


def test_join_on_substring_matches_brute_force_with_few_candidates(either_spark):
    rng = random.Random(0)
    names = [
        " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(3))
        for _ in range(1500)
    ]
    starts = ((name, rng.randrange(len(name))) for name in rng.choices(names, k=3000))
    terms = [
        name[start : start + rng.randrange(30)] + rng.choice(["", "", "", "a"])
        for name, start in starts
    ]
    names, terms = [*names, *names[:9], *EDGE_CASE_TEXTS, "x" * 30_000], [
        *terms,
        *EDGE_CASE_TEXTS,
    ]
    df = frame(either_spark, "gram int, `the.name` string", *enumerate(names))
    terms_df = frame(either_spark, "text string", *zip(terms))

    non_null_names = [(i, name) for i, name in enumerate(names) if name is not None]
    expected = [
        (term, i)
        for term in set(terms) - {None}
        for i, name in non_null_names
        if term in name
    ]
    assert_rows(
        join_on_substring(df, "the.name", terms_df).select("search_text", "gram"),
        expected,
    )
    assert (
        find_ngram_candidates(df, "the.name", terms_df).count()
        < 1.5 * len(expected)
        < len(set(terms)) * len(names) / 10
    )


def test_search_names_ignores_case_and_includes_unmatched_terms(spark):
    people = [
        {"id": i, "applicant_name": name}
        for i, name in enumerate(["ΟΔΟΣ İz", "Gul", "GUL", None])
    ]
    terms_df = frame(spark, "text string", *zip(["GU", "gu", "οδος", "iz", None]))
    result = search_names(sources(spark, owners=people), terms_df)
    assert_rows(
        result, [("gu", "gul", 2), ("οδος", "ΟΔΟΣ İz".lower(), 1), ("iz", None, 0)]
    )


def test_count_inversions_matches_brute_force(either_spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choice([1, 1, 1, 2, None]), rng.randrange(90), rng.randrange(90))
        for i in range(600)
    ]

    def is_inversion(a, b):
        return a[1] == b[1] and a[2] > b[2] and a[3] < b[3]

    expected = [
        (
            *a,
            sum(is_inversion(a, b) for b in rows),
            sum(is_inversion(b, a) for b in rows),
        )
        for a in rows
    ]
    queue = frame(either_spark, "id int, desk int, came int, went int", *rows)
    assert_rows(count_inversions(queue, ["desk"], ["came"], ["went"], "id"), expected)
    assert count_inversions(
        queue.filter(F.lit(False)), ["desk"], ["came"], ["went"], "id"
    ).isEmpty()


def test_find_candidate_pairs_includes_all_pairs_within_max_typos(spark):
    rng = random.Random(0)

    def make_person(i):
        digits = "".join(
            rng.choices("01", [3, 1], k=rng.choice([8, 9, 11, 12, 13, 13, 13]))
        )
        dob = date(
            rng.choice([1980, 1981, 1990, 2001]),
            rng.choice([1, 1, 11]),
            rng.choice([1, 1, 2, 21]),
        )
        return (
            int(i < 30),
            i,
            rng.choice([digits, digits, None]),
            "a",
            rng.choice([dob, dob, None]),
        )

    people = frame(
        spark,
        "block int, identity int, digits string, name string, dob date",
        *map(make_person, range(300)),
    )
    left, right = (
        people.select("block", F.struct("*").alias(side)) for side in ("a", "b")
    )
    matches = left.join(right, "block").filter(
        slips.count_typos(F.col("a"), F.col("b")) <= slips.MAX_TYPOS
    )
    expected = rows_of(
        matches.filter("a != b").select("block", "a.identity", "b.identity")
    )
    assert len(expected) > 10_000 and expected <= rows_of(
        slips.find_candidate_pairs(people, people)
    )


def test_candidate_pair_count_scales_linearly_with_block_size(spark):
    def count_candidate_pairs(block_size):
        """Count candidate pairs in a block where every second ID differs from the previous one in its last digit."""
        digits_expr = (
            "lpad(pmod(xxhash64(id div 2), 1000000000000), 12, '0') || id % 2 AS digits"
        )
        people = spark.range(block_size).selectExpr(
            "0 AS block", "id AS identity", digits_expr, "date'1990-01-01' AS dob"
        )
        return slips.find_candidate_pairs(people, people).count()

    assert (
        5000 <= count_candidate_pairs(5000) < 5050
        and 10_000 <= count_candidate_pairs(10_000) < 10_100
    )
