"""Test source mixing against a reference budget allocation and a full sort by random draw."""

import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from civitally.llm import queries
from civitally.llm.source_mixing import cyclic_weights, plan_mix
from civitally.sources.catalog import read_table
from tests.frames import assert_rows, frame, get_query_plan, rows_of
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {
    "web": 1,
    "books": 3,
    "wiki": 8,
    "code": 2,
    None: 2,
    "mute": 5,
    "banned": 0,
    "absent": 9,
}
BUDGETS = (0, 0.2, 0.21, 1.5, 9)


def count_tokens(text):
    return len((text or "").encode().split())


def reference_allocation(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    targets, remaining = dict.fromkeys(sizes, 0), Fraction(budget) * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        scale = remaining / sum(weights[source] for source in uncapped)
        targets |= {
            source: min(scale * weights[source], max_epochs * sizes[source])
            for source in uncapped
        }
        if not (
            capped := {
                source
                for source in uncapped
                if targets[source] < scale * weights[source]
            }
        ):
            break
        uncapped, remaining = uncapped - capped, remaining - sum(
            targets[source] for source in capped
        )
    return {source: float(target) for source, target in targets.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    sources = (
        ["web"] * 8
        + ["books"] * 4
        + ["code"] * 3
        + [None, None, "wiki", "banned", "unweighted"]
    )
    regular_rows = [
        (doc_id, generate_text(doc_id, rng.randrange(60)), rng.choice(sources))
        for doc_id in range(500)
    ]
    return [
        *regular_rows,
        *((doc_id, text, "web") for doc_id, text in make_edge_case_rows()),
        (-1, None, "mute"),
        (-2, " ", "mute"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return with_conflicting_columns(frame(spark, DOCUMENT_SCHEMA, *rows)).withColumns(
        {"size": F.lit(1), "draw": F.lit(None)}
    )


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, BUDGETS, bucket_bits=4)


def test_targets_are_capped_and_excess_is_redistributed(rows, mix):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    quotas = mix.sources().collect()
    for budget in BUDGETS:
        targets = {row.source: row.target for row in quotas if row.budget == budget}
        assert targets == pytest.approx(reference_allocation(sizes, WEIGHTS, budget, 2))
    assert {(row.source, row.source_size) for row in quotas} == sizes.items()


def test_histogram_cutoff_matches_full_sort(mix):
    by_draw = (
        mix.sized.groupBy("key.source", "draw")
        .agg(F.sum("size").alias("size"))
        .orderBy("draw")
        .collect()
    )
    for quota in mix.sources().collect():
        sizes = [row.size for row in by_draw if row.source == quota.source]
        min_error = min(
            abs(total - quota.target) for total in accumulate(2 * sizes, initial=0)
        )
        assert abs(quota.taken - quota.target) == pytest.approx(min_error)


def test_mixes_are_nested_and_match_plan(docs, mix):
    mixes = [rows_of(mix.documents(docs, budget)) for budget in BUDGETS]
    assert not mixes[0] and all(
        smaller <= larger for smaller, larger in pairwise(mixes)
    )
    assert mixes[-1] == {
        row: 2 * n
        for row, n in rows_of(docs).items()
        if WEIGHTS.get(row[2]) and row[2] != "mute"
    }

    by_source, by_id = Counter(), Counter()
    for (doc_id, text, source, *_), copies in mixes[-2].items():
        by_source[source] += copies * count_tokens(text)
        by_id[doc_id] += copies * count_tokens(text)
    assert by_source == Counter(
        dict(mix.sources().filter("budget = 1.5").select("source", "taken").collect())
    )
    assert by_id == Counter(
        dict(mix.takings(1.5).groupBy("doc_id").sum("taken").collect())
    )
    assert mix.documents(
        docs
    ).columns == docs.columns and ") Exchange" not in get_query_plan(
        mix.documents(docs)
    )
    with pytest.raises(ValueError, match="planned for"):
        mix.takings(0.5)


def test_plan_depends_on_seed_but_not_physical_layout(spark, spark_at_scale, rows, mix):
    expected = rows_of(mix.takings(1.5))
    repartitioned_df = frame(
        spark_at_scale, DOCUMENT_SCHEMA, *reversed(rows)
    ).repartition(5)
    assert (
        rows_of(plan_mix(repartitioned_df, WEIGHTS, [1.5], bucket_bits=7).takings())
        == expected
    )
    assert (
        rows_of(
            plan_mix(
                frame(spark, DOCUMENT_SCHEMA, *rows), WEIGHTS, [1.5], seed=1
            ).takings()
        )
        != expected
    )


def test_weights_repeat_in_code_point_order_with_null_last(spark):
    docs = frame(
        spark,
        DOCUMENT_SCHEMA,
        *((1, "", source) for source in ("a", None, "😀", "B", "￿", "", "a")),
    )
    assert_rows(
        cyclic_weights(docs, [3, 1, 2]),
        [("", 3), ("B", 1), ("a", 2), ("￿", 3), ("😀", 1), (None, 2)],
    )


def test_empty_input_produces_empty_mix(spark):
    docs = frame(spark, DOCUMENT_SCHEMA)
    mix = plan_mix(docs, cyclic_weights(docs, [1]))
    assert (
        mix.takings().collect()
        == mix.documents(docs).collect()
        == mix.sources().collect()
        == []
    )


def test_source_mix_query_is_within_half_a_document_of_each_target(spark, small_dir):
    mix_df = queries.source_mix(spark, small_dir).join(
        read_table(spark, small_dir, "documents"), "doc_id"
    )
    agg_exprs = (
        "sum(taken) AS taken",
        "max(target) AS target",
        "max(size) AS largest",
        "sum(size) AS size",
    )
    sources = (
        mix_df.groupBy("source")
        .agg(*map(F.expr, agg_exprs), F.expr("max(taken - 2 * size) AS excess"))
        .collect()
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2 and row.excess <= 0
        for row in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        1.5 * sum(row.size for row in sources)
    )
