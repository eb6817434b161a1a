"""Test the sharded suffix tree model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from civitally.llm.suffix_tree_model import fit_and_score, fit_suffix_tree
from civitally.llm.token_blocks import split_blocks, unpack_tokens
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

END = b""


class ReferenceSuffixTree:
    def __init__(self, texts, max_length, min_count, min_divergence):
        self.max_length = max_length
        self.counts = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(len(history) + 1):
                self.counts[history[start:]][token] += 1
        self.totals = {
            context: token_counts.total()
            for context, token_counts in self.counts.items()
        }
        frequent = [c for c, total in self.totals.items() if total >= min_count]
        divergent = [
            context
            for context in frequent
            if self.divergence(context) >= min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in divergent
                for start in range(len(context))
            ),
        }

    def events(self, text):
        tokens = [END, *(text or "").encode().lower().split(), END]
        return [
            (tuple(tokens[max(0, i - self.max_length) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token, held_out=0):
        count = self.counts[context][token]
        total = self.totals[context]
        num_distinct = len(self.counts[context])
        if not context:
            return (count - held_out + 1) / (total - held_out + num_distinct + 1)
        backoff_prob = self.probability(context[1:], token, held_out)
        return (count - held_out + num_distinct * backoff_prob) / (
            total - held_out + num_distinct
        )

    def divergence(self, context):
        gains = (
            count
            * math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token, count in self.counts[context].items()
        )
        return sum(gains) / self.totals[context]

    def state(self, history):
        return history if history in self.retained else self.state(history[1:])

    def score(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.counts[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(
                math.log10(self.probability(self.state(history), token))
                for history, token in events
            ),
        )


def phrases(seed):
    """Generate synthetic text in which the word after "of" depends on the word before it."""
    rng = random.Random(seed)
    choices = ["Cup of tea", "piece of cake", "out of the blue"]
    return " ".join(
        rng.choice([*choices, generate_text(rng.randrange(10**6), 2)])
        for _ in range(20)
    )


def sort_and_flatten(rows):
    return [
        value
        for row in sorted(rows, key=lambda row: (str(row[0]), round(row[3], 3)))
        for value in row[1:]
    ]


@pytest.mark.parametrize("block_bytes", [4000, 1 << 20])
def test_scores_match_reference(spark, block_bytes):
    train_rows = [*make_edge_case_rows(3000), *((n, phrases(n)) for n in range(80))]
    eval_rows = [
        *train_rows,
        *((n, phrases(n)) for n in range(100, 110)),
        (111, "never SEEN before"),
    ]
    params = {"max_length": 3, "min_count": 5, "min_divergence": 0.05}
    reference = ReferenceSuffixTree([text for _, text in train_rows], **params)

    docs = with_conflicting_columns(documents(spark, train_rows))
    model = fit_suffix_tree(docs, **params, min_share=0.002, block_bytes=block_bytes)
    actual = model.score(
        with_conflicting_columns(documents(spark, eval_rows))
    ).collect()

    assert model.train_tokens == reference.totals[()]
    assert dict(enumerate(model.contexts_by_length)) == Counter(
        map(len, reference.retained)
    )
    assert (b"cup", b"of") in reference.retained and (
        b"tea",
        b"cup",
        b"of",
    ) not in reference.retained
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(
            (doc_id, *reference.score(text)) for doc_id, text in eval_rows
        ),
        rel=1e-6,
    )
    assert all(
        row.score > 0.7 * row.base_score
        for row in actual
        if row.doc_id in range(100, 110)
    )


def test_small_model_scores_larger_corpus(spark):
    train_rows = [(n, phrases(n)) for n in range(40)]
    eval_rows = [*make_edge_case_rows(300), *((n, phrases(n)) for n in range(200))]
    params = {"max_length": 3, "min_count": 5, "min_divergence": 0.05}
    reference = ReferenceSuffixTree([text for _, text in train_rows], **params)
    model = fit_suffix_tree(
        documents(spark, train_rows), **params, min_share=0.002, block_bytes=4000
    )
    actual = model.score(documents(spark, eval_rows)).collect()
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(
            (doc_id, *reference.score(text)) for doc_id, text in eval_rows
        ),
        rel=1e-6,
    )


@pytest.mark.parametrize("hot", [{}, {"min_share": 0.05}, {"min_share": 1}])
def test_rare_contexts_are_retained_regardless_of_min_share(spark, hot):
    # Each rare phrase occurs only six times in a synthetic corpus of over 100,000 tokens.
    rare_phrases = ["bolt of lightning", "amber zebra runs", "violet zebra sleeps"] * 6
    train_rows = list(enumerate([*rare_phrases, *map(phrases, range(2200))]))
    eval_rows = [
        *train_rows[:40],
        (-1, "violet zebra runs"),
        (-2, "never SEEN bolt of tea"),
        (-3, None),
    ]
    reference = ReferenceSuffixTree(
        [text for _, text in train_rows], max_length=4, min_count=5, min_divergence=0.05
    )
    assert {
        (b"bolt", b"of"),
        (b"amber", b"zebra"),
    } <= reference.retained and 6 / reference.totals[()] < 0.5e-4

    model = fit_suffix_tree(documents(spark, train_rows), **hot)
    actual = model.score(documents(spark, eval_rows)).collect()

    assert dict(enumerate(model.contexts_by_length)) == Counter(
        map(len, reference.retained)
    )
    assert sort_and_flatten(actual) == pytest.approx(
        sort_and_flatten(
            (doc_id, *reference.score(text)) for doc_id, text in eval_rows
        ),
        rel=1e-6,
    )


def test_batched_scoring_preserves_rows_and_session_config(spark):
    rows = [*make_edge_case_rows(300), *((n % 50, phrases(n % 70)) for n in range(120))]
    rows += [(7, "only in held-out texts " * 300)] * 3
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 7]
    reference = ReferenceSuffixTree(
        train_texts, max_length=4, min_count=5, min_divergence=0.05
    )
    original_conf = spark.conf.getAll
    _, scores_df = fit_and_score(
        documents(spark, rows),
        F.expr("doc_id % 7 != 0"),
        min_share=0.02,
        block_bytes=1000,
    )
    expected = sort_and_flatten(
        (doc_id, *reference.score(text)) for doc_id, text in rows
    )
    assert sort_and_flatten(scores_df.collect()) == pytest.approx(expected, rel=1e-6)
    assert len({path.rpartition("/")[0] for path in scores_df.inputFiles()}) == 3
    assert (
        "true" not in dict(spark.conf.getAll.items() - original_conf.items()).values()
    )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_suffix_tree(documents(spark, []))
    assert model.train_tokens == 0 and model.score(documents(spark, [])).collect() == []
    assert list(
        map(tuple, model.score(documents(spark, [(1, "two words")])).collect())
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_frequent_phrase_does_not_skew_shards(spark):
    rows = [(n, f"{generate_text(n, 20)} {'over and over ' * 5}") for n in range(600)]
    model = fit_suffix_tree(documents(spark, rows), min_share=1, block_bytes=4000)
    stems = model.sizes.stems
    blocks = model.vocabulary.number(split_blocks(documents(spark, rows, 1), 1 << 20))
    tokens = unpack_tokens(blocks.stored.frame.toArrow(), stems.width)
    _, shards = stems.histories(tokens, stems.longest(tokens))
    assert (
        stems.shards >= 25
        and max(Counter(shards).values()) < 3 * len(tokens) / stems.shards
    )
