"""Test the pointer sort against ``sorted`` and the source audit against a pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civitally.llm.source_divergence import audit_sources, count_terms, term_shares
from civitally.llm.word_sort import WordPointers
from tests.frames import assert_rows, frame
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
FRAGMENTS = [b"a", b"\xff", b" ", b"abcdefg", b"abcdefgh"]


def extract_terms(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_audit(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))
    for lang, by_source in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        baseline = reference_shares(sum(by_source.values(), Counter()), vocab)
        shares = {
            source: reference_shares(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        for source, p in shares.items():
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in shares.items()
                if q is not p
            }
            terms = {
                t: (p[t] - baseline[t]) ** 2 // baseline[t]
                for t in vocab
                if by_source[source][t] and p[t] > baseline[t]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                )


def reference_shares(counts, vocab):
    denominator = sum(counts[term] for term in vocab) + len(vocab)
    return {term: 1 + 10**9 * (counts[term] + 1) // denominator for term in vocab}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 40)) for n in range(60)),
        *((n, "abcdefgh" * 90 + "X@[`{z") for n in range(9)),
    ]
    labelled = [
        (*row, rng.choice(["en", "en", None, ""]), rng.choice([*"aaaabé😀", None, ""]))
        for row in texts
    ]
    return [
        *labelled,
        (1, "12 34", "en", "digits"),
        (2, "once", "xx", "a"),
        (3, None, "xx", "b"),
        (4, "a", "yy", "a"),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map(b"".join), min_size=2))
def test_words_are_stably_sorted_within_each_slice(texts):
    fold_table = bytes(0 if byte == 32 else byte for byte in range(256))
    pointers = WordPointers.over(
        pa.array([b"skipped", *texts], pa.large_binary())[1:], fold_table
    )
    sorted_indices, is_run_start = pointers.sort(pointers.offsets[[0, 1, -1]])
    words = [
        (index > 0, word) for index, text in enumerate(texts) for word in text.split()
    ]
    assert sorted_indices.tolist() == sorted(range(len(words)), key=words.__getitem__)
    assert pointers.spelled(sorted_indices[is_run_start]).to_pylist() == [
        word for _, word in sorted(set(words))
    ]


def test_term_shares_avoid_int64_overflow():
    counts = [0, 10**10, 7 * 10**14 - 1]
    total = 7 * 10**14
    assert term_shares(np.array(counts), np.int64(total)).tolist() == [
        1 + 10**9 * (n + 1) // total for n in counts
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2000, "block_cells": 300}])
def test_audit_matches_reference(either_spark, rows, sizes):
    docs = with_conflicting_columns(
        frame(either_spark, DOCUMENT_SCHEMA, *rows)
    ).withColumns({"term": F.lit(1), "count": F.lit(2)})
    assert_rows(
        audit_sources(docs.repartition(3), top_terms=7, **sizes),
        reference_audit(rows, 3, 7),
    )


def test_terms_count_once_per_document_and_respect_document_boundaries(spark):
    rows = [
        (1, "Tea tea, TEA", "en", "a"),
        (1, "tea", "en", "b"),
        (2, "pot", "en", "b"),
        (3, "tea pot", "fr", "a"),
    ]
    counts_df = count_terms(
        frame(spark, DOCUMENT_SCHEMA, *rows).coalesce(1), min_documents=2
    )
    exploded_df = counts_df.selectExpr("lang", "term", "documents", "inline(counts)")
    assert_rows(exploded_df, [("en", "tea", 2, "a", 3), ("en", "tea", 2, "b", 1)])


def test_empty_input_produces_empty_audit(spark):
    assert audit_sources(frame(spark, DOCUMENT_SCHEMA)).collect() == []
