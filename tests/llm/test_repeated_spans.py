"""Test repeated-span removal against a brute-force index of every sliding window."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from civitally.llm.exchange import unpack_messages
from civitally.llm.repeated_spans import (
    _ExchangeSteps,
    find_repeated_spans,
    remove_repeated_spans,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    with_conflicting_columns,
)


def brute_force(rows, window_size):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - window_size + 1):
            min_doc_id_by_window.setdefault(text[start : start + window_size], doc_id)
    for doc_id, text in rows:
        mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1) if doc_id is not None else []:
            if min_doc_id_by_window[text[start : start + window_size]] < doc_id:
                mask[start : start + window_size] = b"x" * window_size
        retained_bytes = bytes(
            byte
            for byte, is_repeated in zip(text, mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(text), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), retained_bytes


def found(docs_df, *args):
    rows = find_repeated_spans(docs_df, *args).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize("frequent_anchor", [16_384, 3])
def test_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, frequent_anchor
):
    passage = generate_text(10, 60)
    fifty_chars = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    rows = [
        *make_edge_case_rows(),
        *(
            (
                100 + n,
                f"{generate_text(100 + n, 20)} {passage} {generate_text(200 + n, 20)}",
            )
            for n in range(30)
        ),
        *((200 + n, generate_text(11, 80)) for n in range(30)),
        (1, generate_text(5, 30_000)[5000:9000]),
        (2, f"<{fifty_chars}>{fifty_chars}"),
        (3, f"({fifty_chars})"),
        (4, f"[{fifty_chars[:49]}]"),
        (5, fifty_chars[:25]),
        (6, fifty_chars[25:]),
        (7, "a" * 50),
        (8, generate_text(1, 40)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert found(docs_df, 50, 20_000, frequent_anchor) == Counter(brute_force(rows, 50))


@pytest.mark.parametrize("size", [1, 9, 17])
def test_dense_overlaps_with_small_alphabet(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.randrange(40), "".join(rng.choices("a\0", k=rng.randrange(120))))
        for _ in range(60)
    ]
    assert found(documents(spark, rows), size, 1000, 20) == Counter(
        brute_force(rows, size)
    )


def test_passages_shared_across_many_blocks(spark):
    overlapping_rows = [
        (
            n,
            f"{generate_text(100 + n, 20)} {generate_text(n % 7, 60)} {generate_text(n % 3, 40)}",
        )
        for n in range(90)
    ]
    rows = [*make_edge_case_rows(2000), *overlapping_rows]
    assert found(documents(spark, rows), 50, 8000, 20) == Counter(brute_force(rows, 50))


def test_boilerplate_in_varying_contexts_does_not_skew_shards():
    texts = [
        f"{generate_text(n, 12)}[the same thirty-odd bytes, always]{generate_text(-n - 5000, 12)}".encode()
        for n in range(3000)
    ]
    block = pa.table({"doc_id": range(len(texts)), "text": texts})
    steps = _ExchangeSteps(
        window=50, shards=64, frequent_anchor=100, whole_characters=False
    )
    anchors = steps.send_anchors(0, block)
    anchor_replies = [
        steps.count_anchors(shard, anchors.slice(shard, 1))
        for shard in range(len(anchors))
    ]
    pieces = steps.send_pieces(0, block, pa.concat_tables(anchor_replies))
    shard_sizes = [
        len(unpack_messages(pieces.slice(shard, 1), steps.piece_type)[0])
        for shard in range(steps.shards)
    ]
    assert max(shard_sizes) < 2 * np.mean(shard_sizes)


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    passage = "the quick brown fox jumps over the lazy dog, again and again"
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (3, passage),
        (4, None),
        (5, ""),
        (None, passage),
        (1, "own"),
    ]
    retained_rows = collect_retained_rows(
        remove_repeated_spans(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter(retained_rows) == Counter([rows[0], (2, "xy"), *rows[3:]])


def test_texts_are_shuffled_once(spark, small_dir):
    spans_df = find_repeated_spans(spark.read.parquet(f"{small_dir}/documents.parquet"))
    spans_df.collect()
    assert (
        spans_df._jdf.queryExecution().executedPlan().toString().count("ReusedExchange")
        == 2
    )


def test_empty_input_returns_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).collect() == []
