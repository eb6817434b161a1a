"""Test benchmark matching against a brute-force comparison of every item at every document position."""

import random
import re
from collections import Counter

from civitally.llm import decontamination
from civitally.llm.decontamination import (
    find_contamination,
    find_longest_matches,
    remove_contaminated,
)
from tests.frames import assert_rows, frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
THIRTEEN_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen"
)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def matches(doc, item):
    """Yield (document position, item position, length in words) for every match between the document and the item."""
    for item_pos, word in enumerate(item):
        for doc_pos in (pos for pos, doc_word in enumerate(doc) if doc_word == word):
            pairs = zip(
                doc[doc_pos : doc_pos + len(item)], item[item_pos:], strict=False
            )
            yield doc_pos, item_pos, [*(a == b for a, b in pairs), False].index(False)


def brute_force(text, items, window):
    doc = words(text)
    hit_positions = set()
    matched_ids = set()
    longest = (0, 0)
    for item_id, item in ((item_id, words(text)) for item_id, text in items):
        for doc_pos, _, length in matches(doc, item):
            if length >= min(window, len(item)):
                hit_positions.update(range(doc_pos, doc_pos + length))
                matched_ids.add("" if item_id is None else str(item_id))
                longest = max(longest, (length, -doc_pos))
    mask = "".join("x" if pos in hit_positions else " " for pos in range(len(doc)))
    spans = tuple(match.span() for match in re.finditer("x+", mask))
    longest_start = -longest[1] if hit_positions else None
    return (
        len(doc),
        len(hit_positions),
        spans,
        tuple(sorted(matched_ids)),
        longest[0],
        longest_start,
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc),
    )


def assert_matches_brute_force(spark, rows, items, window):
    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = with_conflicting_columns(frame(spark, ITEM_SCHEMA, *items))
    results = find_contamination(docs_df, benchmark_df, window).collect()
    actual = [
        (*row[:3], tuple(map(tuple, row.hit_spans)), tuple(row.item_ids), *row[5:])
        for row in results
    ]
    assert Counter(actual) == Counter(
        (doc_id, *brute_force(text, items, window)) for doc_id, text in rows
    )


def test_quoted_items_and_edge_cases_match_brute_force(spark):
    question = generate_text(20, 30)
    items = [
        (10, question),
        (9, THIRTEEN_WORDS),
        (9, THIRTEEN_WORDS),
        (3, "Tiny item"),
        (4, None),
        (5, " ?! "),
        (None, "nul"),
    ]
    rows = [
        *make_edge_case_rows(),
        (
            1,
            f"{generate_text(21, 50)} {question} {THIRTEEN_WORDS.upper().replace(' ', ' -- ')}",
        ),
        (2, THIRTEEN_WORDS.rpartition(" ")[0]),
        (3, "thirteen, a tiny_ITEM and a tiny items"),
        (4, THIRTEEN_WORDS + " x" * 247),
        (5, THIRTEEN_WORDS + " x" * 248),
    ]
    assert_matches_brute_force(spark, rows, items, 13)


def test_dense_matches_across_multiple_benchmark_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_ITEMS_PER_BLOCK", 3)
    rng = random.Random(0)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(40)))) for n in range(40)]
    items = [
        (n, " ".join(rng.choices("abc", [5, 5, 1], k=rng.randrange(3, 14))))
        for n in range(14)
    ]
    assert_matches_brute_force(spark, rows, items, 6)

    best = {}
    for item_id, item in items:
        for doc_id, text in rows:
            for doc_pos, item_pos, length in matches(words(text), words(item)):
                best[str(item_id), item_pos] = min(
                    best.get((str(item_id), item_pos), (0,)), (-length, doc_id, doc_pos)
                )
    expected = [
        (*suffix, -neg_length, doc_id, doc_pos)
        for suffix, (neg_length, doc_id, doc_pos) in best.items()
    ]
    assert_rows(
        find_longest_matches(
            documents(spark, rows, 3), frame(spark, ITEM_SCHEMA, *items)
        ),
        expected,
    )


def test_removes_only_contaminated_rows(spark):
    clean_rows = [*make_edge_case_rows(100), (2, THIRTEEN_WORDS + " x" * 300)]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*clean_rows, (1, f"So: {THIRTEEN_WORDS}."), (None, THIRTEEN_WORDS)]
        )
    )
    assert Counter(
        collect_retained_rows(
            remove_contaminated(docs_df, frame(spark, ITEM_SCHEMA, (1, THIRTEEN_WORDS)))
        )
    ) == Counter(clean_rows)


def test_empty_documents_or_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, THIRTEEN_WORDS)], 13)
    assert_matches_brute_force(spark, [(1, THIRTEEN_WORDS)], [], 13)
