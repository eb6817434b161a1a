"""Test SimHash fingerprints and near-duplicate groups against reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from civitally.llm.simhash import (
    _Grids,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.frames import assert_rows, frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows, max_distance):
    groups = []
    for value in {value for _, value in rows}:
        connected = [
            group
            for group in groups
            if any((value ^ other).bit_count() <= max_distance for other in group)
        ]
        groups = [
            *(group for group in groups if group not in connected),
            {value}.union(*connected),
        ]
    for group in groups:
        members = [row for row in rows if row[1] in group]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, to_signed_int64(value), component_id) for doc_id, value in members
        )


def test_near_duplicates_and_edge_cases_match_reference(spark):
    original = generate_text(30, 900)
    rows = [
        *make_edge_case_rows(70_000),
        (1, "One"),
        (2, "one two"),
        (3, "ONE\ttwo "),
        (7, original),
        (6, f"{original} more"),
    ]
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = list(
        reference_groups(
            [(doc_id, reference_fingerprint(text)) for doc_id, text in rows], 3
        )
    )
    assert_rows(groups_df, expected)
    assert {(7, 6), (3, 2), (902, 900)} <= {
        (doc_id, component_id) for doc_id, _, component_id in expected
    }


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "refinement"),
    [(3, 2, None), (4, 8, None), (0, 4, None), (3, 2, 1)],
)
def test_grouping_matches_reference_with_skewed_grid_cells(
    spark_at_scale, max_distance, segment_bits, refinement
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]
    values += [
        flip_random_bits(value, rng.randrange(max_distance + 3)) for value in values
    ]
    values += [
        flip_random_bits(values[5], rng.randrange(max_distance + 3)) for _ in range(150)
    ]
    rows = list(enumerate(rng.sample(values, len(values))))
    fingerprints_df = frame(
        spark_at_scale,
        "doc_id long, fingerprint long",
        *((n, to_signed_int64(value)) for n, value in rows),
    )
    groups_df = group_fingerprints(
        fingerprints_df, max_distance, segment_bits, tile_rows=8, refinement=refinement
    )
    assert_rows(
        groups_df.select("doc_id", "fingerprint", "component_id"),
        reference_groups(rows, max_distance),
    )


@pytest.mark.parametrize("refinement", range(4))
@pytest.mark.parametrize(
    ("max_distance", "segment_bits"), [(1, 2), (2, 4), (3, 2), (3, 8), (4, 2)]
)
def test_some_grid_always_has_at_most_one_differing_bit(
    max_distance, segment_bits, refinement
):
    flip_masks = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], max_distance)), np.uint64
    )
    distances_by_grid = [
        np.bitwise_count(flip_masks & sum(axes))
        for axes in _Grids(max_distance, segment_bits, refinement).axes()
    ]
    assert np.min(distances_by_grid, axis=0).max() <= 1


def test_grids_are_refined_only_when_estimated_cost_drops():
    coarse_grids = _Grids(3, 2)
    large_row_count = 30 * 10**9
    assert coarse_grids.suiting(10**8) == coarse_grids
    assert (
        coarse_grids.suiting(large_row_count).work(large_row_count)
        < coarse_grids.work(large_row_count) / 15
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [*make_edge_case_rows(100), (None, generate_text(3, 40))]
    retained_rows = collect_retained_rows(
        drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    dropped_rows = [
        (901, ""),
        (902, " \t\r\n "),
        (None, None),
        (903, generate_text(2, 40)),
        (2**63 - 1, generate_text(4, 40)),
        rows[-1],
    ]
    assert Counter(retained_rows) == Counter(rows) - Counter(dropped_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
