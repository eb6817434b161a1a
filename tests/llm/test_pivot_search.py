"""Test top-k search with the pivot index against brute-force scoring of all pairs."""

import numpy as np
import pyarrow as pa
import pytest

from civitally.llm.pivot_search import (
    _NO_SCORE,
    _TopKSearch,
    build_pivot_index,
    quantize,
)
from tests.frames import assert_rows, frame
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force(rows, queries, k):
    for query_id, query in queries:
        scores = (
            (sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in rows
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(10, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(10, size=count)] + rng.normal(0, 30, (count, 8))
    return list(enumerate(vectors.astype(int).tolist()))


def test_top_k_with_clusters_duplicates_and_ties(spark):
    rng = np.random.default_rng(1)
    rows = [
        *generate_clustered_vectors(600),
        *((1000 + n, [300, -200, 0, 0, 0, 0, 0, 900]) for n in range(300)),
        *(
            (-1 - n, vector)
            for n, vector in enumerate(rng.integers(-1, 2, (100, 8)).tolist())
        ),
        (2002, [0] * 8),
        (2009, [-5000] * 8),
    ]
    vectors_df = with_conflicting_columns(frame(spark, VECTOR_SCHEMA, *rows))
    result_df = build_pivot_index(vectors_df, sample_rows=200, annulus_rows=16).top_k(
        vectors_df.filter("vec_id % 7 = 0"), 5, 50
    )
    assert_rows(
        result_df, brute_force(rows, [row for row in rows if row[0] % 7 == 0], 5)
    )


def test_edge_case_vectors_and_scores_beyond_double_precision(spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**31, 2]),
        (3, [2**31, 3]),
        (4, []),
        (5, [7]),
        (5, [7]),
        (6, [-1, -1, -1]),
    ]
    vectors_df = frame(
        spark, VECTOR_SCHEMA, *valid_rows, (None, [1, 1]), (7, None), (8, [1, None])
    )
    assert_rows(
        build_pivot_index(vectors_df).top_k(vectors_df, 10),
        brute_force(valid_rows, dict(valid_rows).items(), 10),
    )
    with pytest.raises(OverflowError):
        build_pivot_index(frame(spark, VECTOR_SCHEMA, (1, [2**32])))


def test_bounds_prune_most_annuli(spark, monkeypatch):
    rows = generate_clustered_vectors(2000)
    index = build_pivot_index(frame(spark, VECTOR_SCHEMA, *rows), annulus_rows=20)
    open_counts = []
    annuli = index.annuli.toArrow().combine_chunks().to_batches()[0]
    original_open = _TopKSearch._open
    monkeypatch.setattr(
        _TopKSearch,
        "_open",
        lambda *args: open_counts.append(len(args[-1])) or original_open(*args),
    )
    queries = pa.Table.from_pylist(
        [
            {"query_id": n, "vector": vector, "floor": _NO_SCORE}
            for n, vector in rows[:50]
        ]
    )
    search = _TopKSearch(index.space, queries, 5)
    for at_own_pivot in (True, False):
        search.through(annuli, at_own_pivot)
    assert search.ids.ravel().tolist() == [
        vec_id for _, _, vec_id, _ in brute_force(rows, rows[:50], 5)
    ]
    assert sum(open_counts) < 0.3 * len(queries) * len(annuli)


def test_quantize_floors_values_and_drops_null_or_non_finite_vectors(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
        (5, [1.0, float("-inf")]),
        (6, []),
    ]
    quantized_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert dict(quantized_df.collect()) == {1: [128, -1], 6: []}


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = frame(spark, VECTOR_SCHEMA)
    single_row_df = frame(spark, VECTOR_SCHEMA, (1, [1]))
    assert build_pivot_index(empty_df).top_k(single_row_df, 5).collect() == []
    index = build_pivot_index(single_row_df)
    assert (
        index.top_k(empty_df, 5).collect()
        == index.top_k(single_row_df, 5).collect()
        == []
    )
