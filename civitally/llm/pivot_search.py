"""Exact top-k maximum inner product search using a pivot-based distance index (iDistance; Jagadish et al., 2005).

Each vector is augmented with one extra coordinate so that all vectors lie on the same sphere, where a larger inner
product with a query means a smaller distance to it. Vectors are sorted by (nearest pivot, distance to that pivot)
and packed into *annuli*, which are buckets of consecutive keys. By the triangle inequality, the inner and outer radii
of an annulus give an upper bound on the score of every vector in it.

A query scans annuli in descending order of upper bound and stops once the bound falls below its current k-th best
score. The first pass searches the annuli of the query's nearest pivot across all tasks, which gives every task a
pruning threshold for the second pass. Queries are sent to the index in blocks, so neither side has to fit in memory.
Scores are exact integers; floating-point approximations are only used for bounds, with a safety margin.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.storage import share
from civitally.operators.ordered import top_n_per_group
from civitally.operators.skew import task_count
from civitally.workspace import materialize

_ANNULUS_SCHEMA = "pivot long, inner double, outer double, ids binary, vectors binary"
_SQUARED_NORM_SQL = "aggregate(vector, 0d, (total, x) -> total + double(x) * x)"
_NO_SCORE = -(2**63 - 1)
_MARGIN = 1e-6
_KMEANS_ITERATIONS = 5
_ANNULI_PER_BATCH = 256


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` with ``floor(scale * x)`` and return ``vec_id`` and ``vector``.

    Embeddings with a null or non-finite component are dropped.
    """
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def build_pivot_index(
    vectors: DataFrame,
    max_pivots: int = 1024,
    sample_rows: int = 10_000,
    annulus_rows: int = 512,
) -> "PivotIndex":
    """Build an index over ``vec_id`` and integer ``vector``, using k-means centroids of ``sample_rows`` rows as pivots.

    Rows with a null id, vector or component are skipped. Shorter vectors are zero-padded, duplicate rows are kept,
    and other columns are ignored. Raises ``OverflowError`` if a vector's scores could overflow 64 bits.
    """
    materialized = materialize(
        _filter_valid_vectors(vectors),
        width=F.max(F.size("vector")),
        squared_radius=F.max(F.expr(_SQUARED_NORM_SQL)),
    )
    with materialized:
        space = _Space(
            materialized.measures["width"] or 0,
            _validate_squared_norm(materialized.measures["squared_radius"] or 0.0),
        )
        sample = (
            materialized.frame.orderBy(F.xxhash64("vec_id", "vector"))
            .limit(sample_rows)
            .toArrow()["vector"]
        )
        space = space.with_pivots(
            sample, min(max_pivots, math.isqrt(materialized.rows) // 4 + 1)
        )
        keyed_df = materialized.frame.mapInArrow(
            space.keyed, "pivot long, distance double, vec_id long, vector binary"
        )
        # Include the id in the range partition key so that duplicates of one vector don't skew a single task.
        sort_cols = ["pivot", "distance", "vec_id"]
        sorted_df = keyed_df.repartitionByRange(
            task_count(vectors.sparkSession), *sort_cols
        ).sortWithinPartitions(*sort_cols)
        annuli = materialize(
            sorted_df.mapInArrow(
                lambda batches: _pack_annuli(batches, annulus_rows), _ANNULUS_SCHEMA
            )
        )
    return PivotIndex(space, annuli.frame)


@dataclass(frozen=True)
class PivotIndex:
    space: "_Space"
    annuli: DataFrame

    def top_k(self, queries: DataFrame, k: int, block_rows: int = 2048) -> DataFrame:
        """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by the smaller ``vec_id``, and rows with the query's own id are excluded. Queries have the same
        schema as the indexed rows; duplicate query ids are deduplicated by keeping the smallest vector.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy(F.col("vec_id").alias("query_id"))
            .agg(F.min("vector").alias("vector"))
        )
        first_pass = materialize(
            _best(
                self._search(
                    unique_queries.withColumn("floor", F.lit(_NO_SCORE)),
                    k,
                    block_rows,
                    True,
                ),
                k,
            )
        )
        thresholds = first_pass.frame.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("floor")
        )
        bounded_queries = unique_queries.join(
            thresholds, "query_id", "left"
        ).withColumn("floor", F.coalesce("floor", F.lit(_NO_SCORE)))
        return _best(
            self._search(bounded_queries, k, block_rows, False).unionByName(
                first_pass.frame.drop("rank")
            ),
            k,
        )

    def _search(
        self, queries: DataFrame, k: int, block_rows: int, at_nearest_pivot: bool
    ) -> DataFrame:
        space = self.space
        query_blocks = share(queries, block_rows)

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _ANNULI_PER_BATCH):
                    annuli = batch.slice(start, _ANNULI_PER_BATCH)
                    yield from (
                        _TopKSearch(space, block, k).through(annuli, at_nearest_pivot)
                        for block in query_blocks
                    )

        return self.annuli.mapInArrow(
            search_partition, "query_id long, vec_id long, score long"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _validate_squared_norm(squared_norm: float) -> float:
    if squared_norm >= 2.0**63 * (1 - _MARGIN):
        raise OverflowError(
            "a vector is so long that its inner products might not fit in 64 bits"
        )
    return squared_norm


def _best(scored_df: DataFrame, k: int) -> DataFrame:
    ranked_df = top_n_per_group(scored_df, [F.desc("score"), "vec_id"], ["query_id"], k)
    return ranked_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class _Space:
    """The augmented space that maps ``width``-dimensional vectors onto a sphere, together with its pivots."""

    width: int
    squared_radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        vectors = pc.list_slice(vectors, 0, self.width)
        matrix = np.zeros((len(vectors), self.width), np.int64)
        matrix[
            np.arange(self.width) < pc.list_value_length(vectors).to_numpy()[:, None]
        ] = pc.list_flatten(vectors)
        return matrix

    def lifted(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                matrix,
                np.sqrt(np.maximum(self.squared_radius - _squared_norms(matrix), 0)),
            ]
        )

    def distances(self, points: np.ndarray) -> np.ndarray:
        squared_distances = (
            _squared_norms(points)[:, None]
            + _squared_norms(self.pivots)
            - 2 * points @ self.pivots.T
        )
        return np.sqrt(np.maximum(squared_distances, 0))

    def with_pivots(self, sample: pa.ChunkedArray, num_pivots: int) -> "_Space":
        points = self.lifted(self.matrix(sample))
        space = replace(self, pivots=points[:num_pivots])
        for _ in range(_KMEANS_ITERATIONS if len(points) else 0):
            nearest = space.distances(points).argmin(axis=1)
            space = replace(
                self,
                pivots=np.array(
                    [points[nearest == pivot].mean(0) for pivot in np.unique(nearest)]
                ),
            )
        return space

    def keyed(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = self.matrix(batch["vector"])
            distances = self.distances(self.lifted(matrix))
            keys = {
                "pivot": distances.argmin(axis=1),
                "distance": distances.min(axis=1),
                "vec_id": batch["vec_id"],
            }
            yield pa.record_batch(
                keys
                | {
                    "vector": [
                        vector.tobytes() for vector in matrix.astype(self.component)
                    ]
                }
            )

    @property
    def component(self) -> np.dtype:
        """The smallest integer dtype that can hold every vector component."""
        return np.min_scalar_type(-math.isqrt(int(self.squared_radius)) - 2)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=float).sum(axis=1)


def _pack_annuli(
    batches: Iterable[pa.RecordBatch], annulus_rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack sorted rows into annuli of at most ``annulus_rows`` consecutive rows with the same pivot."""
    for batch in filter(len, batches):
        pivots, distances, ids = (
            batch[name].to_numpy() for name in ("pivot", "distance", "vec_id")
        )
        positions_in_pivot = np.arange(len(batch)) - np.searchsorted(pivots, pivots)
        annuli = [
            {
                "pivot": pivots[start],
                "inner": distances[start],
                "outer": distances[stop - 1],
                "ids": ids[start:stop].tobytes(),
                "vectors": b"".join(batch["vector"][start:stop].to_pylist()),
            }
            for start, stop in pairwise(
                [*np.flatnonzero(positions_in_pivot % annulus_rows == 0), len(batch)]
            )
        ]
        yield pa.RecordBatch.from_pylist(annuli)


class _TopKSearch:
    """Searches a batch of annuli for one block of queries, tracking each query's current top ``k``."""

    def __init__(self, space: _Space, queries: pa.Table, k: int):
        self.space = space
        self.k = k
        self.matrix = space.matrix(queries["vector"])
        self.query_ids = queries["query_id"].to_numpy()
        self.floors = queries["floor"].to_numpy().copy()
        self.scores, self.ids = np.full((2, len(queries), k), _NO_SCORE)
        self.squared_norms = _squared_norms(self.matrix)
        # Matrix multiplication is much faster in float64, and is exact as long as no sum can reach 2**53.
        fits_float64 = (
            _validate_squared_norm(self.squared_norms.max()) * space.squared_radius
            < 2.0**104
        )
        self.number = np.float64 if fits_float64 else np.int64

    def through(self, annuli: pa.RecordBatch, at_nearest_pivot: bool) -> pa.RecordBatch:
        """Scan the annuli in descending order of upper bound and return each query's top ``k`` candidates.

        Each round doubles the number of annuli per query and scores each annulus once for all queries that need it.
        """
        upper_bounds = self._bounds(annuli, at_nearest_pivot)
        order = np.argsort(-upper_bounds, axis=1)
        num_scanned = 0
        while True:
            next_annuli = order[:, num_scanned : 2 * num_scanned + 1]
            query_indices, columns = np.nonzero(
                np.take_along_axis(upper_bounds, next_annuli, axis=1)
                >= self.floors[:, None]
            )
            if not len(query_indices):
                break
            annulus_indices = next_annuli[query_indices, columns]
            num_scanned = 2 * num_scanned + 1
            for annulus in np.unique(annulus_indices):
                self._open(
                    annuli["ids"][annulus],
                    annuli["vectors"][annulus],
                    query_indices[annulus_indices == annulus],
                )
        results = {
            "query_id": self.query_ids.repeat(self.k),
            "vec_id": self.ids.ravel(),
            "score": self.scores.ravel(),
        }
        return pa.record_batch(results).filter(results["score"] != _NO_SCORE)

    def _bounds(self, annuli: pa.RecordBatch, at_nearest_pivot: bool) -> np.ndarray:
        """Return an upper bound on the score per query and annulus, or ``-inf`` for annuli left to the other pass."""
        pivots, inner, outer = (
            annuli[name].to_numpy() for name in ("pivot", "inner", "outer")
        )
        pivot_distances = self.space.distances(
            np.column_stack([self.matrix, np.zeros(len(self.matrix))])
        )
        scale = (self.squared_norms + self.space.squared_radius)[:, None]
        min_distances = np.maximum(
            inner - pivot_distances[:, pivots], pivot_distances[:, pivots] - outer
        ) - _MARGIN * np.sqrt(scale)
        upper_bounds = (
            scale * (1 + _MARGIN) - np.square(np.maximum(min_distances, 0))
        ) / 2
        return np.where(
            (pivot_distances.argmin(axis=1)[:, None] == pivots) == at_nearest_pivot,
            upper_bounds,
            -np.inf,
        )

    def _open(
        self,
        packed_ids: pa.BinaryScalar,
        packed_vectors: pa.BinaryScalar,
        query_indices: np.ndarray,
    ) -> None:
        ids = np.frombuffer(packed_ids.as_py(), np.int64)
        vectors = np.frombuffer(packed_vectors.as_py(), self.space.component).reshape(
            len(ids), self.space.width
        )
        scores = (
            self.matrix[query_indices].astype(self.number)
            @ vectors.astype(self.number).T
        ).astype(np.int64)
        scores[self.query_ids[query_indices, None] == ids] = _NO_SCORE
        kth = max(len(ids) - self.k, 0)
        thresholds = np.maximum(
            np.partition(scores, kth, axis=1)[:, kth], self.floors[query_indices]
        )
        rows, columns = np.nonzero(scores >= thresholds[:, None])

        all_scores = np.append(scores[rows, columns], self.scores[query_indices])
        all_ids = np.append(ids[columns], self.ids[query_indices])
        all_query_indices = np.append(query_indices[rows], query_indices.repeat(self.k))
        order = np.lexsort((all_ids, -all_scores, all_query_indices))
        top_indices = order[
            np.searchsorted(all_query_indices[order], query_indices)[:, None]
            + np.arange(self.k)
        ]
        self.scores[query_indices], self.ids[query_indices] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )
        self.floors[query_indices] = np.maximum(
            self.floors[query_indices], self.scores[query_indices, -1]
        )
