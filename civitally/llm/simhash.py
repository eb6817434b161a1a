"""SimHash near-duplicate detection, using a grid range join on per-segment bit counts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one bit moves the point
by one, so the Manhattan distance between two points is a lower bound on the Hamming distance of their fingerprints.

The axes are partitioned across ``max_distance // 2 + 1`` unit grids. Two points in range are then at most one step
apart in at least one grid, so they become a candidate pair if every point probes its own cell and the cells one step
below. Candidates are filtered by full Manhattan distance, then verified by exact Hamming distance.

With billions of fingerprints, random cell collisions would produce too many candidates. The grids are then *refined*:
the axes outside a partition are split into groups, with one grid for every way to omit ``max_distance - 1`` groups.
Some grid omits all steps but one, so no match is missed, and a few extra probes avoid most of the comparisons.

Identical fingerprints are deduplicated before the join. Skewed cells are split into tiles, and each task emits only a
spanning forest of its matches, so a large near-duplicate cluster neither overloads a task nor expands into all pairs.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from civitally.llm import arrays
from civitally.llm.texts import (
    map_texts,
    restore_original_rows,
    iter_shingles,
    to_text_rows,
)
from civitally.operators.graph import connected_components
from civitally.operators.skew import join_parents, coalesce_for_row_count
from civitally.workspace import Materialized, materialize

# Matches the seed of Spark's xxhash64, so Python and Spark compute the same digest for a text.
_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1
_PAIRS_PER_BATCH = 1 << 20

# Approximate cost of materializing and shuffling one cell assignment, measured in pair comparisons.
_PAIRS_PER_VISIT = 30


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    hashes = np.fromiter(
        map(xxh64_intdigest, iter_shingles(text, shingle_words), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Rows within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest ``doc_id`` in the
    connected component, or null if all its ids are null. Null and empty texts have fingerprint zero and are matched
    normally. Each row is grouped by its own full text, even if its ``doc_id`` is duplicated or null. Other columns are
    ignored.
    """
    return _fingerprint_and_group(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the row contents.
    """
    candidates = _fingerprint_and_group(docs, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    canonical = candidates.groupBy("group", "doc_id").agg(
        F.min("digest").alias("digest")
    )
    keyed = to_text_rows(docs, carry=True).withColumn(
        "key", F.concat_ws(":", "doc_id", F.xxhash64("text"))
    )
    matched = keyed.join(
        canonical.select(F.concat_ws(":", "doc_id", "digest").alias("key")),
        "key",
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    return restore_original_rows(
        matched.withColumn("copy", row_number).filter("copy = 1"), docs
    )


def group_fingerprints(
    df: DataFrame,
    max_distance: int = 3,
    segment_bits: int = 2,
    tile_rows: int = 512,
    refinement: int | None = None,
) -> DataFrame:
    """Add ``group`` (the component's smallest fingerprint) and ``component_id`` to ``doc_id``, ``fingerprint`` rows.

    A smaller ``segment_bits`` or a larger ``refinement`` gives a finer grid. By default, ``refinement`` is tuned to the
    number of fingerprints. Each tile compares about ``tile_rows`` by ``tile_rows`` points. None of these three
    parameters affects the result.
    """
    grids = _Grids(max_distance, segment_bits, refinement or 0)
    source = materialize(df)
    min_ids = source.frame.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    distinct = materialize(coalesce_for_row_count(min_ids, source.rows))
    with _find_edges(
        distinct,
        grids.suiting(distinct.rows) if refinement is None else grids,
        tile_rows,
    ) as edges:
        roots = connected_components(edges.frame, edges.rows).toDF(
            "fingerprint", "root"
        )
    members = distinct.frame.join(roots, "fingerprint", "left").withColumn(
        "group", F.coalesce("root", "fingerprint")
    )
    groups = members.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = join_parents(members, groups, "group", rows=distinct.rows).select(
        "fingerprint", "group", "component_id"
    )
    return join_parents(source.frame, labels, "fingerprint", rows=source.rows)


def _fingerprint_and_group(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def hash_texts(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        columns = map(fingerprint, texts, repeat(shingle_words)), map(
            xxh64_intdigest, texts, repeat(_SEED)
        )
        return [np.fromiter(column, np.uint64).view(np.int64) for column in columns]

    return group_fingerprints(
        map_texts(to_text_rows(docs), hash_texts, "fingerprint long, digest long"),
        max_distance,
    )


@dataclass(frozen=True)
class _Grids:
    """Grids for the range join. Each uses one partition of the axes plus ``refinement`` groups of the other axes."""

    max_distance: int
    segment_bits: int
    refinement: int = 0

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8)
            or not 0 <= self.max_distance // 2 < 64 // self.segment_bits
        ):
            raise ValueError(
                "segments have 2, 4 or 8 bits, and there must be more than max_distance / 2 of them"
            )

    def axes(self) -> Iterator[list[int]]:
        """Yield the segment bit masks of each grid."""
        masks = [
            (1 << self.segment_bits) - 1 << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        num_partitions = self.max_distance // 2 + 1
        num_groups = max(self.max_distance - 1, 0) + self.refinement
        for base_masks in (masks[i::num_partitions] for i in range(num_partitions)):
            other_masks = [mask for mask in masks if mask not in base_masks]
            for extra_groups in combinations(
                (other_masks[i::num_groups] for i in range(num_groups)), self.refinement
            ):
                yield list(chain(base_masks, *extra_groups))

    def suiting(self, num_hashes: int) -> "_Grids":
        """Refine the grids until the estimated cost for ``num_hashes`` fingerprints stops decreasing."""
        refined = replace(self, refinement=self.refinement + 1)
        return (
            refined.suiting(num_hashes)
            if refined.work(num_hashes) < self.work(num_hashes)
            else self
        )

    def work(self, num_hashes: int) -> float:
        """Estimate the per-fingerprint cost, in pair comparisons, of joining ``num_hashes`` random fingerprints.

        The estimate covers cell assignments and random collisions.
        """
        bits = self.segment_bits
        p_same, p_below = (
            math.comb(2 * bits, bits + step) / 4**bits for step in (0, 1)
        )
        return sum(
            _PAIRS_PER_VISIT * (2 + ndim * (1 - 2**-bits))
            + num_hashes * p_same ** (ndim - 1) * (p_same + ndim * p_below)
            for ndim in map(len, self.axes())
        )

    def points(self, hashes: np.ndarray) -> np.ndarray:
        """Replace each segment with its popcount in unary, so Manhattan distance becomes Hamming distance."""
        points = np.zeros_like(hashes)
        for shift in range(0, 64, self.segment_bits):
            counts = np.bitwise_count(hashes >> shift & (1 << self.segment_bits) - 1)
            points |= (np.uint64(1) << counts) - 1 << shift
        return points

    def visits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to cells in every grid.

        Emits a build row (``resides`` is true) for its own cell, and probe rows for that cell and those one step below.
        """

        def make_batch(
            grid_id: int, cells: np.ndarray, hashes: np.ndarray, is_build: bool
        ) -> pa.RecordBatch:
            keys = (arrays.splitmix64(cells) + grid_id).view(np.int64)
            return pa.record_batch(
                {
                    "cell": keys,
                    "fingerprint": hashes,
                    "resides": np.full(len(keys), is_build),
                }
            )

        for batch in batches:
            hashes = batch["fingerprint"].to_numpy()
            points = self.points(hashes.view(np.uint64))
            for grid_id, axes in enumerate(self.axes()):
                cells = points & sum(axes)
                yield from (
                    make_batch(grid_id, cells, hashes, is_build)
                    for is_build in (True, False)
                )
                for axis in axes if self.max_distance else []:
                    lower_cells = cells ^ (cells & axis) | (cells & axis) >> 1 & axis
                    yield make_batch(grid_id, lower_cells, hashes, False).filter(
                        lower_cells != cells
                    )

    def link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match each tile's probe rows against its build rows and yield edges. Input must be sorted by tile."""
        for batch in _rebatch_by_tile(batches):
            tiles, is_build = batch["tile"].to_numpy(), batch["resides"].to_numpy(
                zero_copy_only=False
            )
            hashes = batch["fingerprint"].to_numpy().view(np.uint64)
            points, build, probe = (
                self.points(hashes),
                np.flatnonzero(is_build),
                np.flatnonzero(~is_build),
            )
            starts, ends = (
                np.searchsorted(tiles[build], tiles[probe], side)
                for side in ("left", "right")
            )
            for chunk in arrays.slices_by_size(
                counts := ends - starts, _PAIRS_PER_BATCH
            ):
                a = np.repeat(probe[chunk], counts[chunk])
                b = build[arrays.expand_ranges(starts[chunk], counts[chunk])]
                in_range = np.bitwise_count(points[a] ^ points[b]) <= self.max_distance
                a, b = hashes[a[in_range]], hashes[b[in_range]]
                is_match = (np.bitwise_count(a ^ b) <= self.max_distance) & (a != b)
                yield _spanning_forest(
                    a[is_match].view(np.int64), b[is_match].view(np.int64)
                )


def _find_edges(distinct: Materialized, grids: _Grids, tile_rows: int) -> Materialized:
    """Return edges (``a``, ``b``) with the same connected components as the full near-duplicate graph."""
    cell_rows = distinct.frame.mapInArrow(
        grids.visits, "cell long, fingerprint long, resides boolean"
    )
    assignments = materialize(cell_rows)
    candidate_cells = (
        assignments.frame.groupBy("cell")
        .agg(
            F.count_if("resides").alias("residents"),
            F.count_if(~F.col("resides")).alias("callers"),
        )
        .filter("residents > 0 AND callers > 1")
        .selectExpr(
            "cell",
            f"ceil(residents / {tile_rows}) AS height",
            f"ceil(callers / {tile_rows}) AS width",
        )
    )
    tiled = (
        join_parents(
            assignments.frame, candidate_cells, "cell", "inner", assignments.rows
        )
        .withColumn(
            "own", F.expr("pmod(xxhash64(fingerprint), if(resides, height, width))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(resides, width, height) - 1))")
        )
        .withColumn(
            "tile",
            F.expr(
                "if(resides, xxhash64(cell, own, other), xxhash64(cell, other, own))"
            ),
        )
        .select("tile", "fingerprint", "resides")
    )
    with assignments:
        sorted_tiles = coalesce_for_row_count(
            tiled.repartition("tile"), assignments.rows
        ).sortWithinPartitions("tile")
        return materialize(sorted_tiles.mapInArrow(grids.link, "a long, b long"))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        yield batch[:last_tile_start]
        pending = [batch[last_tile_start:]]
    yield from pending


def _spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
