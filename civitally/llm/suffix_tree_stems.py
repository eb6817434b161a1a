"""The hot contexts (stems) of a suffix tree, which are sent to every task, and their sharded next-token counts.

Counts for a rare token are partitioned by that token, while counts for a hot token are also salted with the preceding
token. This avoids skew and lets each shard compute complete probabilities locally.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from civitally.llm import arrays
from civitally.llm.token_blocks import token_id_dtype, text_token_counts

ROOT = 0

# Records are filled in chunks of this many positions so that they stay in the CPU cache.
_STRIDE = 1 << 14


def history_lengths(tokens: np.ndarray, max_length: int) -> np.ndarray:
    """Return each position's history length, capped at ``max_length``. An end-of-text token precedes every text."""
    text_lengths = text_token_counts(tokens)
    lengths = np.full(len(tokens), max_length, np.int32)
    starts = arrays.lengths_to_offsets(text_lengths)[:-1]
    prefix_lengths = np.minimum(text_lengths, max_length)
    lengths[arrays.expand_ranges(starts, prefix_lengths)] = arrays.expand_ranges(
        np.ones_like(starts), prefix_lengths
    )
    return lengths


@dataclass(frozen=True)
class Stems:
    """An index of hot contexts, with node IDs assigned shortest first and keys ``parent * width + oldest token``.

    ``suffixes[k][node]`` is the node's suffix of length ``k``, or -1 if there is none.
    """

    keys: pd.Index
    parents: np.ndarray
    lengths: np.ndarray
    suffixes: np.ndarray
    width: int
    shards: int
    max_length: int

    @classmethod
    def of(
        cls,
        contexts: Iterable[np.ndarray],
        vocab_size: int,
        num_shards: int,
        max_length: int,
    ) -> "Stems":
        """Build the index from one matrix per context length, starting at 1. Each row lists tokens newest first."""
        keys, lengths = np.array([-1]), np.array([0])
        for tokens in contexts:
            level_keys = tokens[:, 0]
            for older_tokens in tokens.T[1:]:
                level_keys = (
                    np.searchsorted(keys, level_keys) * vocab_size + older_tokens
                )
            keys = np.append(keys, np.sort(level_keys))
            lengths = np.append(lengths, np.full(len(level_keys), tokens.shape[1]))
        parents = np.maximum(keys // vocab_size, ROOT)
        nodes = ancestors = np.arange(len(keys))
        suffixes = np.full((lengths.max() + 2, len(keys)), -1, np.int32)
        for _ in suffixes:
            suffixes[lengths[ancestors], nodes] = ancestors
            ancestors = parents[ancestors]
        return cls(
            pd.Index(keys),
            parents,
            lengths.astype(np.int32),
            suffixes,
            vocab_size,
            num_shards,
            max_length,
        )

    @property
    def event_type(self) -> np.dtype:
        return np.dtype([("token", token_id_dtype(self.width)), ("node", "i4")])

    @property
    def count_type(self) -> np.dtype:
        return np.dtype([*self.event_type.descr, ("count", "i8")])

    @property
    def history_type(self) -> np.dtype:
        """The dtype for a token, its stem, and the tokens before the stem (newest first, padded with ``UNKNOWN``)."""
        id_dtype = token_id_dtype(self.width)
        return np.dtype(
            [
                ("token", id_dtype),
                ("stem", "i4"),
                ("older", id_dtype, (max(self.max_length, 1),)),
            ]
        )

    def longest(self, tokens: np.ndarray) -> np.ndarray:
        """Return the node ID of the longest hot context preceding each position."""
        nodes = np.maximum(self.keys.get_indexer(np.roll(tokens, 1).astype(int)), ROOT)
        positions = np.flatnonzero(nodes)
        for length in range(2, self.lengths.max() + 1):
            children = self.keys.get_indexer(
                nodes[positions] * self.width
                + tokens.take(positions - length, mode="wrap")
            )
            matched = np.flatnonzero(children >= 0)
            positions = positions[matched]
            nodes[positions] = children[matched]
        return nodes

    def events(
        self, tokens: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (token, node) pairs sorted by shard, their shard IDs, and the inverse indices."""
        salts = (self.suffixes[1] + 1)[nodes] * (
            self.keys.get_indexer(tokens.astype(int)) >= 0
        )
        shard_ids, sort_keys = self._addresses(tokens.astype(int) + salts, nodes)
        sort_keys *= 2
        sort_keys += salts > 0
        first_indices, ranks = arrays.dense_ranks(sort_keys)
        return (
            np.rec.fromarrays(
                [tokens[first_indices], nodes[first_indices]], self.event_type
            ),
            shard_ids[first_indices],
            ranks,
        )

    def branching(
        self, tokens: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions whose history is longer than their stem, sorted by shard, and their shard IDs.

        The third array gives, for every input position, the number of history tokens beyond the stem.
        """
        stem_lengths = self.lengths[nodes]
        excess_lengths = history_lengths(tokens, self.max_length) - stem_lengths
        preceding_tokens = tokens.take(
            np.arange(-1, len(tokens) - 1) - stem_lengths, mode="wrap"
        )
        shard_ids, sort_keys = self._addresses(
            preceding_tokens + nodes.astype(int, copy=False), nodes
        )
        sort_keys += 1
        sort_keys *= excess_lengths > 0
        order = arrays.stable_argsort(sort_keys)
        positions = order[len(order) - np.count_nonzero(excess_lengths) :]
        return positions, shard_ids[positions], excess_lengths

    def histories(
        self, tokens: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the history records and shard IDs for the ``branching`` positions."""
        positions, shard_ids, excess_lengths = self.branching(tokens, nodes)
        histories = np.empty(len(tokens), self.history_type)
        for start in range(0, len(tokens), _STRIDE):
            chunk = histories[start : start + _STRIDE]
            chunk_slice = slice(start, start + _STRIDE)
            chunk["token"], chunk["stem"] = tokens[chunk_slice], nodes[chunk_slice]
            preceding_positions = (
                np.arange(start - 1, start - 1 + len(chunk))
                - self.lengths[nodes[chunk_slice]]
            )
            for depth in range(self.max_length):
                chunk["older"][:, depth] = tokens.take(
                    preceding_positions - depth, mode="wrap"
                ) * (depth < excess_lengths[chunk_slice])
        return histories.take(positions), shard_ids

    def credited(self, counts: np.ndarray) -> np.ndarray:
        """Aggregate token counts by longest context and roll them up to each of that context's suffixes."""
        levels = [self._summed(counts)]
        while len(parent_counts := levels[-1].compress(levels[-1]["node"] != ROOT)):
            parent_counts["node"] = self.parents[parent_counts["node"]]
            levels.append(parent_counts)
        return self._summed(np.concatenate(levels))

    def _addresses(
        self, partition_keys: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shard IDs, and composite keys for (partition key, node) that sort by shard without extra bits."""
        slots = partition_keys // self.shards
        slots_per_shard = (self.width + len(self.keys)) // self.shards + 1
        shard_ids = partition_keys - slots * self.shards
        sort_keys = shard_ids * len(self.keys)
        sort_keys += nodes
        sort_keys *= slots_per_shard
        sort_keys += slots
        return shard_ids.astype(np.int32), sort_keys

    def _summed(self, counts: np.ndarray) -> np.ndarray:
        first_indices, ranks = arrays.dense_ranks(
            counts["token"].astype(int) * len(self.keys) + counts["node"]
        )
        aggregated = counts.take(first_indices)
        aggregated["count"] = arrays.sum_by_group(
            ranks, counts["count"], len(first_indices)
        )
        return aggregated


@dataclass(frozen=True)
class StemSizes:
    """The occurrence count (``totals``) and number of distinct next tokens (``varieties``) of each hot context."""

    stems: Stems
    totals: np.ndarray
    varieties: np.ndarray

    def base_probability(self, counts: np.ndarray, held_out: int = 0) -> np.ndarray:
        return (counts - held_out + 1) / (
            self.totals[ROOT] - held_out + self.varieties[ROOT] + 1
        )


class StemShard:
    """Computes next-token probabilities from one shard's rolled-up counts (see ``Stems.credited``)."""

    def __init__(self, sizes: StemSizes, counts: np.ndarray):
        self._sizes, self._stems = sizes, sizes.stems
        self._keys = self._key(counts["token"], counts["node"])
        self._counts = np.append(counts["count"], 0)

    def token_counts(self, tokens: np.ndarray) -> np.ndarray:
        # A hot token's count is split across shards, so use its occurrence count as a context, which is identical.
        context_nodes = self._stems.keys.get_indexer(tokens.astype(int))
        return np.where(
            context_nodes > ROOT,
            self._sizes.totals[context_nodes],
            self._count(tokens, ROOT),
        )

    def probabilities(
        self, tokens: np.ndarray, nodes: np.ndarray, held_out: int = 0
    ) -> np.ndarray:
        """Return the probability of each token given its context, excluding ``held_out`` occurrences of the pair."""
        sizes = self._sizes
        probs = sizes.base_probability(self.token_counts(tokens), held_out)
        for suffixes in self._stems.suffixes[1:]:
            rows = np.flatnonzero(suffixes[nodes] >= 0)
            suffix_nodes = suffixes[nodes[rows]]
            event_counts = self._count(tokens[rows], suffix_nodes) - held_out
            distinct_counts = sizes.varieties[suffix_nodes]
            probs[rows] = (event_counts + distinct_counts * probs[rows]) / (
                sizes.totals[suffix_nodes] - held_out + distinct_counts
            )
        return probs

    def _key(self, tokens: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return tokens.astype(int) * len(self._stems.keys) + nodes

    def _count(self, tokens: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        return self._counts[arrays.lookup_sorted(self._keys, self._key(tokens, nodes))]
