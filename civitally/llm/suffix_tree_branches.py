"""Per-shard storage for the suffix tree contexts that are too numerous to broadcast.

A *branch* is a subtree: a context one token longer than a hot context (its *stem*), plus all longer contexts that have
it as a suffix. A shard receives every occurrence of its branches, so it can count, prune and search them locally. The
only external input it needs is the probability of a token given a stem.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from civitally.llm import arrays
from civitally.llm.exchange import pack_state, unpack_messages
from civitally.llm.suffix_tree_stems import Stems
from civitally.llm.token_blocks import UNKNOWN

# A token's probability is exp(own) + exp(weight) * P(token | stem).
REFINEMENT_DTYPE = np.dtype([("own", "f4"), ("weight", "f4")])
_CONTEXT_DTYPE = np.dtype([("oldest", "i8"), ("parent", "i4"), ("depth", "i4")])


@dataclass(frozen=True)
class Branches:
    """One shard's subtrees: ``contexts`` and their next-token counts (``followers``).

    Contexts are indexed in order of parent and oldest token, and followers are sorted by node and token. At depth 0, a
    context's parent is its stem index minus the number of stems, so it is always negative.
    """

    stems: Stems
    contexts: np.ndarray
    followers: np.ndarray

    @classmethod
    def grow(cls, stems: Stems, histories: np.ndarray, min_count: int) -> "Branches":
        """Build every context that is a suffix of at least ``min_count`` histories.

        Each level extends only the contexts retained at the previous level.
        """
        rows = np.arange(len(histories))
        nodes = histories["stem"].astype(int) - len(stems.keys)
        contexts, followers = [], []
        for depth, context_tokens in enumerate(histories["older"].T):
            oldest = context_tokens[rows]
            unique_idx, ranks = arrays.dense_ranks(
                (nodes + len(stems.keys)) * stems.width + oldest
            )
            is_frequent = (np.bincount(ranks) >= min_count) & (
                oldest[unique_idx] != UNKNOWN
            )
            unique_idx = unique_idx.compress(is_frequent)
            new_ids = sum(map(len, contexts)) + np.cumsum(is_frequent) - 1
            depths = np.full(len(unique_idx), depth)
            contexts.append(
                np.rec.fromarrays(
                    [oldest[unique_idx], nodes[unique_idx], depths], _CONTEXT_DTYPE
                )
            )
            active = np.flatnonzero(is_frequent[ranks])
            rows, nodes = rows[active], new_ids[ranks[active]]
            pairs, counts = np.unique(
                nodes * stems.width + histories["token"][rows], return_counts=True
            )
            node_ids = pairs // stems.width
            followers.append(
                np.rec.fromarrays(
                    [pairs - node_ids * stems.width, node_ids, counts], stems.count_type
                )
            )
        return cls(stems, np.concatenate(contexts), np.concatenate(followers))

    @classmethod
    def load(cls, stems: Stems, stored: pa.Table) -> "Branches":
        return cls(
            stems,
            unpack_messages(stored, _CONTEXT_DTYPE, "contexts")[0],
            unpack_messages(stored, stems.count_type, "followers")[0],
        )

    def stored(self, shard: int) -> list[pa.Table]:
        return [
            pack_state(self.contexts, shard, "contexts"),
            pack_state(self.followers, shard, "followers"),
        ]

    def stem_numbers(self) -> np.ndarray:
        """Return the stem index of each context."""
        ancestors = self.contexts["parent"].astype(int)
        while len(unresolved := np.flatnonzero(ancestors >= 0)):
            ancestors[unresolved] = ancestors[ancestors[unresolved]]
        return ancestors + len(self.stems.keys)

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens and stems whose probabilities ``pruned`` needs.

        Tokens seen only once are skipped because their stem probability cancels out.
        """
        repeated = self._repeated()
        parents = self.contexts["parent"][repeated["node"]].astype(int)
        return repeated["token"][parents < 0], parents[parents < 0] + len(
            self.stems.keys
        )

    def pruned(self, stem_probs: np.ndarray, min_divergence: float) -> "Branches":
        """Keep the contexts whose divergence is at least ``min_divergence``, along with their suffixes.

        ``stem_probs`` holds the leave-one-out probabilities for the tokens and stems returned by ``questions``.
        """
        parents, (totals, num_distinct) = self.contexts["parent"], self._sizes()
        is_kept = (
            self._gains(totals, num_distinct, stem_probs) >= min_divergence * totals
        )
        for depth in range(self.contexts["depth"].max(initial=0), 0, -1):
            is_kept[parents[is_kept & (self.contexts["depth"] == depth)]] = True
        new_ids = np.cumsum(is_kept) - 1
        contexts = self.contexts.compress(is_kept)
        followers = self.followers.compress(is_kept[self.followers["node"]])
        has_local_parent = contexts["depth"] > 0
        contexts["parent"][has_local_parent] = new_ids[
            contexts["parent"][has_local_parent]
        ]
        followers["node"] = new_ids[followers["node"]]
        return replace(self, contexts=contexts, followers=followers)

    def refinements(self, histories: np.ndarray) -> np.ndarray:
        """Return a ``REFINEMENT_DTYPE`` record for each history's longest matching context.

        If no context matches, the record leaves the stem probability unchanged.
        """
        context_index = pd.Index(
            self._keys(self.contexts["parent"], self.contexts["oldest"])
        )
        follower_keys = self._keys(self.followers["node"], self.followers["token"])
        counts, (totals, num_distinct) = (
            np.append(self.followers["count"], 0),
            self._sizes(),
        )
        local_probs = np.zeros(len(histories))
        backoff_weights = np.ones(len(histories))
        rows = np.arange(len(histories))
        nodes = histories["stem"] - len(self.stems.keys)
        for context_tokens in histories["older"].T:
            child_ids = context_index.get_indexer(
                self._keys(nodes, context_tokens[rows])
            )
            matched = np.flatnonzero(child_ids >= 0)
            rows, nodes = rows[matched], child_ids[matched]
            token_counts = counts[
                arrays.lookup_sorted(
                    follower_keys, self._keys(nodes, histories["token"][rows])
                )
            ]
            node_distinct = num_distinct[nodes]
            denominators = (totals + num_distinct)[nodes]
            local_probs[rows] = (
                token_counts + node_distinct * local_probs[rows]
            ) / denominators
            backoff_weights[rows] *= node_distinct / denominators
        with np.errstate(divide="ignore"):
            return np.rec.fromarrays(
                [np.log(local_probs), np.log(backoff_weights)], REFINEMENT_DTYPE
            )

    def _keys(self, nodes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return (nodes.astype(int) + len(self.stems.keys)) * self.stems.width + tokens

    def _repeated(self) -> np.ndarray:
        return self.followers.compress(self.followers["count"] > 1)

    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's occurrence count and number of distinct next tokens."""
        offsets = np.searchsorted(
            self.followers["node"], np.arange(len(self.contexts) + 1, dtype=np.int32)
        )
        return np.diff(
            arrays.lengths_to_offsets(self.followers["count"])[offsets]
        ), np.diff(offsets)

    def _gains(
        self, totals: np.ndarray, num_distinct: np.ndarray, stem_probs: np.ndarray
    ) -> np.ndarray:
        """Return each context's divergence from its suffix, weighted by its occurrence count."""
        repeated = self._repeated()
        tokens = repeated["token"]
        nodes = repeated["node"].astype(int)
        counts = repeated["count"]
        keys = self._keys(nodes, tokens)
        depths = self.contexts["depth"][nodes]
        suffix_probs = np.empty(len(nodes))
        probs = np.empty(len(nodes))
        for depth in range(depths.max(initial=0) + 1):
            rows = np.flatnonzero(depths == depth)
            ids = nodes[rows]
            suffix_keys = self._keys(self.contexts["parent"][ids], tokens[rows])
            suffix_probs[rows] = (
                probs[arrays.lookup_sorted(keys, suffix_keys)] if depth else stem_probs
            )
            probs[rows] = (
                counts[rows] - 1 + num_distinct[ids] * suffix_probs[rows]
            ) / (totals[ids] - 1 + num_distinct[ids])
        num_singletons = num_distinct - np.bincount(nodes, minlength=len(totals))
        singleton_gains = num_singletons * np.log(
            num_distinct / (totals - 1 + num_distinct)
        )
        return singleton_gains + arrays.sum_by_group(
            nodes, counts * np.log(probs / suffix_probs), len(totals)
        )
