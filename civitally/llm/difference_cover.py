"""Suffix array construction with the DC3 (skew) algorithm (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from civitally.llm.arrays import dense_ranks, stable_argsort


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    alphabet_size = int(padded.max()) + 1
    pair_keys = padded[:-1] * alphabet_size + padded[1:]
    if alphabet_size**2 * max(alphabet_size, size + 1) >= 2**63:
        _, pair_keys = dense_ranks(pair_keys)
    return _merge_nonsample_suffixes(
        padded, pair_keys, _sort_sample_suffixes(padded, pair_keys, alphabet_size)
    )


def _sort_sample_suffixes(
    padded: np.ndarray, pair_keys: np.ndarray, alphabet_size: int
) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples, recursing if ranks tie."""
    size = len(padded) - 3
    # The first half of the ranks must end with a padded triple, which may require including the empty suffix.
    num_empty_suffixes = int(size % 3 == 1)
    sample = np.concatenate(
        [np.arange(1, size + num_empty_suffixes, 3), np.arange(2, size, 3)]
    )
    order, triple_ranks = dense_ranks(
        pair_keys[sample] * alphabet_size + padded[sample + 2]
    )
    if len(order) < len(sample):
        order = build_suffix_array(triple_ranks + 1)
    return sample[order[num_empty_suffixes:]]


def _merge_nonsample_suffixes(
    padded: np.ndarray, pair_keys: np.ndarray, sample: np.ndarray
) -> np.ndarray:
    """Merge the suffixes at positions 0 modulo 3 into the sorted sample.

    Any two suffixes can be compared by sample rank after skipping their first one or two symbols.
    """
    size, radix = len(padded) - 3, len(sample) + 1
    rank = np.zeros(len(padded), np.int64)
    rank[sample] = np.arange(1, radix)
    one_symbol_keys = padded[:size] * radix + rank[1 : size + 1]
    two_symbol_keys = pair_keys[:size] * radix + rank[2 : size + 2]

    nonsample = 3 * stable_argsort(one_symbol_keys[::3])
    is_mod1 = sample % 3 == 1
    positions = np.arange(len(nonsample))
    positions += np.searchsorted(
        one_symbol_keys[sample.compress(is_mod1)], one_symbol_keys[nonsample]
    )
    positions += np.searchsorted(
        two_symbol_keys[sample.compress(~is_mod1)], two_symbol_keys[nonsample]
    )

    merged = np.full(size, -1)
    merged[positions] = nonsample
    merged[np.flatnonzero(merged < 0)] = sample
    return merged
