"""Multikey quicksort (Bentley and Sedgewick, 1997) over pointers to the words in a shard.

Words are never copied or hashed. They are compared eight bytes at a time, and all unsorted segments are partitioned
together, so each iteration takes only a few vectorized NumPy passes over the pointers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from civitally.llm import arrays
from civitally.llm.texts import to_binary_array

_KEY_BYTES = 8
# Indexed by the number of key bytes that belong to the word.
_PREFIX_MASKS = np.array(
    [2**64 - 2 ** (8 * (_KEY_BYTES - n_bytes)) for n_bytes in range(_KEY_BYTES + 1)],
    np.uint64,
)


@dataclass(frozen=True)
class WordPointers:
    """Word ``i`` spans ``lengths[i]`` bytes of ``data`` from ``starts[i]``. Text ``t`` starts at word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(
        cls, texts: pa.LargeBinaryArray, translation_table: bytes
    ) -> "WordPointers":
        """Index the words in the array's buffers after applying ``translation_table``, which maps separators to 0."""
        _, offset_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        normalized = (
            data_buffer[bounds[0] : bounds[-1]]
            .to_pybytes()
            .translate(translation_table)
        )
        data = np.frombuffer(normalized + bytes(_KEY_BYTES), np.uint8)
        bounds = bounds - bounds[0]

        in_word = data != 0
        continues_word = in_word.copy()
        continues_word[1:] &= in_word[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:])
        return cls(data, starts, ends + 1 - starts, np.searchsorted(starts, bounds))

    def spelled(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        lengths = self.lengths[indices]
        return to_binary_array(
            self.data[arrays.expand_ranges(self.starts[indices], lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def sort(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the words between each pair of consecutive ``bounds``.

        Returns the sorted word indices and a mask marking the start of each run of equal words. The sort is stable.
        Each segment is partitioned three ways on the current key of a random pivot. The equal partition advances to the
        next key, or becomes a finished run if its words have ended or it contains only one word.
        """
        sorted_indices = np.empty(len(self.starts), np.int32)
        is_run_start = np.zeros(len(self.starts), bool)
        non_empty = np.flatnonzero(np.diff(bounds))
        rng = np.random.default_rng(0)
        positions = bounds[non_empty]
        sizes = np.diff(bounds)[non_empty]
        depths = np.zeros(len(non_empty), np.int64)
        indices = np.arange(len(self.starts), dtype=np.int32)
        keys = self._characters(indices, 0)
        while len(sizes):
            segment_offsets = arrays.lengths_to_offsets(sizes)
            pivots = keys[segment_offsets[:-1] + rng.integers(sizes)]
            pivot_per_word = np.repeat(pivots, sizes)
            less, equal, greater = (
                np.flatnonzero(op(keys, pivot_per_word))
                for op in (np.less, np.equal, np.greater)
            )
            n_less, n_equal = (
                np.diff(np.searchsorted(part, segment_offsets))
                for part in (less, equal)
            )
            n_greater = sizes - n_less - n_equal
            equal_positions = positions + n_less
            equal_indices = indices[equal]

            is_run = (pivots & 0xFF == 0) | (n_equal == 1)
            in_run = np.repeat(is_run, n_equal)
            sorted_indices[
                arrays.expand_ranges(equal_positions[is_run], n_equal[is_run])
            ] = equal_indices[in_run]
            is_run_start[equal_positions[is_run]] = True

            n_tied = n_equal * ~is_run
            tied_indices = equal_indices[~in_run]
            next_keys = self._characters(
                tied_indices, np.repeat(depths + _KEY_BYTES, n_tied)
            )
            indices = np.concatenate([indices[less], tied_indices, indices[greater]])
            keys = np.concatenate([keys[less], next_keys, keys[greater]])
            sizes = np.concatenate([n_less, n_tied, n_greater])
            non_empty = np.flatnonzero(sizes)
            positions = np.concatenate(
                [positions, equal_positions, equal_positions + n_equal]
            )[non_empty]
            sizes = sizes[non_empty]
            depths = np.concatenate([depths, depths + _KEY_BYTES, depths])[non_empty]
        return sorted_indices, is_run_start

    def _characters(self, indices: np.ndarray, depths: np.ndarray | int) -> np.ndarray:
        """Return each word's eight-byte sort key at the given depth, zero-padded past the end of the word."""
        sliding_keys = np.ndarray(
            len(self.data) - _KEY_BYTES + 1, ">u8", self.data, strides=1
        )
        n_bytes = np.minimum(self.lengths[indices] - depths, _KEY_BYTES)
        return sliding_keys[self.starts[indices] + depths] & _PREFIX_MASKS[n_bytes]
