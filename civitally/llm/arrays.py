"""NumPy idioms that the operators share inside their tasks."""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start: long, end: long>>"

_CHUNK_SIZE = 4096
# The GNU C library's M_MMAP_THRESHOLD and M_TRIM_THRESHOLD, and the bytes to set them to.
_ALLOCATOR_LIMITS = {-3: 32 << 20, -1: 256 << 20}


def configure_allocator() -> None:
    """Have this process keep the pages of freed arrays for the next block, which needs just as many.

    By default they go back to the system, and on a virtual machine fetching them again can take a third of the time.
    """
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for parameter, size in _ALLOCATOR_LIMITS.items():
            mallopt(parameter, size)


def splitmix64(values: np.ndarray | int) -> np.ndarray | int:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64. Zero stays zero."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9 & 2**64 - 1
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB & 2**64 - 1
    return values ^ (values >> 31)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some consecutive parts begins, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """The members of all the ranges with these starts and numbers of members, range after range."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value of every run of equal values."""
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return first


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of integers from 0 to 2**63.

    NumPy sorts plain numbers several times faster than it ranks them, so each key is sorted with its index in
    the low bits. A key too wide for that is sorted in parts, from the least significant.
    """
    keys = keys.astype(np.int64, copy=False)
    index = np.arange(len(keys))
    index_bits = len(keys).bit_length()
    part_bits = 63 - index_bits
    order = index
    for shift in range(0, int(keys.max(initial=0)).bit_length(), part_bits):
        moved = (keys[order] >> shift if shift else keys) & ((1 << part_bits) - 1)
        moved <<= index_bits
        moved |= index
        moved.sort()
        moved &= (1 << index_bits) - 1
        order = order[moved] if shift else moved
    return order


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each distinct key's first occurrence, in key order, and every key's number in that order."""
    order = stable_argsort(keys)
    is_first = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first)
    ranks -= 1
    return order.compress(is_first), ranks


def lookup_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each ``wanted`` key stands among ascending ``keys``, or -1."""
    order = stable_argsort(wanted)
    places = np.empty(len(wanted), np.int64)
    wanted = wanted[order]
    # Each stretch of the wanted keys is searched for only among the keys that it spans.
    for start in range(0, len(wanted), _CHUNK_SIZE):
        some = wanted[start : start + _CHUNK_SIZE]
        low, high = np.searchsorted(keys, some[[0, -1]])
        found = np.searchsorted(keys[low:high], some) + low
        is_there = keys.take(found, mode="clip") == some if len(keys) else False
        places[order[start : start + _CHUNK_SIZE]] = (found + 1) * is_there - 1
    return places


def sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values in each of ``size`` numbered groups, in the type of the values."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, groups, np.ascontiguousarray(values))
    return sums


def min_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The least of the integers in each of ``size`` numbered groups."""
    least = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(least, groups, np.ascontiguousarray(values))
    return least


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``. An item beyond the limit is a slice by itself."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that some half-open spans cover, in order. Spans that touch are joined."""
    order = stable_argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, text_offsets: np.ndarray
) -> pa.ListArray:
    """Deal ordered spans of concatenated texts out to those texts, as a column of type ``SPANS``."""
    cuts = np.searchsorted(starts, text_offsets)
    origins = np.repeat(text_offsets[:-1], np.diff(cuts))
    return to_list_array(
        cuts,
        pa.StructArray.from_arrays(
            [starts - origins, ends - origins], ["start", "end"]
        ),
    )
