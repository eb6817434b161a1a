"""Exact substring deduplication across documents, using a sharded suffix array.

A *window* is a substring of ``min_bytes`` bytes within one text. A byte is removed if a window that covers it also
occurs in a document with a smaller ``doc_id``.

Suffixes are partitioned into shards by the *anchor* (minimizer) of their first window: the minimum hash over all its
substrings of half the window length. Suffixes with the same first window have the same anchor, so sharding loses no
matches.

1. Count anchors across the corpus. A suffix whose anchor occurs only once cannot match and is not sorted.
2. Shuffle the remaining suffixes to their shards, grouping consecutive ones with the same anchor into a *piece* of
   text. Suffixes with a very frequent anchor are sent individually and partitioned by the hash of their whole window,
   so that boilerplate doesn't skew a single shard.
3. In each shard, sort the suffixes with the difference-cover algorithm and compare the first windows of adjacent
   suffixes byte for byte. The *owner* of each run of equal windows is its smallest ``doc_id``.
4. Send the duplicate flags back to the documents and merge the repeated windows into spans.

Hashes are only used for partitioning. A collision adds work but never changes the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from civitally.llm import arrays
from civitally.llm.difference_cover import build_suffix_array
from civitally.llm.exchange import (
    MESSAGE_SCHEMA,
    Blocks,
    map_by_receiver,
    pack_messages,
    pack_note,
    unpack_messages,
)
from civitally.llm.texts import restore_original_rows, to_text_rows

_ANCHOR_DTYPE = np.dtype([("tag", "u4"), ("occurrences", "i4")])
_VERDICT_DTYPE = np.dtype([("verdict", "i1")])
_SINGLE, _SHARED, _FREQUENT = range(3)

# Chunk size for hashing and sorting, chosen so that the working arrays fit in the CPU cache.
_STRIDE_BYTES = 1 << 15


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    frequent_anchor_threshold: int = 16_384,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal repeated ``spans`` (byte offsets) and ``kept`` bytes.

    Windows are matched against the original input, may overlap, and never cross document boundaries. Null text is
    treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other, and rows with a null
    ``doc_id`` are excluded from matching. Texts are never truncated, and other columns are ignored.

    ``block_bytes`` (bytes of text per unit of work) and ``frequent_anchor_threshold`` (the count at which an anchor is
    spread across shards) limit memory per task and don't affect the result.
    """
    spans_df = _search(
        to_text_rows(docs),
        min_bytes,
        block_bytes,
        frequent_anchor_threshold,
        whole_characters=False,
    )
    return spans_df.select("doc_id", "n_bytes", "spans", F.col("text").alias("kept"))


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    frequent_anchor_threshold: int = 16_384,
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` from ``text``, leaving other columns unchanged.

    Spans are expanded to character boundaries so that texts remain valid UTF-8. Documents whose text is removed
    entirely are dropped; documents that were already null or empty are kept as is.
    """
    deduped_df = _search(
        to_text_rows(docs, carry=True),
        min_bytes,
        block_bytes,
        frequent_anchor_threshold,
        whole_characters=True,
    )
    return restore_original_rows(
        deduped_df.filter("n_bytes = 0 OR length(text) > 0"), docs
    )


def _search(
    text_df: DataFrame,
    window_bytes: int,
    block_bytes: int,
    frequent_anchor_threshold: int,
    whole_characters: bool,
) -> DataFrame:
    if window_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    blocks = Blocks.of(text_df, block_bytes)
    steps = _ExchangeSteps(
        window_bytes, blocks.count, frequent_anchor_threshold, whole_characters
    )
    anchor_classes = map_by_receiver(
        blocks.ask(steps.send_anchors), steps.count_anchors
    )
    repeat_flags = map_by_receiver(
        blocks.hear(anchor_classes, steps.send_pieces, MESSAGE_SCHEMA),
        steps.sort_suffixes,
    )
    schema = StructType(
        [
            *text_df.schema,
            *StructType.fromDDL(f"n_bytes long, spans {arrays.SPANS_TYPE}"),
        ]
    )
    return blocks.hear(repeat_flags, steps.cut_texts, schema)


@dataclass(frozen=True)
class _ExchangeSteps:
    """The steps of the message exchange, which run alternately on document blocks and on shards.

    An *address* packs a shard id into the high bits and a hash tag into the low 32 bits. Each block also sends itself
    a *note*, a metadata message that records the source offsets of its pieces.
    """

    window: int
    shards: int
    frequent_anchor: int
    whole_characters: bool

    @property
    def anchor_bytes(self) -> int:
        return (self.window + 1) // 2

    @property
    def piece_windows(self) -> int:
        return self.window - self.anchor_bytes + 1

    @property
    def piece_bytes(self) -> int:
        return self.piece_windows + self.window - 1

    @property
    def piece_type(self) -> np.dtype:
        return np.dtype(
            [
                ("tag", "u4"),
                ("owner", "i8"),
                ("windows", "i4"),
                ("text", "u1", (self.piece_bytes,)),
            ]
        )

    @property
    def repeats_type(self) -> np.dtype:
        return np.dtype([("bits", "u1", ((self.piece_windows + 7) // 8,))])

    @property
    def note_type(self) -> np.dtype:
        return np.dtype(
            [("start", "i8"), ("windows", "i4"), ("piece", "i4"), ("is_owner", "?")]
        )

    def send_anchors(self, block_id: int, docs: pa.Table) -> pa.Table:
        _, _, addresses = self._anchored_runs(*self._concatenate(docs))
        unique_addresses, counts = np.unique(addresses, return_counts=True)
        return pack_messages(
            np.rec.fromarrays([unique_addresses, counts], _ANCHOR_DTYPE),
            unique_addresses >> 32,
            block_id,
        )

    def count_anchors(self, shard_id: int, messages: pa.Table) -> pa.Table:
        anchors, block_ids = unpack_messages(messages, _ANCHOR_DTYPE)
        first_indices, ranks = arrays.dense_ranks(anchors["tag"])
        totals = arrays.sum_by_group(
            ranks, anchors["occurrences"].astype(np.int64), len(first_indices)
        )
        anchor_classes = np.select(
            [totals == 1, totals < self.frequent_anchor], [_SINGLE, _SHARED], _FREQUENT
        )
        return pack_messages(
            np.rec.fromarrays([anchor_classes[ranks]], _VERDICT_DTYPE),
            block_ids,
            shard_id,
        )

    def send_pieces(
        self, block_id: int, docs: pa.Table, messages: pa.Table
    ) -> pa.Table:
        data, offsets = self._concatenate(docs)
        anchor_classes, _ = unpack_messages(messages, _VERDICT_DTYPE)
        starts, window_counts, addresses = self._runs_to_sort(
            data, offsets, anchor_classes["verdict"]
        )
        doc_ids = (
            docs["doc_id"]
            .fill_null(0)
            .to_numpy()[np.searchsorted(offsets, starts, "right") - 1]
        )

        pieces = np.empty(len(starts), self.piece_type)
        pieces["tag"], pieces["owner"], pieces["windows"] = (
            addresses,
            doc_ids,
            window_counts,
        )
        in_piece = (
            np.arange(self.piece_bytes) < (window_counts + self.window - 1)[:, None]
        )
        pieces["text"] = sliding_window_view(data, self.piece_bytes)[starts] * in_piece
        unique_pieces, first_indices, inverse = _deduplicate_pieces(pieces)

        metadata = np.rec.fromarrays(
            [
                starts,
                window_counts,
                inverse,
                doc_ids == unique_pieces["owner"][inverse],
            ],
            self.note_type,
        )
        return pa.concat_tables(
            [
                pack_messages(unique_pieces, addresses[first_indices] >> 32, block_id),
                pack_note(metadata, block_id),
            ]
        )

    def sort_suffixes(self, shard_id: int, messages: pa.Table) -> pa.Table:
        """Return a bitmask per piece of the windows that occur in a document before the piece's block-local owner."""
        received_pieces, block_ids = unpack_messages(messages, self.piece_type)
        tag_order = arrays.stable_argsort(received_pieces["tag"])
        pieces, _, inverse = _deduplicate_pieces(received_pieces[tag_order])

        owners = np.full((len(pieces), self.piece_windows), np.iinfo(np.int64).max)
        tag_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(pieces["tag"])), len(pieces)
        )
        for tag_slice in arrays.slices_by_size(
            np.diff(tag_offsets) * self.piece_bytes, 2 * _STRIDE_BYTES
        ):
            piece_slice = slice(
                tag_offsets[tag_slice.start], tag_offsets[tag_slice.stop]
            )
            has_window = (
                np.arange(self.piece_windows) < pieces["windows"][piece_slice, None]
            )
            owners[piece_slice][has_window] = self._window_owners(pieces[piece_slice])

        repeat_flags = np.empty(len(received_pieces), self.repeats_type)
        repeat_flags["bits"][tag_order] = np.packbits(
            owners[inverse] < received_pieces["owner"][tag_order, None], axis=1
        )
        return pack_messages(repeat_flags, block_ids, shard_id)

    def cut_texts(self, _block_id: int, docs: pa.Table, messages: pa.Table) -> pa.Table:
        (metadata, _), (repeat_flags, _) = unpack_messages(
            messages, self.note_type, "note"
        ), unpack_messages(messages, self.repeats_type)
        is_repeat = np.unpackbits(
            repeat_flags["bits"][metadata["piece"]], axis=1, count=self.piece_windows
        ).view(bool)
        is_repeat |= ~metadata["is_owner"][:, None] & (
            np.arange(self.piece_windows) < metadata["windows"][:, None]
        )
        run_indices, window_offsets = np.nonzero(is_repeat)
        starts = metadata["start"][run_indices] + window_offsets

        data, offsets = self._concatenate(docs)
        starts, ends = arrays.merge_spans(starts, starts + self.window)
        if self.whole_characters:
            starts, ends = arrays.merge_spans(
                *_align_to_char_boundaries(data, starts, ends)
            )
        spans = arrays.split_spans_by_text(starts, ends, offsets)
        deduped_texts = pa.array(
            map(_remove_spans, docs["text"].to_pylist(), spans.to_pylist()),
            docs["text"].type,
        )
        n_bytes = pc.binary_length(docs["text"]).cast(pa.int64())
        input_columns = {name: docs[name] for name in docs.column_names}
        return pa.table(
            input_columns | {"text": deduped_texts, "n_bytes": n_bytes, "spans": spans}
        )

    def _concatenate(self, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded buffer of NUL-terminated texts and their offsets. Texts with a null id count as empty."""
        texts = pc.if_else(docs["doc_id"].is_valid(), docs["text"], b"").to_pylist()
        data = b"\0".join([*texts, bytes(self.piece_bytes + 8)])
        return np.frombuffer(data, np.uint8), arrays.lengths_to_offsets(
            [len(text) + 1 for text in texts]
        )

    def _anchored_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split windows into same-anchor runs that fit in a piece; return their starts, window counts and addresses."""
        total_bytes = int(offsets[-1])
        tail_lengths = np.minimum(np.diff(offsets), self.window)
        crosses_boundary = np.zeros(total_bytes, bool)
        crosses_boundary[
            arrays.expand_ranges(offsets[1:] - tail_lengths, tail_lengths)
        ] = True

        starts, anchors = [], []
        for chunk_start in range(0, total_bytes, _STRIDE_BYTES):
            boundary_mask = crosses_boundary[chunk_start : chunk_start + _STRIDE_BYTES]
            min_hashes = _sliding_min_hashes(
                data[chunk_start:],
                len(boundary_mask),
                self.anchor_bytes,
                self.piece_windows,
            )
            run_starts = np.flatnonzero(
                arrays.run_start_mask(min_hashes) | arrays.run_start_mask(boundary_mask)
            )
            starts.append(chunk_start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        ends = np.append(starts[1:], total_bytes)

        piece_counts = np.where(
            crosses_boundary[starts], 0, (ends - starts - 1) // self.piece_windows + 1
        )
        starts = arrays.expand_ranges(starts, piece_counts, self.piece_windows)
        window_counts = np.minimum(
            np.repeat(ends, piece_counts) - starts, self.piece_windows
        )
        return (
            starts,
            window_counts,
            self._addresses(arrays.splitmix64(np.repeat(anchors, piece_counts))),
        )

    def _runs_to_sort(
        self, data: np.ndarray, offsets: np.ndarray, anchor_classes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the runs of shared anchors and the individual windows of frequent anchors, sorted by address."""
        starts, window_counts, addresses = self._anchored_runs(data, offsets)
        anchor_classes = anchor_classes[arrays.dense_ranks(addresses)[1]]
        is_shared = anchor_classes == _SHARED
        is_frequent = anchor_classes == _FREQUENT
        frequent_starts = arrays.expand_ranges(
            starts[is_frequent], window_counts[is_frequent]
        )
        hashes = np.fromiter(
            map(
                xxh3_64_intdigest,
                sliding_window_view(data, self.window)[frequent_starts],
            ),
            np.uint64,
        )

        addresses = np.append(addresses[is_shared], self._addresses(hashes))
        starts = np.append(starts[is_shared], frequent_starts)
        window_counts = np.append(
            window_counts[is_shared], np.ones_like(frequent_starts)
        )
        order = arrays.stable_argsort(addresses)
        return starts[order], window_counts[order], addresses[order]

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) % self.shards << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _window_owners(self, pieces: np.ndarray) -> np.ndarray:
        """Return, for each window, the smallest owner ``doc_id`` among the pieces that contain it."""
        lengths = pieces["windows"] + self.window - 1
        data = pieces["text"][np.arange(self.piece_bytes) < lengths[:, None]]
        starts = arrays.expand_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], pieces["windows"]
        )
        offset_to_window = np.full(len(data), -1)
        offset_to_window[starts] = np.arange(len(starts))

        window_order = offset_to_window[build_suffix_array(data.astype(np.int64) + 1)]
        window_order = window_order.compress(window_order >= 0)
        prefixes = (
            sliding_window_view(data, self.window)[starts[window_order]]
            .view(f"S{self.window}")
            .ravel()
        )
        group_ids = np.empty(len(starts), np.int64)
        group_ids[window_order] = np.cumsum(arrays.run_start_mask(prefixes)) - 1
        return arrays.min_by_group(
            group_ids, np.repeat(pieces["owner"], pieces["windows"]), len(starts)
        )[group_ids]


def _sliding_min_hashes(
    data: np.ndarray, num_positions: int, ngram_bytes: int, ngrams_per_window: int
) -> np.ndarray:
    """Return the minimum hash of the next ``ngrams_per_window`` n-grams at the first ``num_positions`` offsets."""
    num_ngrams = num_positions + ngrams_per_window - 1
    word_bytes = min(ngram_bytes, 8)
    words = np.ndarray(
        num_ngrams + ngram_bytes - word_bytes, "<u8", data, strides=1
    ) << 8 * (8 - word_bytes)
    hashes = np.full(num_ngrams, ngram_bytes, np.uint64)
    for offset in [
        *range(0, ngram_bytes - word_bytes, word_bytes),
        ngram_bytes - word_bytes,
    ]:
        hashes ^= words[offset : offset + num_ngrams]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    num_covered = 1
    while num_covered < ngrams_per_window:
        step = min(num_covered, ngrams_per_window - num_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered = num_covered + step
    return hashes


def _deduplicate_pieces(
    pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deduplicate pieces by content, preserving their order and keeping the smallest owner of each.

    Returns the unique pieces, the index of each one's first occurrence, and the inverse indices, as in ``np.unique``.
    """
    content_offset = pieces.dtype.fields["windows"][1]
    contents = (
        pieces.view(np.uint8)
        .reshape(len(pieces), pieces.itemsize)[:, content_offset:]
        .tobytes()
    )
    keys = pa.Array.from_buffers(
        pa.binary(pieces.itemsize - content_offset),
        len(pieces),
        [None, pa.py_buffer(contents)],
    )
    first_indices, inverse = arrays.dense_ranks(
        keys.dictionary_encode().indices.to_numpy()
    )
    unique_pieces = pieces[first_indices]
    unique_pieces["owner"] = arrays.min_by_group(
        inverse, pieces["owner"], len(first_indices)
    )
    return unique_pieces, first_indices, inverse


def _align_to_char_boundaries(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(3):
        starts = starts - ((data[starts] >> 6 == 0b10) & (data[starts - 1] >= 0x80))
        ends = ends + (data[ends] >> 6 == 0b10)
    return starts, ends


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
