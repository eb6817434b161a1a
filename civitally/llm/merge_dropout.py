"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and lossless decoding.

Encoding starts from characters and applies candidate merges from a priority queue, highest score first and leftmost
on ties. A merge is skipped if a hash of (seed, ``doc_id``, position, piece) falls below the dropout rate. Each
occurrence of a word may therefore be segmented differently, a new seed gives a new segmentation for each epoch, and
results don't depend on partitioning or task retries. Without dropout, the ids match the SentencePiece library's.

The only difference from that library is that a literal U+2581, its whitespace marker, is encoded with byte fallback
here, so it survives a round trip.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from civitally.llm import arrays
from civitally.llm.texts import map_texts, to_text_rows

_SPACE_MARK = "▁"
_PROBE_TEXT = "  Internationalization of ﬁle names,\ttokenised twice"
_BATCH_BYTES = 512 << 10

# Words are bucketed by these maximum lengths, with one matrix of merge queues per bucket. Longer words use a heap.
_MERGE_QUEUE_WIDTHS = (1, 4, 8, 12, 16, 32, 64)
_OFFSET_BITS = 6
_NO_MERGE = np.iinfo(np.int32).max


def encode_pieces(
    docs: DataFrame, model_file: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return each row's ``doc_id``, piece ``ids``, their count ``n_tokens``, and whether decoding is ``lossless``.

    Null or empty text produces no ids. A null ``doc_id`` is hashed as 0, and duplicate rows get identical ids. Text
    is never truncated, and other columns are ignored. Requires no shuffle.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    model = PieceModel(model_file)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = model.encode(
            batch["text"].to_pylist(),
            batch["doc_id"].fill_null(0).to_numpy(),
            dropout,
            seed,
        )
        return [
            ids,
            ids.value_lengths().cast(pa.int64()),
            pc.equal(model.decode(ids), batch["text"]),
        ]

    return map_texts(
        to_text_rows(docs),
        encode_batch,
        "ids array<int>, n_tokens long, lossless boolean",
        _BATCH_BYTES,
    )


def decode_pieces(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Return each row's ``doc_id`` and decoded ``text``. Null ``ids`` give null text, and control ids are skipped."""
    model = PieceModel(model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    decoded_df = encoded_df.selectExpr("bigint(doc_id) AS doc_id", "ids").mapInArrow(
        decode_batches, "doc_id long, text binary"
    )
    return decoded_df.selectExpr("doc_id", "string(text) AS text")


class PieceModel:
    """Lookup tables for a BPE model that has byte fallback, adds a prefix space, and doesn't normalise text.

    Two sentinel ids follow the model's vocabulary and never merge: ``unknown`` for an out-of-vocabulary character,
    and ``gone`` for a position that emits no token.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.unknown = len(ids)
        self.gone = len(ids) + 1
        self.radix = len(ids) + 2
        self.byte_ids = np.flatnonzero(model.is_byte(list(ids)))
        if len(self.byte_ids) != 256:
            raise ValueError(
                f"{model_file} has no byte fallback, so it can't encode every text without loss"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        vocab = {
            model.id_to_piece(i).replace(_SPACE_MARK, " "): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }

        id_to_bytes = {i: piece.encode() for piece, i in vocab.items()}
        id_to_bytes |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array([id_to_bytes.get(i, b"") for i in ids], pa.binary())

        code_point_to_id = {
            ord(piece): i for piece, i in vocab.items() if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, self.unknown)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

        merges = {
            vocab[piece[:split]] * self.radix + vocab[piece[split:]]: i
            for piece, i in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        adjacent_pairs = {
            vocab[a] * self.radix + vocab[b]
            for piece in vocab
            for a, b in pairwise(piece)
        }
        # Include character pairs that are only adjacent inside longer pieces, since they aren't word boundaries.
        merges = dict.fromkeys(adjacent_pairs, self.gone) | merges
        self.pairs = pd.Index(list(merges))
        self.merged = np.array([*merges.values(), self.gone])
        _, ranks = np.unique(-np.array(model.get_score(list(ids))), return_inverse=True)
        self.priorities = np.append(
            ranks << _OFFSET_BITS, [_NO_MERGE, _NO_MERGE]
        ).astype(np.int32)[self.merged]
        self._rules: dict[int, tuple[int, int]] = {}
        if self.encode(
            [_PROBE_TEXT.encode()], np.zeros(1, int), 0, 0
        ).to_pylist() != model.encode([_PROBE_TEXT]):
            raise ValueError(
                f"{model_file} isn't a BPE model that prefixes a space and leaves the text as it is"
            )

    @property
    def rules(self) -> dict[int, tuple[int, int]]:
        """Mapping from each mergeable pair to its priority and merged piece id, for scalar lookups."""
        if not self._rules:
            merges = zip(
                self.pairs.tolist(),
                self.priorities.tolist(),
                self.merged.tolist(),
                strict=False,
            )
            self._rules = {
                pair: (priority, piece)
                for pair, priority, piece in merges
                if piece != self.gone
            }
        return self._rules

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each symbol pair's index in ``merged`` and ``priorities``, or -1 (the no-merge entry) if absent."""
        return self.pairs.get_indexer(left * self.radix + right)

    def encode(
        self, texts: Sequence[bytes], doc_ids: np.ndarray, dropout: float, seed: int
    ) -> pa.ListArray:
        padded_texts = [
            f" {text.decode(errors='surrogateescape')}\0" if text else "\0"
            for text in texts
        ]
        offsets = arrays.lengths_to_offsets([len(text) for text in padded_texts])
        code_points = np.frombuffer(
            "".join(padded_texts).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        symbols = self.character_ids.take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self.gone

        doc_keys = arrays.splitmix64(
            arrays.splitmix64(doc_ids.astype(np.uint64) + 1) + np.uint64(seed % 2**64)
        )
        position_keys = np.repeat(
            doc_keys - (offsets[:-1] * self.radix).astype(np.uint64), np.diff(offsets)
        )
        position_keys += np.arange(0, len(symbols) * self.radix, self.radix, np.uint64)
        _BatchMerger(self, symbols, position_keys, dropout).run()
        return self._with_byte_fallback(symbols, code_points, offsets)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        decoded = pc.binary_join(
            arrays.to_list_array(offsets, self.spellings.take(ids.flatten())), b""
        )
        unprefixed = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(ids.is_valid(), unprefixed, None)

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        positions = np.flatnonzero(symbols != self.gone)
        symbols = symbols[positions].astype(np.int32)
        is_unknown = symbols == self.unknown
        unknown_code_points, inverse = np.unique(
            code_points[positions[is_unknown]], return_inverse=True
        )
        encoded_chars = [
            chr(code_point).encode(errors="surrogateescape")
            for code_point in unknown_code_points.tolist()
        ]
        byte_offsets = arrays.lengths_to_offsets(
            [len(char_bytes) for char_bytes in encoded_chars]
        )

        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] = np.diff(byte_offsets)[inverse]
        ids = np.repeat(symbols, token_counts)
        fallback_bytes = np.frombuffer(b"".join(encoded_chars), np.uint8)[
            arrays.expand_ranges(byte_offsets[inverse], token_counts[is_unknown])
        ]
        ids[ids == self.unknown] = self.byte_ids[fallback_bytes]
        return arrays.to_list_array(
            arrays.lengths_to_offsets(token_counts)[
                np.searchsorted(positions, offsets)
            ],
            ids,
        )


class _BatchMerger:
    """Applies BPE merges to a batch's symbols in place. A piece is stored at the position of its first character.

    No merge can span two characters that are never adjacent in any piece. The *words* between such boundaries have
    independent merge queues, so each merge step can be vectorized across many words.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = symbols
        self.keys = position_keys
        self.skip_below = round(dropout * 2**53)
        self.pair_at = np.append(model.find_pairs(symbols[:-1], symbols[1:]), -1)
        self.following = np.arange(1, len(symbols) + 1)
        self.preceding = np.arange(-1, len(symbols) - 1)

    def run(self) -> None:
        ends = np.flatnonzero(self.pair_at < 0) + 1
        lengths = np.diff(ends, prepend=0)
        starts = ends - lengths
        for prev_width, width in pairwise(_MERGE_QUEUE_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            self._merge_side_by_side(starts[bucket], lengths[bucket], width)
        for word in np.flatnonzero(lengths > _MERGE_QUEUE_WIDTHS[-1]):
            self._merge_with_heap(int(starts[word]), int(ends[word]))

    def _is_taken(self, merge_keys: np.ndarray | int) -> np.ndarray | bool:
        """Return whether each merge survives dropout. A merge's key is its position key plus its piece id."""
        return arrays.splitmix64(merge_keys) >> 11 >= self.skip_below

    def _merge_side_by_side(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Merge many words at once, using a matrix with one column per word and one row per offset.

        Each entry packs the priority and offset of the candidate merge at that offset.
        """
        model = self.model
        num_words = len(starts)
        offsets = np.arange(width, dtype=np.int32)[:, None]
        priorities = model.priorities[self.pair_at.take(starts + offsets, mode="clip")]
        queues = np.where(offsets < lengths, priorities | offsets, _NO_MERGE)
        entries = queues.reshape(-1)

        def update_candidates(
            words: np.ndarray, offset: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            self.pair_at[left] = pairs = model.find_pairs(
                self.symbols[left], self.symbols[right]
            )
            entries[offset * num_words + words] = model.priorities[pairs] | offset

        while len(words := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)):
            offset = best[words].astype(np.int64) & ((1 << _OFFSET_BITS) - 1)
            entries[offset * num_words + words] = _NO_MERGE
            left = starts[words] + offset
            pieces = model.merged[self.pair_at[left]]
            accepted = np.flatnonzero(
                self._is_taken(self.keys[left] + pieces.view(np.uint64))
            )
            words, offset, left = words[accepted], offset[accepted], left[accepted]

            prev_pos, right = self.preceding[left], self.following[left]
            next_pos = self.following[right]
            self.symbols[left], self.symbols[right] = pieces[accepted], model.gone
            self.following[left], self.preceding[next_pos] = next_pos, left
            entries[(offset + right - left) * num_words + words] = _NO_MERGE
            update_candidates(words, offset, left, next_pos)
            non_initial = np.flatnonzero(offset)
            update_candidates(
                words[non_initial],
                (offset + prev_pos - left)[non_initial],
                prev_pos[non_initial],
                left[non_initial],
            )

    def _merge_with_heap(self, start: int, end: int) -> None:
        """Merge one long word using a heap. A trailing ``gone`` sentinel also guards the start, via index -1."""
        rules = self.model.rules
        radix = self.model.radix
        sentinel = self.model.gone
        symbols = [*self.symbols[start:end].tolist(), sentinel]
        heap = []
        following = list(range(1, len(symbols)))
        preceding = list(range(-1, len(symbols)))

        def push_candidate(left: int, right: int) -> None:
            if (pair := symbols[left] * radix + symbols[right]) in rules:
                heapq.heappush(heap, (rules[pair][0], left, pair))

        for left, right in enumerate(following):
            push_candidate(left, right)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right, piece = following[left], rules[pair][1]
            is_current = symbols[left] * radix + symbols[right] == pair
            if is_current and self._is_taken(
                (self.keys.item(start + left) + piece) % 2**64
            ):
                next_pos = following[right]
                symbols[left], symbols[right], following[left], preceding[next_pos] = (
                    piece,
                    sentinel,
                    next_pos,
                    left,
                )
                push_candidate(preceding[left], left)
                push_candidate(left, next_pos)
        self.symbols[start:end] = symbols[:-1]
