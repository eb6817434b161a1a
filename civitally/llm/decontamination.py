"""Detect benchmark contamination in training documents, using suffix arrays of the training text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each document shard's
word-level suffix array is built in the task that reads it, so the corpus is never shuffled. Every suffix of every
benchmark item is then binary-searched in every shard, extending the match one word at a time until nothing matches.
Suffixes with a common prefix share one search. The benchmark is tokenized once, then stored and read in blocks, so it
can be arbitrarily large.

A *window* is ``window`` consecutive words of an item, or the entire item if it is shorter. A document word is a *hit*
if it lies within an occurrence of a window.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm import arrays
from civitally.llm.difference_cover import build_suffix_array
from civitally.llm.storage import SharedBlocks, share
from civitally.llm.texts import (
    Words,
    map_texts,
    restore_original_rows,
    split_text_batches,
    to_text_rows,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ITEMS_PER_BLOCK = 10_000
_SHARD_BYTES = 4 << 20
_PAIRS_PER_BATCH = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Return contamination metrics for each input row.

    The columns are ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` (word offsets), the sorted ``item_ids`` whose
    windows occur, the length and offset of the longest verbatim match containing a window (``longest_match``,
    ``longest_match_at``), and ``contaminated``: true if at least one word and ``min_percent`` of all words are hits.

    ``benchmark`` has ``item_id`` and ``text``. Item IDs are cast to strings, with null as the empty string, and
    deduplicated. Null and empty texts have no words. Each row is evaluated independently on its full text, regardless
    of its ``doc_id``, and other columns are ignored. If several matches tie for longest, the first is reported.
    """
    return _flag_contaminated(to_text_rows(docs), benchmark, window, min_percent)


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all input columns."""
    flagged_df = _flag_contaminated(
        to_text_rows(docs, carry=True), benchmark, window, min_percent
    )
    return restore_original_rows(flagged_df.filter("NOT contaminated"), docs)


def find_longest_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each item suffix (``item_id``, ``item_word``), return the length of its longest prefix found in any document
    (``n_words``) and the first occurrence (``doc_id``, ``doc_word``). Suffixes with no match are omitted.
    """
    blocks = _share_benchmark_blocks(benchmark)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SHARD_BYTES):
            batch = batch.sort_by("doc_id")
            shard = _DocumentShard(batch)
            for items in map(_BenchmarkBlock, blocks):
                lengths, positions = np.zeros((2, len(items.owners)), np.int64)
                for match in shard.matches(items):
                    lengths[match.suffixes], positions[match.suffixes] = (
                        match.length,
                        shard.first_places(match),
                    )
                columns = {
                    "item_id": items.ids.take(items.owners),
                    "item_word": np.arange(len(lengths))
                    - items.words.offsets[items.owners],
                    "n_words": lengths,
                    "doc_id": batch["doc_id"].take(shard.owners[positions]),
                    "doc_word": positions
                    - shard.words.offsets[shard.owners[positions]],
                }
                yield pa.record_batch(columns).filter(lengths > 0)

    schema = "item_id string, item_word long, n_words long, doc_id long, doc_word long"
    best_match = F.expr(
        "min_by(struct(n_words, doc_id, doc_word), struct(-n_words, isnull(doc_id), doc_id, doc_word))"
    )
    matches_by_suffix = (
        to_text_rows(docs)
        .mapInArrow(search_partition, schema)
        .groupBy("item_id", "item_word")
    )
    return matches_by_suffix.agg(best_match.alias("best")).select(
        "item_id", "item_word", "best.*"
    )


def _share_benchmark_blocks(benchmark: DataFrame) -> SharedBlocks:
    """Tokenize the benchmark and store one row per block of items, holding their IDs and ``Words``."""

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SHARD_BYTES):
            words = _tokenize_rows(batch)
            columns = {
                "item_ids": batch["item_id"],
                **vars(words),
                "vocabulary": words.vocabulary.cast(pa.binary()),
            }
            yield pa.record_batch(
                {
                    name: arrays.to_list_array([0, len(values)], values)
                    for name, values in columns.items()
                }
            )

    items_df = benchmark.selectExpr(
        "coalesce(string(item_id), '') AS item_id", "binary(string(text)) AS text"
    ).dropna()
    partitioned_df = items_df.repartition(items_df.count() // _ITEMS_PER_BLOCK + 1)
    schema = "item_ids array<string>, vocabulary array<binary>, ids array<long>, offsets array<long>"
    return share(partitioned_df.mapInArrow(tokenize_partition, schema), block_rows=1)


def _flag_contaminated(
    rows: DataFrame, benchmark: DataFrame, window: int, min_percent: float
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = _share_benchmark_blocks(benchmark)

    def compute_hits(batch: pa.RecordBatch) -> list:
        hits = _HitAccumulator(_DocumentShard(batch))
        for block in blocks:
            hits.search(_BenchmarkBlock(block), window)
        return hits.columns()

    schema = (
        f"n_words long, n_hit long, hit_spans {arrays.SPANS_TYPE}, item_ids array<string>, "
        "longest_match long, longest_match_at long"
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= min_percent * F.col("n_words")
    )
    return map_texts(rows, compute_hits, schema, _SHARD_BYTES).withColumn(
        "contaminated", is_contaminated
    )


def _tokenize_rows(rows: pa.RecordBatch) -> Words:
    return Words.split(rows["text"].to_pylist(), _SEPARATORS).terminated()


class _TokenizedTexts:
    """Concatenated tokenized texts, each followed by a terminator. ``owners`` maps each position to its row index."""

    def __init__(self, words: Words):
        self.words, self.sizes = words, words.counts - 1
        self.owners = np.repeat(np.arange(len(self.sizes)), words.counts)


class _BenchmarkBlock(_TokenizedTexts):
    def __init__(self, block: pa.Table):
        self.ids, vocabulary, word_ids, offsets = (
            column[0].values for column in block.columns
        )
        super().__init__(
            Words(
                vocabulary.cast(pa.large_binary()),
                word_ids.to_numpy(),
                offsets.to_numpy(),
            )
        )


@dataclass(frozen=True)
class _Match:
    """Item suffixes whose first ``length`` words match the shard's suffix array range [``low``, ``high``)."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, chosen: np.ndarray | slice) -> "_Match":
        return _Match(
            self.length, self.suffixes[chosen], self.low[chosen], self.high[chosen]
        )


class _DocumentShard(_TokenizedTexts):
    def __init__(self, batch: pa.RecordBatch):
        super().__init__(_tokenize_rows(batch))
        self._symbols, self._alphabet = (
            self.words.ids + 1,
            len(self.words.vocabulary) + 1,
        )
        self._suffixes = build_suffix_array(self._symbols)
        # Pack each suffix's leading words (up to three) into one integer. Most searches end within this prefix.
        self._head_words = min(3, 63 // self._alphabet.bit_length())
        self._heads = 0
        for depth in range(self._head_words):
            self._heads = (
                self._heads * self._alphabet
                + np.append(self._symbols, [0, 0])[self._suffixes + depth]
            )

    def matches(self, items: _BenchmarkBlock) -> Iterator[_Match]:
        """Yield the matches of 1, 2, 3 ... words. Each step narrows the suffix array ranges of the previous one."""
        shard_word_ids = (
            pc.index_in(items.words.vocabulary, self.words.vocabulary[:-1])
            .fill_null(-1)
            .to_numpy()
        )
        symbols = shard_word_ids[items.words.ids] + 1
        starts = np.flatnonzero(symbols)
        match = _Match(
            0, starts, np.zeros_like(starts), np.full_like(starts, len(self._suffixes))
        )
        for length in count(1):
            next_symbols = symbols[match.suffixes + match.length]
            unique_indices, inverse = arrays.dense_ranks(
                match.low * self._alphabet + next_symbols
            )
            low, high = (
                self._bisect(
                    match.only(unique_indices), next_symbols[unique_indices] + step
                )[inverse]
                for step in (0, 1)
            )
            match = _Match(length, match.suffixes, low, high).only(low < high)
            if not len(match.suffixes):
                return
            yield match

    def places(self, match: _Match) -> tuple[np.ndarray, np.ndarray]:
        """Return the match entry index and the shard position of every occurrence."""
        sizes = match.high - match.low
        return (
            np.repeat(np.arange(len(sizes)), sizes),
            self._suffixes[arrays.expand_ranges(match.low, sizes)],
        )

    def first_places(self, match: _Match) -> np.ndarray:
        unique_indices, inverse = arrays.dense_ranks(match.low)
        return arrays.min_by_group(
            *self.places(match.only(unique_indices)), len(unique_indices)
        )[inverse]

    def _bisect(self, match: _Match, wanted: np.ndarray) -> np.ndarray:
        """Binary-search each range for the first suffix whose next word is greater than or equal to ``wanted``."""
        if match.length < self._head_words:
            place_value = self._alphabet ** (self._head_words - match.length - 1)
            matched_prefix = self._heads[match.low] // (place_value * self._alphabet)
            return np.searchsorted(
                self._heads, (matched_prefix * self._alphabet + wanted) * place_value
            )
        low, high = match.low.copy(), match.high.copy()
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) >> 1
            is_less = (
                self._symbols[self._suffixes[middle] + match.length] < wanted[pending]
            )
            low[pending[is_less]], high[pending[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low


class _HitAccumulator:
    """Accumulates the hits in each document of a shard across benchmark blocks."""

    def __init__(self, shard: _DocumentShard):
        self.shard = shard
        self.window_at = np.zeros(len(shard.owners), np.int64)
        self.item_ids: list[set[str]] = [set() for _ in shard.sizes]
        self.longest_at = np.zeros(len(shard.owners), np.int64)

    def search(self, items: _BenchmarkBlock, window: int) -> None:
        window_sizes = np.minimum(items.sizes, window)[items.owners]
        for match in self.shard.matches(items):
            min_lengths = window_sizes[match.suffixes]
            self._mark(self.longest_at, match.only(min_lengths <= match.length))
            if len((window_match := match.only(min_lengths == match.length)).suffixes):
                self._mark(self.window_at, window_match)
                self._credit(items, window_match)

    def columns(self) -> list:
        shard = self.shard
        offsets = self.shard.words.offsets
        starts = np.flatnonzero(self.window_at)
        starts, ends = arrays.merge_spans(starts, starts + self.window_at[starts])
        max_lengths = np.maximum.reduceat(self.longest_at, offsets[:-1])
        max_positions = np.flatnonzero(self.longest_at == max_lengths[shard.owners])
        return [
            shard.sizes,
            arrays.sum_by_group(shard.owners[starts], ends - starts, len(shard.sizes)),
            arrays.split_spans_by_text(starts, ends, offsets),
            pa.array(map(sorted, self.item_ids), pa.list_(pa.string())),
            max_lengths,
            pa.array(
                max_positions[np.searchsorted(max_positions, offsets[:-1])]
                - offsets[:-1],
                mask=max_lengths == 0,
            ),
        ]

    def _mark(self, lengths: np.ndarray, match: _Match) -> None:
        _, positions = self.shard.places(match.only(arrays.dense_ranks(match.low)[0]))
        lengths[positions] = np.maximum(lengths[positions], match.length)

    def _credit(self, items: _BenchmarkBlock, match: _Match) -> None:
        match = match.only(
            arrays.dense_ranks(
                match.low * len(items.ids) + items.owners[match.suffixes]
            )[0]
        )
        for chunk in map(
            match.only, arrays.slices_by_size(match.high - match.low, _PAIRS_PER_BATCH)
        ):
            entry_indices, positions = self.shard.places(chunk)
            pairs = np.unique(
                self.shard.owners[positions] * len(items.ids)
                + items.owners[chunk.suffixes[entry_indices]]
            )
            doc_indices, item_indices = np.divmod(pairs, len(items.ids))
            for doc_index, item_id in zip(
                doc_indices.tolist(),
                items.ids.take(item_indices).to_pylist(),
                strict=True,
            ):
                self.item_ids[doc_index].add(item_id)
