"""Texts materialized as blocks of token IDs, with a sharded vocabulary that no single task has to load in full.

Tokens are ASCII-lowercased words delimited by ASCII whitespace, plus one ``END`` per text. Words are identified by
64-bit hashes. Each vocabulary shard assigns IDs in descending order of frequency, and IDs are interleaved across
shards, so frequent words get small IDs. Each text is tokenized once, in the task that reads it, and is never shuffled.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import count
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from civitally.llm import exchange
from civitally.llm.arrays import configure_allocator
from civitally.llm.exchange import (
    MESSAGE_SCHEMA,
    map_each_message,
    map_by_receiver,
    replicate_shards,
    pack_state,
    filter_by_kind,
    pack_messages,
    unpack_messages,
    store,
)
from civitally.llm.texts import Words, to_text_rows, coalesce_text_batches
from civitally.workspace import Materialized, materialize

UNKNOWN, END = 0, 1

_FIRST_WORD_ID = 2
_DOCUMENT_DTYPE = np.dtype([("doc_id", "i8"), ("is_null", "?"), ("is_chosen", "?")])
_WORD_DTYPE = np.dtype([("hash", "u8"), ("count", "i4")])
_HASH_DTYPE = np.dtype([("hash", "u8")])
_LOCAL_ID_DTYPE = np.dtype([("number", "i4")])
_TOKEN_ID_DTYPE = np.dtype([("number", "i8")])


def token_id_dtype(vocab_size: int) -> str:
    """Return the narrower of int32 and int64 that can hold token IDs below ``vocab_size``."""
    return "i4" if vocab_size <= 2**31 else "i8"


def unpack_tokens(block: pa.Table, vocab_size: int) -> np.ndarray:
    """Return the concatenated token IDs of all texts in an encoded block."""
    return unpack_messages(
        block, np.dtype([("number", token_id_dtype(vocab_size))]), "tokens"
    )[0]["number"]


def unpack_selected_tokens(block: pa.Table, vocab_size: int) -> np.ndarray:
    """Like ``unpack_tokens``, but only for texts flagged in the ``chosen`` column."""
    tokens = unpack_tokens(block, vocab_size)
    return tokens[
        np.repeat(
            block["chosen"][0].values.to_numpy(zero_copy_only=False),
            text_token_counts(tokens),
        )
    ]


def text_token_counts(tokens: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(tokens == END), prepend=-1)


def unpack_doc_ids(block: pa.Table) -> pa.Array:
    documents, _ = unpack_messages(block, _DOCUMENT_DTYPE, "documents")
    return pa.array(documents["doc_id"].copy(), mask=documents["is_null"].copy())


@dataclass(frozen=True)
class TokenBlocks:
    """Blocks stored as 'documents' and 'tokens' messages. ``parts`` is the partition count for the corpus."""

    stored: Materialized
    parts: int
    tokens: int


def split_blocks(
    docs: DataFrame, block_bytes: int, condition: Column | None = None
) -> TokenBlocks:
    """Tokenize documents into blocks, flagging the documents that match ``condition`` (by default, all of them).

    Until a vocabulary encodes them, a block's tokens are indices into its local 'words', which are sorted by hash.
    """

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        configure_allocator()
        for index, table in enumerate(coalesce_text_batches(batches, block_bytes)):
            words = Words.split(table["text"].to_pylist())
            doc_ids = table["doc_id"]
            hashes = np.fromiter(
                map(xxh3_64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
                np.uint64,
            )
            order = np.argsort(hashes)
            local_ids = np.empty(len(hashes), np.int32)
            local_ids[order] = np.arange(len(order))
            doc_columns = (
                doc_ids.fill_null(0),
                doc_ids.is_null(),
                table["chosen"].fill_null(False),
            )
            records_by_kind = {
                "documents": np.rec.fromarrays(
                    [column.to_numpy() for column in doc_columns], _DOCUMENT_DTYPE
                ),
                "words": np.rec.fromarrays(
                    [hashes[order], np.bincount(words.ids)[order]], _WORD_DTYPE
                ),
                "tokens": np.insert(
                    local_ids[words.ids], words.offsets[1:], len(order)
                ).view(_LOCAL_ID_DTYPE),
            }
            block = pa.concat_tables(
                pack_state(records, index, kind)
                for kind, records in records_by_kind.items()
            )
            for name, size in (
                ("bytes", table.nbytes),
                ("tokens", len(records_by_kind["tokens"])),
            ):
                block = block.append_column(name, pa.array([size, 0, 0][: len(block)]))
            yield from block.to_batches()

    text_df = to_text_rows(docs, chosen=F.lit(True) if condition is None else condition)
    tokenized_df = text_df.mapInArrow(
        tokenize_partition, f"{MESSAGE_SCHEMA}, bytes long, tokens long"
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in ("bytes", "tokens")}
    stored = store(
        tokenized_df.withColumn("task", F.spark_partition_id()),
        **totals,
        tasks=F.max("task") + 1,
    )
    # Blocks are partitioned by ID modulo the partition count; a prime stride spreads each task's blocks out.
    stride = next(
        n
        for n in count((stored.measures["tasks"] or 0) + 10)
        if all(n % d for d in range(2, isqrt(n) + 1))
    )
    block_id = F.col("receiver") * stride + F.col("task")
    messages_df = stored.frame.withColumn("receiver", block_id).drop(
        "bytes", "tokens", "task"
    )
    num_partitions = exchange.choose_partition_count(
        docs.sparkSession, stored.measures["bytes"], block_bytes
    )
    return TokenBlocks(
        replace(stored, frame=messages_df), num_partitions, stored.measures["tokens"]
    )


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes, held in ``stored`` and split into ``shards`` shards. Every token ID is below ``width``."""

    stored: DataFrame
    shards: int
    width: int

    @classmethod
    def learn(cls, blocks: TokenBlocks) -> tuple["Vocabulary", TokenBlocks]:
        """Build a vocabulary from ``split_blocks`` output and return it with the blocks encoded as by ``number``."""
        num_shards = blocks.parts

        def emit_word_counts(block_id: int, block: pa.Table) -> pa.Table:
            words, _ = unpack_messages(block, _WORD_DTYPE, "words")
            return pack_messages(
                words, _shard_by_hash(words["hash"], num_shards), block_id
            )

        def assign_token_ids(shard_id: int, messages: pa.Table) -> pa.Table:
            words, senders = unpack_messages(messages, _WORD_DTYPE)
            codes, hashes = pd.factorize(np.ascontiguousarray(words["hash"]))
            frequency_order = np.argsort(
                -np.bincount(codes, words["count"]), kind="stable"
            )
            token_ids = (
                _FIRST_WORD_ID + np.argsort(frequency_order) * num_shards + shard_id
            )[codes]
            tables = pack_state(
                hashes[frequency_order].view(_HASH_DTYPE), shard_id, "vocabulary"
            ), pack_messages(token_ids.view(_TOKEN_ID_DTYPE), senders, shard_id)
            return pa.concat_tables(
                table.append_column("size", pa.repeat(len(hashes), len(table)))
                for table in tables
            )

        ranked_df = map_by_receiver(
            map_each_message(blocks.stored.frame, "words", emit_word_counts),
            assign_token_ids,
            num_shards,
            f"{MESSAGE_SCHEMA}, size long",
        )
        with store(ranked_df, largest=F.zeroifnull(F.max("size"))) as stored:
            messages_df = stored.frame.drop("size")
            vocab_size = _FIRST_WORD_ID + stored.measures["largest"] * num_shards
            vocabulary = cls(
                materialize(filter_by_kind(messages_df, "vocabulary")).frame,
                num_shards,
                vocab_size,
            )
            return vocabulary, _remap_token_ids(
                blocks, filter_by_kind(messages_df, ""), vocab_size
            )

    def number(self, blocks: TokenBlocks) -> TokenBlocks:
        """Encode each word as its token ID or ``UNKNOWN``, materialize the result, and delete the input blocks."""
        num_shards = self.shards
        num_replicas = max(1, blocks.parts // self.shards)

        def build_requests(block_id: int, block: pa.Table) -> pa.Table:
            hashes = unpack_messages(block, _WORD_DTYPE, "words")[0]["hash"].copy()
            return pack_messages(
                hashes.view(_HASH_DTYPE),
                _shard_by_hash(hashes, num_shards) * num_replicas
                + block_id % num_replicas,
                block_id,
            )

        def lookup_token_ids(replica_id: int, messages: pa.Table) -> pa.Table:
            (requests, senders), (vocab_entries, _) = unpack_messages(
                messages, _HASH_DTYPE
            ), unpack_messages(messages, _HASH_DTYPE, "vocabulary")
            ranks = pd.Index(vocab_entries["hash"]).get_indexer(requests["hash"])
            token_ids = np.where(
                ranks < 0,
                UNKNOWN,
                _FIRST_WORD_ID + ranks * num_shards + replica_id // num_replicas,
            )
            return pack_messages(token_ids.view(_TOKEN_ID_DTYPE), senders, replica_id)

        requests_df = map_each_message(
            blocks.stored.frame, "words", build_requests
        ).union(replicate_shards(self.stored, num_replicas))
        return _remap_token_ids(
            blocks,
            map_by_receiver(requests_df, lookup_token_ids, num_shards * num_replicas),
            self.width,
        )


def _remap_token_ids(
    blocks: TokenBlocks, responses_df: DataFrame, vocab_size: int
) -> TokenBlocks:
    def remap_block(block_id: int, messages: pa.Table) -> pa.Table:
        token_ids = np.append(
            unpack_messages(messages, _TOKEN_ID_DTYPE)[0]["number"], END
        ).astype([("number", token_id_dtype(vocab_size))])
        tokens = pack_state(
            token_ids.take(
                unpack_messages(messages, _LOCAL_ID_DTYPE, "tokens")[0]["number"]
            ),
            block_id,
            "tokens",
        )
        documents, _ = unpack_messages(messages, _DOCUMENT_DTYPE, "documents")
        selection_mask = pa.array(
            [None, documents["is_chosen"].copy()], pa.list_(pa.bool_())
        )
        return pa.concat_tables(
            [pack_state(documents, block_id, "documents"), tokens]
        ).append_column("chosen", selection_mask)

    with blocks.stored as unencoded:
        messages_df = responses_df.union(
            filter_by_kind(unencoded.frame, "documents", "tokens")
        )
        encoded_df = map_by_receiver(
            messages_df,
            remap_block,
            blocks.parts,
            f"{MESSAGE_SCHEMA}, chosen array<boolean>",
        )
        return replace(blocks, stored=store(encoded_df))


def _shard_by_hash(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, preserving hash order for any number of shards."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).view(np.int64)
