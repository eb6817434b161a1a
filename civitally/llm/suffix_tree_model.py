"""Text scoring with a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Tokenization is defined in ``token_blocks``. A *context* is a sequence of tokens preceding a position; the first token
of a text is preceded by an end-of-text token.

The tree retains a context if it is frequent and its next-token distribution diverges from that of its suffix (the
context without its oldest token). Each token is predicted from the longest suffix of its history in the tree. The
empty context uses add-one smoothing, and every other context is interpolated with its suffix (Witten and Bell, 1991).

Only a bounded number of *hot* contexts are sent to every task, as ``Stems``; their next-token counts remain sharded.
All other contexts are unbounded in number and are sharded as ``Branches``. Each history is routed to the relevant
shard to find its longest matching context.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm import arrays
from civitally.llm.exchange import (
    map_each_message,
    map_by_receiver,
    replicate_shards,
    pack_state,
    filter_by_kind,
    pack_messages,
    unpack_messages,
    store,
)
from civitally.llm.suffix_tree_branches import REFINEMENT_DTYPE, Branches
from civitally.llm.suffix_tree_stems import (
    ROOT,
    Stems,
    StemShard,
    StemSizes,
    history_lengths,
)
from civitally.llm.token_blocks import (
    TokenBlocks,
    Vocabulary,
    unpack_selected_tokens,
    unpack_doc_ids,
    split_blocks,
    text_token_counts,
    unpack_tokens,
)
from civitally.operators.shaping import union_all

# Approximate upper bound on the number of hot contexts of each length.
MAX_STEMS = 2_000_000

_PREDICTION_DTYPE = np.dtype([("log", "f4"), ("count", "i8")])
_PROBABILITY_DTYPE = np.dtype([("chance", "f8")])
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SAMPLES_PER_STEM = 16


@dataclass(frozen=True)
class TreeSettings:
    """Pruning thresholds and partitioning settings for a suffix tree.

    A context of up to ``max_length`` tokens is retained, along with its suffixes, if it occurs at least ``min_count``
    times and diverges from its suffix by at least ``min_divergence`` nats. The Kullback-Leibler divergence uses a
    leave-one-out estimate, because with many rare words the plug-in estimate mistakes sampling noise for divergence.

    The remaining settings affect neither the model nor the scores. ``block_bytes`` is the amount of text per block or
    shard. A context is hot if it accounts for ``min_share`` of all tokens or one shard's worth of them, so no branch
    exceeds the size of a shard until there are more than ``MAX_STEMS`` shards. Lookup requests are several times larger
    than their texts, so blocks are scored in ``waves`` sequential passes, each of which materializes its scores and
    releases its shuffle data.
    """

    max_length: int = 4
    min_count: int = 5
    min_divergence: float = 0.05
    min_share: float = 1e-4
    block_bytes: int = 6 << 20
    waves: int = 3

    def __post_init__(self):
        if not 0 < self.min_share <= 1 or self.waves < 1:
            raise ValueError(
                "min_share must be above 0 and at most 1, and there must be at least one wave"
            )


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree. ``states`` maps each stem to its longest retained suffix; ``shards`` holds counts and branches."""

    vocabulary: Vocabulary
    sizes: StemSizes
    states: np.ndarray
    shards: DataFrame
    contexts_by_length: list[int]
    settings: TreeSettings

    @property
    def train_tokens(self) -> int:
        return int(self.sizes.totals[ROOT])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text: ``base_score`` uses only the empty context, and
        ``score`` uses the full tree. A null or empty text consists of just the end-of-text token. Every row is scored,
        regardless of its length or ``doc_id``, and other columns are ignored. Shards are replicated in proportion to
        the size of the corpus relative to the training data. The scores are materialized eagerly.
        """
        blocks = self.vocabulary.number(split_blocks(docs, self.settings.block_bytes))
        with blocks.stored:
            return self.score_blocks(blocks)

    def score_blocks(self, blocks: TokenBlocks) -> DataFrame:
        """Like ``score``, but for blocks already encoded with this model's vocabulary."""
        num_replicas = max(1, blocks.parts // self.vocabulary.shards)
        num_waves = self.settings.waves
        blocks_df = blocks.stored.frame.drop("chosen")
        id_in_wave = F.expr(f"int(receiver div {num_waves})")
        wave_dfs = (
            blocks_df.filter(F.col("receiver") % num_waves == n).withColumn(
                "receiver", id_in_wave
            )
            for n in range(num_waves)
        )
        return union_all(
            [
                store(
                    self._scores(wave_df, blocks.parts // num_waves, num_replicas)
                ).frame
                for wave_df in wave_dfs
            ]
        )

    def _scores(
        self, blocks_df: DataFrame, num_partitions: int, num_replicas: int
    ) -> DataFrame:
        sizes = self.sizes
        stems = self.sizes.stems
        states = self.states

        def build_requests(block_id: int, block: pa.Table) -> pa.Table:
            tokens = unpack_tokens(block, stems.width)
            nodes = stems.longest(tokens)
            requests = {
                "events": stems.events(tokens, states[nodes]),
                "histories": stems.histories(tokens, nodes),
            }
            return pa.concat_tables(
                pack_messages(
                    records,
                    shard_ids * num_replicas + block_id % num_replicas,
                    block_id,
                    kind,
                )
                for kind, (records, shard_ids, *_) in requests.items()
            )

        def handle_requests(replica_id: int, messages: pa.Table) -> pa.Table:
            shard = StemShard(
                sizes, unpack_messages(messages, stems.count_type, "counts")[0]
            )
            events, senders = unpack_messages(messages, stems.event_type, "events")
            fields = [
                np.log(shard.probabilities(events["token"], events["node"])),
                shard.token_counts(events["token"]),
            ]
            predictions = pack_messages(
                np.rec.fromarrays(fields, _PREDICTION_DTYPE),
                senders,
                replica_id,
                "events",
            )
            histories, senders = unpack_messages(
                messages, stems.history_type, "histories"
            )
            refinements = pack_messages(
                Branches.load(stems, messages).refinements(histories),
                senders,
                replica_id,
                "histories",
            )
            return pa.concat_tables([predictions, refinements])

        def aggregate_scores(_block_id: int, messages: pa.Table) -> pa.Table:
            tokens = unpack_tokens(messages, stems.width)
            nodes = stems.longest(tokens)
            text_lengths = text_token_counts(tokens)
            (_, _, event_indices), (branch_positions, _, _) = stems.events(
                tokens, states[nodes]
            ), stems.branching(tokens, nodes)
            predictions, _ = unpack_messages(messages, _PREDICTION_DTYPE, "events")
            refinements, _ = unpack_messages(messages, REFINEMENT_DTYPE, "histories")
            probs = np.exp(predictions["log"], dtype=float)[event_indices]
            branch_probs, backoff_weights = (
                np.exp(refinements[name], dtype=float)
                for name in REFINEMENT_DTYPE.names
            )
            probs[branch_positions] = (
                branch_probs + backoff_weights * probs[branch_positions]
            )
            terms = {
                "n_known": np.sign(predictions["count"])[event_indices],
                "base_score": np.log10(sizes.base_probability(predictions["count"]))[
                    event_indices
                ],
                "score": np.log10(probs),
            }
            sums = {
                name: np.add.reduceat(
                    term, arrays.lengths_to_offsets(text_lengths)[:-1]
                )
                for name, term in terms.items()
            }
            return pa.table(
                {"doc_id": unpack_doc_ids(messages), "n_tokens": text_lengths, **sums}
            )

        requests_df = map_each_message(blocks_df, "tokens", build_requests).union(
            replicate_shards(self.shards, num_replicas)
        )
        return map_by_receiver(
            map_by_receiver(
                requests_df, handle_requests, stems.shards * num_replicas
            ).union(blocks_df),
            aggregate_scores,
            num_partitions,
            _SCORE_SCHEMA,
        )


def fit_suffix_tree(docs: DataFrame, **settings: Any) -> SuffixTreeModel:
    """Fit a tree on every token of every row, including duplicate rows. ``settings`` are passed to ``TreeSettings``.

    A model fitted on an empty DataFrame assigns probability 1 to every text.
    """
    tree_settings = TreeSettings(**settings)
    vocabulary, blocks = Vocabulary.learn(split_blocks(docs, tree_settings.block_bytes))
    with blocks.stored:
        return _fit(vocabulary, blocks, tree_settings)


def fit_and_score(
    docs: DataFrame, train_on: Column, **settings: Any
) -> tuple[SuffixTreeModel, DataFrame]:
    """Fit a tree on the rows matching ``train_on`` and ``score`` all rows, reading each text only once."""
    tree_settings = TreeSettings(**settings)
    vocabulary, blocks = Vocabulary.learn(
        split_blocks(docs, tree_settings.block_bytes, train_on)
    )
    with blocks.stored:
        model = _fit(vocabulary, blocks, tree_settings)
        return model, model.score_blocks(blocks)


def _fit(
    vocabulary: Vocabulary, blocks: TokenBlocks, settings: TreeSettings
) -> SuffixTreeModel:
    max_length = settings.max_length
    min_count = settings.min_count
    min_divergence = settings.min_divergence
    min_share = max(min(settings.min_share, 1 / blocks.parts), 1 / MAX_STEMS)
    vocab_size = vocabulary.width
    stems = Stems.of(
        _sample_hot_contexts(blocks, vocab_size, max_length, min_share),
        vocab_size,
        blocks.parts,
        max_length,
    )
    with store(_grow_branches(blocks.stored.frame, stems, min_count)) as unpruned:
        sizes = _compute_stem_sizes(stems, unpruned.frame)
        shards_df = store(_prune_branches(unpruned.frame, sizes, min_divergence)).frame

    branch_stems, depths, context_counts = _branch_sizes(stems, shards_df)
    is_retained = (sizes.totals >= min_count) & (
        _compute_stem_gains(sizes, shards_df) >= min_divergence * sizes.totals
    )
    is_retained[branch_stems] = True
    states = (
        np.where(
            np.isin(stems.suffixes, stems.suffixes[:, is_retained]),
            stems.suffixes,
            ROOT,
        )
        .max(axis=0)
        .astype(int)
    )
    contexts_by_length = np.bincount(
        stems.lengths[np.unique(states)], minlength=max_length + 1
    )
    contexts_by_length += arrays.sum_by_group(
        stems.lengths[branch_stems] + depths + 1,
        context_counts,
        len(contexts_by_length),
    )
    return SuffixTreeModel(
        vocabulary,
        sizes,
        states,
        shards_df,
        np.trim_zeros(contexts_by_length).tolist(),
        settings,
    )


def _sample_hot_contexts(
    blocks: TokenBlocks, vocab_size: int, max_length: int, min_share: float
) -> Iterator[np.ndarray]:
    """Yield, for each length, the contexts that account for at least ``min_share`` of a sample of token positions.

    Sampling only determines where a context is counted. Every suffix of a hot context is also hot.
    """
    sample_rate = min(1.0, _SAMPLES_PER_STEM / min_share / max(blocks.tokens, 1))

    def sample_histories(block_id: int, block: pa.Table) -> pa.Table:
        tokens = unpack_tokens(block, vocab_size)
        positions = np.flatnonzero(
            np.random.default_rng(block_id).random(len(tokens)) < sample_rate
        )
        lengths = history_lengths(tokens, max_length)[positions]
        reversed_histories = tokens[
            arrays.expand_ranges(positions - 1, lengths, step=-1)
        ].astype(int)
        return pa.table(
            {
                "history": arrays.to_list_array(
                    arrays.lengths_to_offsets(lengths), reversed_histories
                )
            }
        )

    histories_df = map_each_message(
        blocks.stored.frame, "tokens", sample_histories, "history array<long>"
    )
    contexts_df = histories_df.selectExpr(
        "explode(transform(history, (_, at) -> slice(history, 1, at + 1))) AS context"
    )
    hot_contexts = (
        contexts_df.groupBy("context")
        .count()
        .filter(F.col("count") >= min_share * sample_rate * blocks.tokens)
        .toArrow()["context"]
    )
    for length in range(1, max_length + 1):
        yield pc.list_flatten(
            hot_contexts.filter(pc.equal(pc.list_value_length(hot_contexts), length))
        ).to_numpy().reshape(-1, length)


def _grow_branches(blocks_df: DataFrame, stems: Stems, min_count: int) -> DataFrame:
    """Build each shard's next-token counts for stems, its frequent branches, and the lookup requests for pruning."""

    def map_block(block_id: int, block: pa.Table) -> pa.Table:
        tokens = unpack_selected_tokens(block, stems.width)
        nodes = stems.longest(tokens)
        events, shard_ids, event_indices = stems.events(tokens, nodes)
        counts = np.rec.fromarrays(
            [events["token"], events["node"], np.bincount(event_indices)],
            stems.count_type,
        )
        histories = pack_messages(
            *stems.histories(tokens, nodes), block_id, "histories"
        )
        return pa.concat_tables(
            [pack_messages(counts, shard_ids, block_id, "counts"), histories]
        )

    def reduce_shard(shard_id: int, messages: pa.Table) -> pa.Table:
        counts = pack_state(
            stems.credited(unpack_messages(messages, stems.count_type, "counts")[0]),
            shard_id,
            "counts",
        )
        branches = Branches.grow(
            stems,
            unpack_messages(messages, stems.history_type, "histories")[0],
            min_count,
        )
        events, shard_ids, _ = stems.events(*branches.questions())
        return pa.concat_tables(
            [
                counts,
                *branches.stored(shard_id),
                pack_messages(events, shard_ids, shard_id, "events"),
            ]
        )

    return map_by_receiver(
        map_each_message(blocks_df, "tokens", map_block), reduce_shard, stems.shards
    )


def _prune_branches(
    unpruned_df: DataFrame, sizes: StemSizes, min_divergence: float
) -> DataFrame:
    """Return the shards with only the branches that meet the divergence threshold."""
    stems = sizes.stems

    def predict(shard_id: int, messages: pa.Table) -> pa.Table:
        events, senders = unpack_messages(messages, stems.event_type, "events")
        shard = StemShard(
            sizes, unpack_messages(messages, stems.count_type, "counts")[0]
        )
        return pack_messages(
            shard.probabilities(events["token"], events["node"], 1).view(
                _PROBABILITY_DTYPE
            ),
            senders,
            shard_id,
        )

    def prune_shard(shard_id: int, messages: pa.Table) -> pa.Table:
        branches, (responses, _) = Branches.load(stems, messages), unpack_messages(
            messages, _PROBABILITY_DTYPE
        )
        _, _, event_indices = stems.events(*branches.questions())
        return pa.concat_tables(
            branches.pruned(responses["chance"][event_indices], min_divergence).stored(
                shard_id
            )
        )

    responses_df = map_by_receiver(
        filter_by_kind(unpruned_df, "events", "counts"), predict, stems.shards
    )
    pruned_df = map_by_receiver(
        responses_df.union(filter_by_kind(unpruned_df, "contexts", "followers")),
        prune_shard,
        stems.shards,
    )
    return pruned_df.union(filter_by_kind(unpruned_df, "counts"))


def _branch_sizes(stems: Stems, shards_df: DataFrame) -> list[np.ndarray]:
    """Count branch contexts by stem and depth, returning parallel arrays of stems, depths and counts."""

    def count_contexts(_shard_id: int, messages: pa.Table) -> pa.Table:
        branches = Branches.load(stems, messages)
        contexts = pa.table(
            {
                "stem": branches.stem_numbers(),
                "depth": branches.contexts["depth"].astype(int),
            }
        )
        return contexts.group_by(["stem", "depth"], use_threads=False).aggregate(
            [([], "count_all")]
        )

    counts_df = map_each_message(
        shards_df, "contexts", count_contexts, "stem long, depth long, count_all long"
    )
    return [
        column.to_numpy()
        for column in counts_df.groupBy("stem", "depth")
        .sum("count_all")
        .toArrow()
        .columns
    ]


def _compute_stem_sizes(stems: Stems, shards_df: DataFrame) -> StemSizes:
    def compute_sizes(counts: np.ndarray) -> dict[str, np.ndarray]:
        is_salted = (counts["node"] == ROOT) & (
            stems.keys.get_indexer(counts["token"].astype(int)) >= 0
        )
        return {"total": counts["count"], "variety": (~is_salted).astype(np.int64)}

    totals, distinct_counts = _sum_by_stem(
        stems, shards_df, compute_sizes, "total long, variety long"
    )
    distinct_counts[ROOT] += np.count_nonzero(totals[stems.lengths == 1])
    return StemSizes(stems, totals, distinct_counts)


def _compute_stem_gains(sizes: StemSizes, shards_df: DataFrame) -> np.ndarray:
    """Return each stem's divergence from its suffix, multiplied by its occurrence count."""

    def compute_gains(counts: np.ndarray) -> dict[str, np.ndarray]:
        shard = StemShard(sizes, counts)
        tokens = counts["token"]
        nodes = counts["node"]
        ratios = shard.probabilities(tokens, nodes, 1) / shard.probabilities(
            tokens, sizes.stems.parents[nodes], 1
        )
        return {"gain": counts["count"] * np.log(ratios)}

    return _sum_by_stem(sizes.stems, shards_df, compute_gains, "gain double")[0]


def _sum_by_stem(
    stems: Stems,
    shards_df: DataFrame,
    compute_metrics: Callable[[np.ndarray], dict[str, np.ndarray]],
    metrics_schema: str,
) -> list[np.ndarray]:
    """Apply ``compute_metrics`` to each shard's counts and sum the resulting columns by stem across all shards."""

    def compute_partial_sums(_shard_id: int, messages: pa.Table) -> pa.Table:
        counts, _ = unpack_messages(messages, stems.count_type, "counts")
        first_indices, ranks = arrays.dense_ranks(counts["node"])
        sums = {
            name: arrays.sum_by_group(ranks, values, len(first_indices))
            for name, values in compute_metrics(counts).items()
        }
        return pa.table({"node": counts["node"][first_indices], **sums})

    partial_sums_df = map_each_message(
        shards_df, "counts", compute_partial_sums, f"node int, {metrics_schema}"
    )
    nodes, *sums = (
        partial_sums_df.groupBy("node")
        .sum(*partial_sums_df.columns[1:])
        .toArrow()
        .columns
    )
    return [
        arrays.sum_by_group(nodes.to_numpy(), values.to_numpy(), len(stems.keys))
        for values in sums
    ]
