"""Document toxicity scoring based on abusive clauses, with a lexicon, costs and weights learned from labels.

A document's *evidence* is the total weight of the clauses matched by ``toxicity_grammar``. Its score is a logistic
function of the evidence and the evidence per hundred words, so the degree of length normalization is learned from the
labels.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from civitally.llm.texts import (
    map_texts,
    restore_original_rows,
    iter_shingles,
    split_text_batches,
    to_text_rows,
)
from civitally.llm.toxicity_grammar import (
    STEM_LENGTHS,
    MarkCosts,
    Grammar,
    iter_text_chunks,
    prefix_stems,
    distinct_words,
)
from civitally.llm.toxicity_words import ENGLISH_ROLES
from civitally.operators.skew import coalesce_for_row_count
from civitally.workspace import materialize

_CLAUSES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "weight": pa.float64(),
        }
    )
)
_COUNTING_BATCH_BYTES = 8 << 20
_NEW_TERMS_PER_EXAMPLE = 50
_FEATURE_EXPRS = ("1d", "log1p(evidence)", "log1p(evidence / hundreds)")
# Lower bound on the word count used for length normalization.
_MIN_WORDS = 25
_MAX_FITTING_STEPS = 200

# Priors: weights under which one direct insult makes a text toxic, the standard deviation of those weights, and the
# pseudo-count of toxic documents (with no clean ones) given to each listed slur.
_PRIOR_WEIGHTS = (-3.0, 6.0, 1.0)
_PRIOR_SPREAD = 3.0
_PRIOR_SIGHTINGS = 4
# Relative standard deviation of the prior on the costs, so a mark with few examples stays near its initial cost.
_COST_PRIOR_SPREAD = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    grammar: Grammar
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, matched ``clauses`` (start, end, kind, weight), and ``score`` from 0 to 1.

        The score depends only on the full text, so duplicate rows and null ids need no special handling. A null or
        empty text gets the same score as any other text with no matches. No shuffle is required.
        """
        return self._scored(to_text_rows(docs)).select("doc_id", "clauses", "score")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, with all columns unchanged."""
        return restore_original_rows(
            self._scored(to_text_rows(docs, carry=True)).filter(
                F.col("score") < threshold
            ),
            docs,
        )

    def _scored(self, text_df: DataFrame) -> DataFrame:
        log_odds = sum(
            weight * F.expr(feature)
            for weight, feature in zip(self.weights, _FEATURE_EXPRS, strict=True)
        )
        return _with_evidence(text_df, self.grammar).withColumn(
            "score", 1 / (1 + F.exp(-log_odds))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    roles: Mapping[str, str] = ENGLISH_ROLES,
    costs: MarkCosts = MarkCosts(),
) -> ToxicityModel:
    """Learn additional slurs (in any language), the ``costs`` and the weights from ``labels`` (``doc_id``, ``toxic``).

    At most ``max_rows`` labeled documents are sampled, by a hash of their id. Labels other than 0 and 1 are ignored,
    and a document is toxic if any of its labels is 1. With no labels, the lexicon has only the words in ``roles``.
    """
    valid_labels_df = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .filter("toxic IN (0, 1)")
        .dropna()
    )
    sampled_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    with (
        materialize(
            to_text_rows(docs).join(F.broadcast(sampled_labels_df), "doc_id")
        ) as sample,
        materialize(
            coalesce_for_row_count(_deduplicate_examples(sample.frame), sample.rows)
        ) as deduped_ids,
    ):
        examples_df = sample.frame.join(
            F.broadcast(deduped_ids.frame), "doc_id", "left_semi"
        )
        term_counts_df = coalesce_for_row_count(
            _count_term_occurrences(examples_df),
            deduped_ids.rows * _NEW_TERMS_PER_EXAMPLE,
        )
        learned_terms, strength_overrides = _learn_slurs(term_counts_df, roles)
        evidence_table = (
            _with_evidence_by_marks(
                examples_df, Grammar(learned_terms, roles, costs, strength_overrides)
            )
            .toArrow()
            .sort_by("doc_id")
        )
    weights, costs = _fit_scale_and_costs(evidence_table, costs)
    return ToxicityModel(
        Grammar(learned_terms, roles, costs, strength_overrides), weights
    )


def _decode_texts(batch: pa.RecordBatch) -> list[str]:
    return [text.decode(errors="replace") for text in batch["text"].to_pylist()]


def _word_count_in_hundreds(text: str) -> float:
    return (
        max(sum(len(chunk.split()) for chunk in iter_text_chunks(text)), _MIN_WORDS)
        / 100
    )


def _with_evidence(text_df: DataFrame, grammar: Grammar) -> DataFrame:
    def compute_evidence(batch: pa.RecordBatch) -> list:
        texts = _decode_texts(batch)
        get_fields = itemgetter("start", "end", "kind", "weight")
        clauses = [list(map(get_fields, grammar.matches(text))) for text in texts]
        evidence = [
            math.fsum(weight for *_, weight in doc_clauses) for doc_clauses in clauses
        ]
        return [
            pa.array(clauses, _CLAUSES_TYPE),
            evidence,
            list(map(_word_count_in_hundreds, texts)),
        ]

    clauses_ddl = (
        "clauses array<struct<start: long, end: long, kind: string, weight: double>>"
    )
    return map_texts(
        text_df, compute_evidence, f"{clauses_ddl}, evidence double, hundreds double"
    )


def _with_evidence_by_marks(text_df: DataFrame, grammar: Grammar) -> DataFrame:
    """Add each text's evidence, grouped by the ``marks`` of its parses (a bitmask with one bit per cost)."""

    def sum_weights_by_marks(text: str) -> list[tuple[int, float]]:
        weights = Counter()
        for head, weight in (
            parse
            for clause in grammar.matches(text)
            for parse in clause["readings"].items()
        ):
            weights[
                sum(1 << MarkCosts._fields.index(mark) for mark in head.marks)
            ] += weight
        return list(weights.items())

    def compute_evidence(batch: pa.RecordBatch) -> list:
        texts = _decode_texts(batch)
        arrow_type = pa.list_(pa.struct({"marks": pa.int64(), "weight": pa.float64()}))
        return [
            pa.array(map(sum_weights_by_marks, texts), arrow_type),
            list(map(_word_count_in_hundreds, texts)),
        ]

    return map_texts(
        text_df,
        compute_evidence,
        "readings array<struct<marks: long, weight: double>>, hundreds double",
    )


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each example that shares none of its three smallest shingle hashes with an earlier one.

    Without deduplication, every rare word in a frequently copied toxic text would be learned as a slur.
    """

    def compute_min_hashes(batch: pa.RecordBatch) -> list:
        hash_sets = (
            set(map(xxh3_64_hexdigest, iter_shingles(text, 5))) or {""}
            for text in batch["text"].to_pylist()
        )
        return [[heapq.nsmallest(3, doc_hashes) for doc_hashes in hash_sets]]

    hashes_df = map_texts(
        sample_df, compute_min_hashes, "hashes array<string>"
    ).withColumn("hash", F.explode("hashes"))
    first_seen_df = hashes_df.groupBy("hash").agg(
        F.expr("min(doc_id) AS doc_id"), F.expr("min_by(size(hashes), doc_id) AS own")
    )
    return (
        first_seen_df.groupBy("doc_id", "own")
        .count()
        .filter("count >= own")
        .select("doc_id")
    )


def _learn_slurs(
    term_counts_df: DataFrame, roles: Mapping[str, str]
) -> tuple[dict[str, float], dict[str, float]]:
    """Return the terms associated with toxicity and the listed slurs, each mapped to its smoothed toxic rate.

    A term is learned if most of its occurrences are toxic and its likelihood ratio is significant after correcting for
    the number of terms tested. Listed adjectives are specified in advance, so they skip the significance test.
    """
    listed_slurs, adjectives = (
        roles.get(role, "").split() for role in ("slur", "adjective")
    )
    totals = {"toxic": F.sum("toxic"), "all": F.expr("sum(toxic + clean)")}
    with materialize(term_counts_df.filter("toxic + clean > 1"), **totals) as terms:
        base_rate = ((terms.measures["toxic"] or 0) + 1) / (
            (terms.measures["all"] or 0) + 2
        )
        toxic_rate = F.expr("(toxic + 0.5d) / (toxic + clean + 1)")
        log_ratio = F.col("toxic") * F.log(toxic_rate / base_rate) + F.col(
            "clean"
        ) * F.log((1 - toxic_rate) / (1 - base_rate))
        is_significant = (log_ratio > math.log(terms.rows + 1)) | F.col("term").isin(
            adjectives
        )
        significant_df = terms.frame.filter("recurs AND toxic > clean").filter(
            is_significant
        )
        candidates = significant_df.select(
            "term", "toxic", "clean", toxic_rate
        ).collect()
        posterior_rate = F.expr(
            f"(toxic + {_PRIOR_SIGHTINGS}) / (toxic + clean + {_PRIOR_SIGHTINGS})"
        )
        slur_rates = dict(
            terms.frame.filter(F.col("term").isin(listed_slurs))
            .select("term", posterior_rate)
            .collect()
        )
    overbroad_stems = _find_overbroad_stems(
        {term: toxic - clean for term, toxic, clean, _ in candidates}
    )
    return {
        term: rate for term, _, _, rate in candidates if term not in overbroad_stems
    }, slur_rates


def _find_overbroad_stems(net_toxic_counts: Mapping[str, int]) -> set[str]:
    """Return the stems whose net toxic count is fully explained by one longer term, e.g. ``path*`` by "pathetic"."""
    return {
        stem
        for term in net_toxic_counts
        for stem in prefix_stems(term.removesuffix("*"))
        if stem != term
        and stem in net_toxic_counts
        and net_toxic_counts[stem] <= net_toxic_counts[term]
    }


def _count_term_occurrences(examples_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples containing each ``term``. A stem's counts sum those of its words."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _COUNTING_BATCH_BYTES):
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                _decode_texts(batch), batch["toxic"].to_pylist(), strict=True
            ):
                counts_by_label[label].update(distinct_words(text))
            for label, word_counts in enumerate(counts_by_label):
                counts = np.fromiter(word_counts.values(), np.int64)
                columns = {"word": pa.array(list(word_counts), pa.string())}
                yield pa.record_batch(
                    columns | {"toxic": counts * label, "clean": counts * (1 - label)}
                )

    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    words_df = (
        examples_df.mapInArrow(count_words, "word string, toxic long, clean long")
        .groupBy("word")
        .agg(*sums)
    )
    stems = (
        F.expr(f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    terms_df = words_df.withColumn(
        "term", F.explode(F.array_compact(F.array("word", *stems)))
    )
    return terms_df.groupBy("term").agg(*sums, (F.max("toxic") > 1).alias("recurs"))


def _fit_scale_and_costs(
    examples: pa.Table, costs: MarkCosts
) -> tuple[tuple[float, ...], MarkCosts]:
    """Return the maximum a posteriori weights and costs, using Gauss-Newton with step halving.

    Each cost is parameterized as the log of its ratio to the initial cost, which keeps it positive.
    """
    toxic = examples["toxic"].to_numpy()
    hundreds = examples["hundreds"].to_numpy()
    parses = examples["readings"].combine_chunks()
    initial_costs = np.array(costs)
    n_weights = len(_PRIOR_WEIGHTS)
    example_indices, (marks, weights) = pc.list_parent_indices(parses).to_numpy(), map(
        np.asarray, parses.flatten().flatten()
    )
    has_mark = marks[:, None] >> np.arange(len(initial_costs)) & 1
    prior = np.append(_PRIOR_WEIGHTS, np.zeros(len(initial_costs)))
    precision = (
        np.append(
            np.full(n_weights, _PRIOR_SPREAD),
            np.full(len(initial_costs), _COST_PRIOR_SPREAD),
        )
        ** -2.0
    )

    def compute_logits(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's log-odds and their Jacobian with respect to the parameters."""
        current_costs = initial_costs * np.exp(params[n_weights:])
        parse_weights = weights * np.exp(has_mark @ (initial_costs - current_costs))
        evidence, *mark_terms = (
            np.bincount(example_indices, parse_weights * factor, len(toxic))
            for factor in (1, *(has_mark * current_costs).T)
        )
        features = np.column_stack(
            [np.ones(len(toxic)), np.log1p(evidence), np.log1p(evidence / hundreds)]
        )
        evidence_grad = params[1] / (1 + evidence) + params[2] / (hundreds + evidence)
        return features @ params[:n_weights], np.column_stack(
            [features, *(-evidence_grad * term for term in mark_terms)]
        )

    def loss(params: np.ndarray) -> float:
        return (
            np.logaddexp(0, (1 - 2 * toxic) * compute_logits(params)[0]).sum()
            + precision @ np.square(params - prior) / 2
        )

    params = prior
    for _ in range(_MAX_FITTING_STEPS):
        logits, jacobian = compute_logits(params)
        probs = (1 + np.tanh(logits / 2)) / 2
        hessian = (jacobian.T * probs * (1 - probs)) @ jacobian + np.diag(precision)
        step = np.linalg.solve(
            hessian, jacobian.T @ (probs - toxic) + precision * (params - prior)
        )
        while loss(params - step) > loss(params):
            step /= 2
        params = params - step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(params[:n_weights].tolist()), MarkCosts(
        *(initial_costs * np.exp(params[n_weights:])).tolist()
    )
