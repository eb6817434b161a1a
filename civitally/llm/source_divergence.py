"""Measure term distribution divergence between the sources of each language, and find their most distinctive terms.

*Terms* are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Each document shard is aggregated
map-side by sorting pointers to its terms. A run of equal terms gives the document frequency and per-source counts, so
a shard emits one row per language and term, regardless of frequency. Document text is never shuffled.

A *group* is a source within a language. For each of the language's V retained terms, its smoothed probability is the
fixed-point value ``p = 1 + floor(10**9 * (count + 1) / (N + V))``, where N is the sum of its counts. The same formula
applies to the language as a whole. Each term contributes ``floor((p - q)**2 / q)`` to the chi-square divergence of
``p`` from ``q``. All arithmetic is exact.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civitally.llm import arrays
from civitally.llm.texts import coalesce_text_batches
from civitally.llm.word_sort import WordPointers
from civitally.operators.joins import join_dimension
from civitally.workspace import materialize

PAIR, TERM = "pair", "term"

_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)
).lower()
_FINDINGS_SCHEMA = "lang string, source string, part string, item string, value long"


def count_terms(
    docs: DataFrame, min_documents: int = 3, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Count each ``term`` per ``lang``, keeping terms that occur in at least ``min_documents`` of the language's rows.

    The result has the document frequency in ``documents``, and a list of (``source``, ``count``) structs in ``counts``.

    Null texts, languages and sources are treated as empty strings. Every row is one document, regardless of ``doc_id``
    or text length. Other columns are ignored. ``shard_bytes`` bounds task memory and doesn't affect the result.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in coalesce_text_batches(batches, shard_bytes):
            yield from _count_shard(shard).to_batches(max_chunksize=1 << 16)

    df = _select_with_lang_and_source(
        docs, "binary(coalesce(string(text), '')) AS text"
    )
    per_source = (
        df.mapInArrow(
            count_partition,
            "lang string, term binary, documents int, sources array<string>, counts array<int>",
        )
        .repartition("lang", "term")
        .select(
            "lang",
            "term",
            "documents",
            "counts",
            F.posexplode("sources").alias("place", "source"),
        )
        .groupBy("lang", "term", "source")
        .agg(
            F.expr("sum(counts[place]) AS count"),
            F.expr("sum(if(place = 0, documents, 0)) AS documents"),
        )
    )
    return (
        per_source.groupBy("lang", "term")
        .agg(
            F.sum("documents").alias("documents"),
            F.collect_list(F.struct("source", "count")).alias("counts"),
        )
        .filter(F.col("documents") >= min_documents)
        .withColumn("term", F.col("term").cast("string"))
    )


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shard_bytes: int = 16 << 20,
    block_cells: int = 1 << 20,
) -> DataFrame:
    """Return pairwise divergences and the most distinctive terms for each ``lang`` and ``source``.

    Each row has ``part``, ``item``, ``value`` and ``rank`` (by value descending, then by item). Part 'pair' gives the
    divergence from every other source of the language, over all retained terms. Part 'term' gives the ``top_terms``
    overrepresented terms that contribute most to the source's divergence from the language as a whole.

    Input is handled as in ``count_terms``. Groups with no terms are still compared, all divergences are 0 for a
    language with no retained terms, and empty input gives an empty result. Terms are compared in blocks of about
    ``block_cells`` cells (terms times sources), which doesn't affect the result.
    """
    terms = materialize(
        count_terms(docs, min_documents, shard_bytes).drop("documents")
    ).frame
    counts = terms.select("lang", F.posexplode("counts")).selectExpr(
        "lang", "col.*", "if(pos = 0, 1L, 0L) AS terms"
    )
    groups = materialize(
        counts.unionByName(
            _select_with_lang_and_source(docs, "0L AS count", "0L AS terms")
        )
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"), F.sum("terms").alias("terms"))
    )
    languages = groups.frame.groupBy("lang").agg(
        F.expr(f"1 + sum(terms) * count(*) div {block_cells} AS blocks")
    )

    def assign_blocks(df: DataFrame, block_expr: str) -> DataFrame:
        return join_dimension(df, languages, "lang", groups.rows).selectExpr(
            *df.columns, f"{block_expr} AS block"
        )

    partials = (
        assign_blocks(terms, "pmod(xxhash64(term), blocks)")
        .groupBy("lang", "block")
        .cogroup(
            assign_blocks(groups.frame, "explode(sequence(0L, blocks - 1))").groupBy(
                "lang", "block"
            )
        )
        .applyInArrow(
            lambda block, sources: _compare_block(block, sources, top_terms),
            _FINDINGS_SCHEMA,
        )
    )
    totals = materialize(
        partials.groupBy("lang", "source", "part", "item").agg(
            F.sum("value").alias("value")
        )
    ).frame
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    pair_scores, term_scores = (
        totals.filter(F.col("part") == part).withColumn("rank", rank)
        for part in (PAIR, TERM)
    )
    return pair_scores.unionByName(term_scores.filter(F.col("rank") <= top_terms))


def _select_with_lang_and_source(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.selectExpr(
        "coalesce(string(lang), '') AS lang",
        "coalesce(string(source), '') AS source",
        *columns,
    )


def _count_shard(shard: pa.Table) -> pa.Table:
    """Compute the document frequency and per-source counts of each language's terms in one shard.

    Documents are sorted by language and source first. Each run of equal terms preserves that order, so the counts
    follow from where the document or source changes within the run.
    """
    shard = shard.sort_by([("lang", "ascending"), ("source", "ascending")])
    langs, sources = (shard[name].combine_chunks() for name in ("lang", "source"))
    lang_codes, source_codes = (
        labels.dictionary_encode().indices.to_numpy() for labels in (langs, sources)
    )
    pointers = WordPointers.over(
        shard["text"].cast(pa.large_binary()).combine_chunks(), _CASE_FOLD_TABLE
    )
    lang_starts = np.flatnonzero(arrays.run_start_mask(lang_codes))
    words, is_run_start = pointers.sort(
        pointers.offsets[np.append(lang_starts, len(shard))]
    )

    doc_indices = np.repeat(
        np.arange(len(shard), dtype=np.int32), np.diff(pointers.offsets)
    )[words]
    run_offsets = np.append(np.flatnonzero(is_run_start), len(words))
    doc_starts = np.flatnonzero(is_run_start | arrays.run_start_mask(doc_indices))
    source_starts = np.flatnonzero(
        is_run_start | arrays.run_start_mask(source_codes[doc_indices])
    )
    list_offsets = np.searchsorted(source_starts, run_offsets)
    return pa.table(
        {
            "lang": langs.take(doc_indices[run_offsets[:-1]]),
            "term": pointers.spelled(words[run_offsets[:-1]]).cast(pa.binary()),
            "documents": np.diff(np.searchsorted(doc_starts, run_offsets)).astype(
                np.int32
            ),
            "sources": arrays.to_list_array(
                list_offsets, sources.take(doc_indices[source_starts])
            ),
            "counts": arrays.to_list_array(
                list_offsets, np.diff(source_starts, append=len(words)).astype(np.int32)
            ),
        }
    )


def _compare_block(block: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """Return one term block's partial divergence for each pair of ``groups``, and each group's top terms in it."""
    block = block.sort_by("term")
    sources = groups["source"].combine_chunks()
    count_lists = block["counts"].combine_chunks()
    counts = np.zeros((len(groups), len(block)), np.int64)
    entries = count_lists.flatten()
    source_indices = pc.index_in(entries.field("source"), sources).to_numpy()
    counts[source_indices, pc.list_parent_indices(count_lists).to_numpy()] = (
        entries.field("count").to_numpy()
    )

    totals = groups["total"].to_numpy()
    vocab_size = pc.sum(groups["terms"]).as_py()
    source_probs = term_shares(counts, totals[:, None] + vocab_size)
    lang_probs = term_shares(counts.sum(axis=0), totals.sum() + vocab_size)

    def make_table(
        group: int, part: str, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        labels = {
            "lang": groups["lang"][group],
            "source": sources[group],
            "part": pa.scalar(part),
        }
        label_columns = {
            name: pa.repeat(label, len(items)) for name, label in labels.items()
        }
        return pa.table(label_columns | {"item": items, "value": values})

    tables = []
    for group, probs in enumerate(source_probs):
        others = np.delete(np.arange(len(groups)), group)
        tables.append(
            make_table(
                group,
                PAIR,
                sources.take(others),
                _chi_square_terms(probs, source_probs).sum(axis=1)[others],
            )
        )
        overrepresented = np.flatnonzero((counts[group] > 0) & (probs > lang_probs))
        values = _chi_square_terms(probs[overrepresented], lang_probs[overrepresented])
        top_indices = np.argsort(-values, kind="stable")[:top_terms]
        tables.append(
            make_table(
                group,
                TERM,
                block["term"].take(overrepresented[top_indices]),
                values[top_indices],
            )
        )
    return pa.concat_tables(tables).combine_chunks()


def term_shares(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Compute the probabilities ``p`` by base-1000 long division, since ``counts * 10**9`` may overflow 64 bits."""
    quotients, remainders = 0, counts + 1
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, denominators)
        quotients = quotients * 1000 + digits
    return quotients + 1


def _chi_square_terms(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.square(observed - expected) // expected
