"""Queries that run each operator with its standard parameters on a full table from a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.conversation_repair import repair_conversations, get_repaired_turns
from civitally.llm.decontamination import find_contamination
from civitally.llm.licenses import scan_licenses
from civitally.llm.merge_dropout import encode_pieces
from civitally.llm.pivot_search import build_pivot_index, quantize
from civitally.llm.repeated_spans import find_repeated_spans
from civitally.llm.simhash import find_near_duplicate_groups
from civitally.llm.source_divergence import audit_sources
from civitally.llm.source_mixing import cyclic_weights, plan_mix
from civitally.llm.suffix_tree_model import fit_and_score
from civitally.llm.token_store import read_token_store, write_token_store
from civitally.llm.toxicity import ToxicityModel, fit_toxicity
from civitally.sources.catalog import read_table
from civitally.workspace import create_scratch_folder

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def dropout_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE dropout, and whether they decode back to its text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL_FILE)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in spans of 50+ bytes repeated from earlier documents, and hash the rest."""
    return find_repeated_spans(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model, scores = fit_and_score(docs, train_on=~is_held_out)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words covered, items matched and longest match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "longest_match",
        "longest_match_at",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document's token ids through a scratch store and return their offset, count and checksum."""
    path = create_scratch_folder(spark, "tokens").path
    write_token_store(
        read_table(spark, data_dir, "documents"),
        path,
        get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE),
        end_id=2,
    )
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return build_pivot_index(vectors).top_k(vectors.filter("vec_id % 50 = 0"), k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component (Hamming distance <= 3)."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on four of five folds of the labels, holding out the fifth for evaluation."""
    return fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted class and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored_df = toxicity_model(spark, docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", predicted
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of each conversation after a minimum-cost structural repair."""
    return get_repaired_turns(
        repair_conversations(read_table(spark, data_dir, "conversations"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's allocation in a data mix of 1.5x the corpus size, with cyclic source weights 3, 1, 2."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs, cyclic_weights(docs, [3, 1, 2]), budgets=[1.5], max_epochs=2
    ).takings()


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word distribution divergences between same-language sources, and each one's 200 most distinctive words."""
    return audit_sources(read_table(spark, data_dir, "documents"))
