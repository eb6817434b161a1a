"""Turn raw documents into training tokens, removing toxic text, near-duplicates, repeated spans and benchmark leaks.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark``
tables. Every stage except the last preserves its input columns. Edge cases follow each stage's operator: null and empty
texts count as duplicates of each other, so one of them reaches the output, with no tokens. Deduplication of texts and
repeated rows keeps a single row, the one with the lowest id. No stage truncates long texts, extra columns pass through
unchanged regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.decontamination import remove_contaminated
from civitally.llm.merge_dropout import encode_pieces
from civitally.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path, toxicity_model
from civitally.llm.repeated_spans import remove_repeated_spans
from civitally.llm.simhash import drop_near_duplicates
from civitally.sources.catalog import read_table
from civitally.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents classified as more likely clean than toxic."""
    return toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of at least 50 bytes that occur in an earlier document, and recompute ``n_chars``."""
    trimmed = remove_repeated_spans(docs, min_bytes=50)
    return (
        trimmed.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else trimmed
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents with less than 5% overlap with the benchmark."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, with merge dropout."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece_encoding", as_piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared workspace and deleted once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = materialized.frame, materialized
    return docs
