"""End-to-end tests for the built-in queries and the corpus pipeline."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from civitally.llm import queries
from civitally.llm.__main__ import main
from civitally.llm.merge_dropout import decode_pieces
from civitally.sources.catalog import read_table, table_path
from tests.bare_executors import run_without_the_package
from tests.comparison import assert_matches_sql
from tests.frames import assert_rows, frame
from tests.llm.corpus import documents, generate_text

ALL_QUERIES_SCRIPT = """
import inspect

import corpus_pipeline
from civitally.llm import queries
from civitally.session import run_together

functions = [function for _, function in inspect.getmembers(queries, inspect.isfunction)]
runs = [run for run in functions if list(inspect.signature(run).parameters) == ["spark", "data_dir"]]
runs.append(corpus_pipeline.run)
assert len(runs) == 13 and all(run_together(spark, *(lambda run=run: run(spark, data_dir).collect() for run in runs)))
"""


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_bytes,
        queries.benchmark_overlap,
        queries.nearest_embeddings,
        queries.source_divergences,
    ],
)
def test_query_matches_reference_sql(spark, small_dir, query):
    sql = (
        Path(queries.__file__)
        .with_name(f"{query.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    assert_matches_sql(query(spark, small_dir).toArrow(), sql, small_dir)


def test_stored_token_ids_match_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER_FILE)
    )
    expected = []
    offset = 0
    for row in (
        pq.read_table(table_path(small_dir, "documents")).sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows(queries.stored_token_ids(spark, small_dir), expected)


def test_models_meet_quality_thresholds_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rate_by_label[1] >= 0.8 and flag_rate_by_label[0] <= 0.02
    likelihoods_df = queries.text_likelihoods(spark, data_dir).filter("held_out")
    assert likelihoods_df.selectExpr("sum(score) > sum(base_score)").first()[0]


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(
        [
            "document_licenses",
            "--source",
            small_dir,
            "--output",
            str(tmp_path / "licenses"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "licenses")).count()
        == read_table(spark, small_dir, "documents").count()
    )


def test_queries_run_without_package_installed_on_executors(small_dir, tmp_path):
    run_without_the_package(ALL_QUERIES_SCRIPT, small_dir, tmp_path)


def run_and_decode_pipeline(spark, data_dir, rows, benchmark):
    extra_columns = {
        "n_chars": F.length("text").cast("long"),
        "score": F.lit(None).cast("int"),
        "row": F.lit("clash"),
    }
    tables = {
        "documents": documents(spark, rows).withColumns(extra_columns),
        "labels": frame(spark, "doc_id long, toxic int"),
        "benchmark": frame(spark, "item_id long, text string", *enumerate(benchmark)),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return decode_pieces(
        corpus_pipeline.run(spark, str(data_dir)),
        queries.get_tokenizer_path(queries.PIECE_MODEL_FILE),
    )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    original = generate_text(1, 400_000)
    passage = generate_text(2, 60)
    question = generate_text(3, 30)
    null_id_text = generate_text(4, 50)
    rows = [
        # The insult is synthetic test data.
        (1, f"You are an idiot. {passage}"),
        (2, original),
        (2, original),
        (3, f"{original} again"),
        (4, f"{generate_text(5, 300)}<{passage}>"),
        (5, f"{generate_text(6, 300)}({passage})"),
        (6, f"Question: {question}"),
        (7, None),
        (8, ""),
        (None, null_id_text),
    ]
    expected = [
        (2, original),
        rows[4],
        (5, f"{generate_text(6, 300)}()"),
        (7, ""),
        (None, null_id_text),
    ]
    assert_rows(run_and_decode_pipeline(spark, tmp_path, rows, [question]), expected)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert run_and_decode_pipeline(spark, tmp_path, [], []).collect() == []
