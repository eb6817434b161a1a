"""Test BPE-dropout encoding against SentencePiece and a reference implementation, and check decoding round trips."""

from collections import Counter

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm.arrays import splitmix64
from civitally.llm.merge_dropout import PieceModel, decode_pieces, encode_pieces
from civitally.llm.queries import PIECE_MODEL_FILE, get_tokenizer_path
from tests.frames import assert_rows, frame, get_query_plan, rows_of
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TEXTS = [
    generate_text(0, 60),
    "Hello,   world!\r\n\tinternationalization 12345 😀",
    " ",
    "ab" * 70 + " " * 90 + "=" * 80,
]


@pytest.fixture(scope="module")
def model_file():
    return get_tokenizer_path(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel(model_file)


def encode(model, texts, dropout, seed=0):
    return model.encode(
        [text.encode() for text in texts], np.arange(len(texts)), dropout, seed
    ).to_pylist()


def reference_bpe_dropout(processor, text, doc_id, dropout, seed):
    """Encode with BPE-dropout, recomputing the merge candidates for the whole text after every merge."""
    doc_key = splitmix64(
        splitmix64(np.array([doc_id + 1], np.uint64)) + np.uint64(seed)
    )
    symbols = list(enumerate("▁" + text.replace(" ", "▁")))
    while True:
        candidates = []
        for index, ((position, left), (_, right)) in enumerate(
            zip(symbols, symbols[1:], strict=False)
        ):
            piece = processor.piece_to_id(left + right)
            random_value = (
                splitmix64(
                    doc_key + np.uint64(position * (processor.vocab_size() + 2) + piece)
                )[0]
                / 2**64
            )
            if not processor.is_unknown(piece) and random_value >= dropout:
                candidates.append(
                    (-processor.get_score(piece), index, (position, left + right))
                )
        if not candidates:
            break
        _, index, merged = min(candidates)
        symbols[index : index + 2] = [merged]
    symbol_pieces = (
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


def test_ids_match_sentencepiece_without_dropout(model, library):
    texts = [
        *TEXTS,
        *(
            text.replace("▁", "")
            for _, text in make_edge_case_rows()
            if text is not None
        ),
    ]
    assert encode(model, texts, 0) == library.encode(texts)


@pytest.mark.parametrize("dropout", [0.1, 0.5, 1.0])
def test_dropout_matches_reference(model, library, dropout):
    expected = [
        reference_bpe_dropout(library, text, doc_id, dropout, 7)
        for doc_id, text in enumerate(TEXTS)
    ]
    assert encode(model, TEXTS, dropout, seed=7) == expected


def test_segmentation_varies_by_seed_document_and_occurrence(model, library):
    text = " ".join(["internationalization"] * 200)
    first, second = encode(model, [text, text], 0.1)
    assert first != second and first != encode(model, [text], 0.1, seed=1)[0]
    assert len(set("|".join(library.id_to_piece(first)).split("▁"))) > 10
    assert library.decode(first) == text
    lengths = [len(encode(model, [text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]
    assert lengths == sorted(set(lengths)) and lengths[-1] == len(text) + 1


@settings(max_examples=100, deadline=None, database=None)
@given(texts=st.lists(st.binary() | st.text().map(str.encode), min_size=1, max_size=4))
def test_arbitrary_bytes_round_trip(model, texts):
    assert (
        model.decode(model.encode(texts, np.arange(len(texts)), 0.3, 1)).to_pylist()
        == texts
    )


def test_edge_case_rows_round_trip_regardless_of_partitioning(spark, model_file):
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model_file
    )
    assert_rows(
        decode_pieces(encoded_df, model_file),
        [(doc_id, text or "") for doc_id, text in make_edge_case_rows()],
    )
    summary_exprs = ["doc_id", "hash(ids)", "lossless AND n_tokens = size(ids)"]
    actual = rows_of(encoded_df.selectExpr(*summary_exprs))
    assert actual == rows_of(
        encode_pieces(
            documents(spark, make_edge_case_rows(), 1), model_file
        ).selectExpr(*summary_exprs)
    )
    assert Counter(is_valid for _, _, is_valid in actual.elements()) == {
        True: len(make_edge_case_rows())
    }


def test_decodes_null_to_null_and_control_ids_to_empty_string(spark, model_file):
    encoded_df = frame(spark, "doc_id long, ids array<int>", (1, None), (2, [1, 2]))
    assert_rows(decode_pieces(encoded_df, model_file), [(1, None), (2, "")])


def test_encodes_empty_input_without_shuffle(spark, model_file):
    encoded_df = encode_pieces(frame(spark, "doc_id long, text string"), model_file)
    assert encoded_df.collect() == [] and "Exchange" not in get_query_plan(encoded_df)
