"""Test that stored token ids match the reference tokenizer and files follow the Zstandard seekable format."""

import struct
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from civitally.llm.queries import BYTE_LEVEL_TOKENIZER_FILE, get_tokenizer_path
from civitally.llm.token_encoder import TokenEncoder
from civitally.llm.token_store import read_token_store, write_token_store
from tests.frames import frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *make_edge_case_rows(),
    *((n * 7 % 60, generate_text(n, 30)) for n in range(60)),
]
FRAGMENTS = [*"aZ9é×ß語 \n\t\r,.:)'<| \u0085 😀", "  ", "'s", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(get_tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def expected(vocabulary):
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in sorted_rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(sorted_rows, offsets, token_ids, strict=False)
    ]


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(
        with_conflicting_columns(documents(spark, ROWS)),
        str(path),
        vocabulary,
        2,
        file_bytes=60_000,
    )
    return path


def read(spark, path, doc_ids_df=None):
    rows = sorted(
        read_token_store(spark, str(path), doc_ids_df).collect(),
        key=lambda row: row.start,
    )
    return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_word_cache_does_not_change_token_ids(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, encoder.dtype).tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_round_trip_preserves_rows_and_offsets(spark, store, expected):
    assert len(list(store.glob("*.zst"))) > 2
    assert read(spark, store) == expected


def test_reads_only_requested_documents(either_spark, store, expected):
    doc_ids = [0, 1, 2, 31, 59, 59, 903, 2**63 - 1, 77, None]
    actual = read(
        either_spark,
        store,
        frame(either_spark, "doc_id long", *((doc_id,) for doc_id in doc_ids)),
    )
    assert actual == [row for row in expected if row[0] in doc_ids[:-1]]


def test_files_follow_zstandard_seekable_format(store, expected):
    streamed, decoded_frames = b"", []
    for data in (file.read_bytes() for file in sorted(store.glob("*.zst"))):
        streamed += (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        num_frames, descriptor, magic = struct.unpack("<IBI", data[-9:])
        seek_table = data[-17 - 12 * num_frames :]
        offset = 0
        assert (descriptor, magic, *struct.unpack("<II", seek_table[:8])) == (
            0x80,
            0x8F92EAB1,
            0x184D2A5E,
            len(seek_table) - 8,
        )
        for compressed_size, size, checksum in struct.iter_unpack(
            "<III", seek_table[8:-21]
        ):
            decoded_frames.append(
                zstandard.decompress(
                    data[offset : (offset := offset + compressed_size)]
                )
            )
            assert (
                len(decoded_frames[-1]),
                xxh64_intdigest(decoded_frames[-1]) % 2**32,
            ) == (size, checksum)
    assert decoded_frames == [np.array(ids, "<u2").tobytes() for *_, ids in expected]
    assert streamed == b"".join(decoded_frames)


def test_corrupt_frame_only_fails_reads_of_that_document(spark, vocabulary, tmp_path):
    write_token_store(
        documents(spark, [(1, generate_text(1, 50)), (2, "spared")]),
        str(tmp_path),
        vocabulary,
        2,
    )
    (file,) = tmp_path.glob("*.zst")
    # Corrupt one byte of the first document's frame.
    data = bytearray(file.read_bytes())
    data[40] ^= 1
    file.write_bytes(data)
    assert [
        row[0] for row in read(spark, tmp_path, frame(spark, "doc_id long", (2,)))
    ] == [2]
    with pytest.raises(PythonException, match="damaged in frame 0"):
        read(spark, tmp_path)


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, vocabulary, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), vocabulary, 2).collect()
        == []
    )
    assert read(spark, tmp_path) == []
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ROWS), str(tmp_path), vocabulary, 2)
