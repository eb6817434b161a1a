"""Test the NumPy helpers that run on executors against simple reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import arrays
from civitally.llm.difference_cover import build_suffix_array
from civitally.llm.exchange import pack_messages, unpack_messages
from civitally.llm.storage import create_file, share
from civitally.llm.texts import Words

property_test_settings = settings(max_examples=200, deadline=None, database=None)


@property_test_settings
@given(st.lists(st.integers(1, 3), max_size=80), st.sampled_from([1, 2**29]))
def test_suffix_array_sorts_every_suffix(symbols, factor):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64) * factor).tolist() == expected


@property_test_settings
@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_argsort_is_stable(keys):
    assert arrays.stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@property_test_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 8))))
def test_merge_spans_returns_contiguous_covered_ranges(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    covered = "".join(
        "x" if any(0 <= pos - start < length for start, length in spans) else " "
        for pos in range(50)
    )
    merged = zip(*arrays.merge_spans(starts, starts + lengths), strict=True)
    assert list(merged) == [match.span() for match in re.finditer("x+", covered)]


@property_test_settings
@given(st.lists(st.text("aB É\t\n\x0b\x1c\0").map(str.encode), max_size=5))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.split(texts)
    actual = arrays.to_list_array(words.offsets, words.vocabulary.take(words.ids))
    assert actual.to_pylist() == [text.lower().split() for text in texts]


def test_pack_and_unpack_messages_round_trip():
    dtype = np.dtype([("hash", "u8"), ("count", "i4"), ("text", "u1", (3,))])
    records = np.array(
        [(2**64 - 1, -5, b"abc"[0]), (7, 0, 0), (7, 2**31 - 1, 255)], dtype
    )
    messages = pack_messages(records, np.array([4, 4, 9]), sender=3)
    received, senders = unpack_messages(messages, dtype)
    assert messages["receiver"].to_pylist() == [4, 9]
    assert received.tobytes() == records.tobytes() and senders.tolist() == [3, 3, 3]


def test_unpack_orders_records_by_sender_for_any_message_size():
    dtype = np.dtype([("count", "i8"), ("text", "u1", (3,))])
    rng = np.random.default_rng(0)
    num_partitions = 60
    sent = [
        (
            np.frombuffer(rng.bytes(2200), dtype),
            np.sort(rng.integers(num_partitions, size=200)),
        )
        for _ in range(num_partitions)
    ]
    packed = [
        pack_messages(*batch, sender, kind)
        for sender, batch in enumerate(sent)
        for kind in ("wanted", "other")
    ]
    messages = pa.concat_tables(reversed(packed))
    for receiver in range(num_partitions + 1):
        records, senders = unpack_messages(
            messages.filter(pc.equal(messages["receiver"], receiver)), dtype, "wanted"
        )
        expected = [batch[receivers == receiver] for batch, receivers in sent]
        assert records.tobytes() == np.concatenate(expected).tobytes()
        assert senders.tolist() == [
            sender for sender, batch in enumerate(expected) for _ in batch
        ]


@property_test_settings
@given(
    st.sets(st.integers(0, 30) | st.integers(0, 2**63 - 1)),
    st.lists(st.integers(0, 30)),
)
def test_lookup_sorted_returns_key_indices(keys, lookup_keys):
    indices = arrays.lookup_sorted(
        np.array(sorted(keys), np.int64), np.array(lookup_keys, np.int64)
    )
    assert indices.tolist() == [
        sorted(keys).index(key) if key in keys else -1 for key in lookup_keys
    ]


def test_create_file_writes_atomically(tmp_path):
    target = tmp_path / "new folder" / "100%.bin"
    with create_file(f"file:{target}") as out:
        out.write(b"whole")
        assert not target.exists()
    assert [file.read_bytes() for file in target.parent.iterdir()] == [b"whole"]


def test_share_limits_rows_per_block(spark):
    blocks = share(spark.range(0, 100, numPartitions=7), block_rows=30)
    for _ in range(2):
        assert max(map(len, blocks)) <= 30
        assert sorted(
            row_id for block in blocks for row_id in block["id"].to_pylist()
        ) == list(range(100))
