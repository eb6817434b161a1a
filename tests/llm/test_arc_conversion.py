"""Tests for ARC to WARC conversion using hand-written ARC files. All sites and contents are synthetic."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from civitally.llm.arc import ArchiveError, read_arc
from civitally.llm.arc_conversion import convert_arc
from civitally.llm.warc import compress_record, parse_records, read_captures, read_warc
from tests.frames import assert_rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
LARGE = b"<p>" + "é".encode() * 498 + b"!"
SMALL = b"x" * 999
HEADER_LIKE_PAYLOAD = b"\n\nhttp://a.example/ 192.0.2.1 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\0\xff"


def version_1(url, date, content, kind=b"text/html", ip=b"192.0.2.7"):
    return b"%b %b %b %b %d\n%b\n" % (url, ip, date, kind, len(content), content)


def version_2(url, date, content, kind=b"text/html"):
    return b"%b 192.0.2.8 %b %b 200 fac069 - 0 b.arc %d\n%b\n" % (
        url,
        date,
        kind,
        len(content),
        content,
    )


FILEDESC_RECORD = version_1(
    b"filedesc://a.arc",
    b"19960923142103",
    b"1 0 Test\nURL IP-address\n",
    b"text/plain",
    b"0.0.0.0",
)
FIRST_FILE_RECORDS = [
    FILEDESC_RECORD,
    version_1(
        b"http://a.example/with space/\xc3\xa9",
        b"19961104142103",
        HTTP_HEADER + HEADER_LIKE_PAYLOAD,
        b"text/html; charset=x",
    ),
    version_1(b"http://a.example/late", b"200301020304", HTTP_HEADER + LARGE),
    version_1(b"http://a.example/small", b"19970101000000", HTTP_HEADER + SMALL),
    version_1(b"http://a.example/small", b"19970101000000", HTTP_HEADER + SMALL),
    version_1(b"dns:a.example", b"19970101000001", LARGE, b"text/dns", b"-"),
    version_1(b"http://a.example/nothing", b"19970101000002", b"", b"no-type"),
]
SECOND = [
    version_2(
        b"filedesc://b.arc",
        b"19960923142103",
        b"2 0 Test\nURL IP-address\n",
        b"text/plain",
    ),
    version_2(b"http://b.example/early", b"19990102030405", HTTP_HEADER + LARGE),
    version_2(b"http://b.example/tied", b"19990102030405", HTTP_HEADER + LARGE),
    version_2(b"http://b.example/empty", b"19990102030406", HTTP_HEADER),
    version_2(
        b"http://b.example/huge", b"19990102030407", HTTP_HEADER + LARGE * 10_000
    ),
]


@pytest.fixture
def legacy(tmp_path):
    folder = tmp_path / "old crawl"
    (folder / "1999").mkdir(parents=True)
    (folder / "a.arc").write_bytes(b"".join(FIRST_FILE_RECORDS))
    (folder / "1999" / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, SECOND)))
    return str(folder)


def read_folder_contents(folder):
    return {file.name: file.read_bytes() for file in Path(folder).iterdir()}


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, legacy, tmp_path):
    report = convert_arc(spark, legacy, str(tmp_path / "new"))
    assert sorted((row.records, row.revisits) for row in report.collect()) == [
        (5, 1),
        (7, 1),
    ]

    records = read_warc(spark, str(tmp_path / "new")).collect()
    assert len({record.record_id for record in records}) == len(
        FIRST_FILE_RECORDS + SECOND
    )
    captures = sorted(
        (r.target_uri, r.record_type, r.date, bytes(r.payload))
        for r in records
        if r.target_uri
    )
    assert captures == [
        ("dns:a.example", "resource", "1997-01-01T00:00:01Z", LARGE),
        ("http://a.example/late", "revisit", "2003-01-02T03:04:00Z", b""),
        ("http://a.example/nothing", "resource", "1997-01-01T00:00:02Z", b""),
        *[("http://a.example/small", "response", "1997-01-01T00:00:00Z", SMALL)] * 2,
        (
            "http://a.example/with%20space/%C3%A9",
            "response",
            "1996-11-04T14:21:03Z",
            HEADER_LIKE_PAYLOAD,
        ),
        ("http://b.example/early", "response", "1999-01-02T03:04:05Z", LARGE),
        ("http://b.example/empty", "response", "1999-01-02T03:04:06Z", b""),
        ("http://b.example/huge", "response", "1999-01-02T03:04:07Z", LARGE * 10_000),
        ("http://b.example/tied", "revisit", "1999-01-02T03:04:05Z", b""),
    ]
    (original,) = (
        record for record in records if record.target_uri == "http://b.example/early"
    )
    revisits = {
        (r.refers_to, r.payload_sha1, r.http_head)
        for r in records
        if r.record_type == "revisit"
    }
    assert revisits == {
        (original.record_id, hashlib.sha1(LARGE).hexdigest(), HTTP_HEADER.decode())
    }


def test_deduplication_matches_brute_force_on_random_crawls(spark, tmp_path):
    rng = random.Random(0)
    choices = [
        b"",
        SMALL,
        HEADER_LIKE_PAYLOAD,
        LARGE,
        LARGE,
        *(LARGE + b"%d" % n for n in range(40)),
    ]
    payloads = {
        f"http://a.example/{index:03}": rng.choice(choices) for index in range(200)
    }
    for index, (filedesc, make_record) in enumerate(
        [(FILEDESC_RECORD, version_1), (SECOND[0], version_2)] * 2
    ):
        records = (
            make_record(url.encode(), b"20000101000000", HTTP_HEADER + payloads[url])
            for url in list(payloads)[index::4]
        )
        (tmp_path / f"{index}.arc").write_bytes(filedesc + b"".join(records))
    convert_arc(spark, str(tmp_path), str(tmp_path / "new"), keep_least="url")

    def expected_row(url, payload):
        original = (
            min(other for other in payloads if payloads[other] == payload)
            if len(payload) >= 1000
            else url
        )
        reference = ("response", None) if original == url else ("revisit", original)
        return url, len(payload), hashlib.sha1(payload).hexdigest(), *reference

    assert_rows(
        read_captures(spark, str(tmp_path / "new"), "target_uri"),
        map(expected_row, payloads, payloads.values()),
    )


def test_output_is_deterministic_and_keep_least_selects_original(
    spark_at_scale, legacy, tmp_path
):
    for name in ("one", "two"):
        convert_arc(
            spark_at_scale,
            legacy,
            str(tmp_path / name),
            keep_least=F.when(F.col("url").endswith("late"), 0),
        )
    assert read_folder_contents(tmp_path / "one") == read_folder_contents(
        tmp_path / "two"
    )
    warc_bytes = b"".join(
        map(gzip.decompress, read_folder_contents(tmp_path / "one").values())
    )
    revisits = [
        fields
        for fields, _ in parse_records(io.BytesIO(warc_bytes))
        if fields["warc-type"] == "revisit"
    ]
    assert [fields["warc-refers-to-target-uri"] for fields in revisits] == [
        "http://a.example/late"
    ] * 2
    assert {
        (fields["warc-ip-address"], fields["arc-checksum"]) for fields in revisits
    } == {("192.0.2.8", "fac069")}


def test_empty_input_folder_produces_no_records(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "old"), str(tmp_path / "new")).collect() == []
    )
    assert read_warc(spark, str(tmp_path / "new")).collect() == []


# The remaining tests use intentionally corrupted archives.
@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (FIRST_FILE_RECORDS[1], "no version block"),
        (FILEDESC_RECORD + FIRST_FILE_RECORDS[2][:-20], "only .* are left"),
        (FILEDESC_RECORD + b"http://a.example/ no length\n", "doesn't end in a length"),
        (
            FILEDESC_RECORD + version_1(b"http://a.example/", b"19991340000000", b""),
            "impossible date",
        ),
        (SECOND[0] + FIRST_FILE_RECORDS[2], "isn't a header of version 2"),
    ],
    ids=["no version", "cut short", "no length", "bad date", "wrong version"],
)
def test_corrupt_archive_raises_archive_error(archive, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        list(read_arc(io.BytesIO(archive)))


def test_corrupt_file_is_named_in_error_and_no_output_is_written(
    spark, legacy, tmp_path
):
    Path(legacy, "cut.arc").write_bytes(b"".join(FIRST_FILE_RECORDS)[:300])
    with pytest.raises(PythonException, match="cut.arc is damaged"):
        convert_arc(spark, legacy, str(tmp_path / "new"))
    assert read_folder_contents(tmp_path / "new") == {}


def test_modified_block_fails_digest_check():
    record = gzip.decompress(compress_record({"WARC-Type": "resource"}, b"intact", 1))
    with pytest.raises(ArchiveError, match="digest"):
        list(parse_records(io.BytesIO(record.replace(b"intact", b"broken"))))
