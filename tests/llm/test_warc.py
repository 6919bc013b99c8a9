"""Tests for WARC processing. All records and pages are synthetic, including the malformed ones."""

import base64
import gzip
import hashlib
import json
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cytoweave.llm.html_text import decode_text, parse_html
from cytoweave.llm.warc import build_derivatives, read_warc, write_warc
from cytoweave.llm.warc_format import Message, decode_payload
from tests.llm.support import frame
from tests.support import collect_sorted_tuples

HTML_PAGE = """<!DOCTYPE html><title> A &amp;
 B </title><style>p {}</style><script>var end = "</p>";</script><!-- <p>note -->
<h1>Caf&eacute;</h1><P class="a>b">one <b>bold</b>   word, 1 < 2<br><a href='/x?a=1&amp;b=2'>link</a>"""


def make_warc_record(
    record_id,
    payload=b"<p>text",
    http_headers="Content-Type: text/html",
    warc_type="response",
    digest=None,
):
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"WARC-Target-URI: http://example.org/ü\r\nWARC-Block-Digest: {digest}\r\nWARC-Payload-Digest: md2:x\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def build_derivatives_from_records(spark, records):
    records_df = frame(spark, [(record,) for record in records], record="binary")
    return build_derivatives(records_df.withColumn("problem", lit("mine")))


def body(record):
    return Message.parse(record, "WARC").body.removesuffix(b"\r\n\r\n")


def test_parse_html_extracts_text_title_and_links():
    assert parse_html(HTML_PAGE) == (
        "Café\none bold word, 1 < 2\nlink",
        "A & B",
        ("/x?a=1&b=2",),
    )


@pytest.mark.parametrize(
    "unit", ["<", "<a ", "<p x='", "<!--", "<script>", "&#1", "9", '<a href="']
)
def test_long_malformed_markup_parses_in_linear_time(unit):
    assert parse_html("start &#" + unit * 200_000).text.startswith("start")


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.binary(),
    st.sampled_from(["utf-8", "utf-16", "latin-1", "nonsense", "hex", "idna"]),
)
def test_arbitrary_bytes_parse_without_error(payload, charset):
    parse_html(decode_text(payload, f"text/html; charset={charset}"))


# Synthetic pages whose declared charset is wrong or only a subset of the actual encoding.
@pytest.mark.parametrize(
    ("text", "used", "sent"),
    [
        ("“café” €5", "cp1252", "ISO-8859-1"),
        ("①番", "cp932", "Shift_JIS"),
        ("café", "utf-8-sig", "latin-1"),
        ("café", "utf-16", "utf-8"),
        ("<meta charset=koi8-r>да", "koi8-r", "unheard-of"),
        ("<meta charset=UTF-16>café", "utf-8", ""),
    ],
)
def test_mislabelled_charset_decoding_matches_browsers(text, used, sent):
    assert decode_text(text.encode(used), f"text/html; charset={sent}") == text


@pytest.mark.parametrize(
    "window_bits", [15, -15, 31], ids=["zlib header", "no header", "gzip header"]
)
def test_deflate_decoding_matches_browsers(window_bits):
    compressed = zlib.compress(HTML_PAGE.encode(), wbits=window_bits)
    assert (
        decode_payload(
            Message("HTTP/1.1 200 OK", [("Content-Encoding", "deflate")], compressed)
        )
        == HTML_PAGE.encode()
    )


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    source = make_warc_record(
        "<urn:x:1>",
        HTML_PAGE.encode(),
        "Content-Type: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c",
    )
    conversion, duplicate, metadata, _ = sorted(
        build_derivatives_from_records(spark, [source, source]).collect()
    )
    assert conversion == duplicate and conversion.record_id != metadata.record_id
    parsed_source = Message.parse(source, "WARC")
    for row in (conversion, metadata):
        record = Message.parse(row.record, "WARC")
        assert (record.get("WARC-Type"), record.get("WARC-Record-ID")) == row[
            :2
        ] and row.problem is None
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:x:1>"
        assert all(
            record.get(name) == parsed_source.get(name)
            for name in ("WARC-Date", "WARC-Target-URI")
        )
        assert (
            record.get("WARC-Source-Block-Digest")
            == row.source_digest
            == parsed_source.get("WARC-Block-Digest")
        )
        assert record.get("WARC-Source-Payload-Digest") == "md2:x"
        assert (
            record.get("WARC-Block-Digest")
            == "sha256:" + hashlib.sha256(body(row.record)).hexdigest()
        )
        assert (
            int(record.get("Content-Length"))
            == row.content_length
            == len(body(row.record))
        )
    assert (
        Message.parse(conversion.record, "WARC").get("WARC-Concurrent-To")
        == metadata.record_id
    )
    assert body(conversion.record).decode() == parse_html(HTML_PAGE).text
    metadata_body = json.loads(body(metadata.record))
    assert (
        metadata_body["warc_headers"] == list(map(list, parsed_source.fields))
        and metadata_body["title"] == "A & B"
    )
    assert metadata_body["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]


def test_derivatives_handle_encodings_and_malformed_records(spark):
    html_header = "Content-Type: text/html"
    compressed = gzip.compress(b"<p>packed")
    chunked = (
        b"3\r\n"
        + compressed[:3]
        + b"\r\n%x; note\r\n" % (len(compressed) - 3)
        + compressed[3:]
        + b"\r\n0\r\n\r\n"
    )
    cases = {
        "chunked": (
            (
                chunked,
                f"{html_header}\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip",
            ),
            "packed",
            None,
        ),
        "latin": ((b"<meta charset=latin-1>caf\xe9",), "café", None),
        "plain": (
            (b"a  <b>\r\n\r\nWARC/1.0", "Content-Type: text/plain"),
            "a  <b>\r\n\r\nWARC/1.0",
            None,
        ),
        "empty": ((b"",), "", None),
        "long": ((b"<p>word" * 300_000,), "\n".join(["word"] * 300_000), None),
        "image": ((b"\x89PNG", "Content-Type: image/png"), None, None),
        "corrupt": (
            (b"junk", f"{html_header}\r\nContent-Encoding: gzip"),
            None,
            "corrupt content encoding",
        ),
        "altered": (
            (b"x", html_header, "response", "sha1:AAAA"),
            "x",
            "wrong block digest",
        ),
    }
    unconvertible_records = [
        None,
        b"",
        make_warc_record("cut")[:-9],
        make_warc_record(""),
        make_warc_record("asked", warc_type="request"),
    ]
    rows = build_derivatives_from_records(
        spark,
        [make_warc_record(name, *args) for name, (args, *_) in cases.items()]
        + unconvertible_records,
    ).collect()
    texts = {
        row.refers_to: body(row.record).decode()
        for row in rows
        if row.warc_type == "conversion"
    }
    actual = {
        row.refers_to: (texts.get(row.refers_to), row.problem)
        for row in rows
        if row.warc_type == "metadata"
    }
    assert actual == {name: case[1:] for name, case in cases.items()}
    errors = sorted(row.problem for row in rows if row.record is None)
    assert errors == [
        "no WARC header",
        "no WARC header",
        "no record id",
        "truncated block",
    ]
    assert collect_sorted_tuples(build_derivatives_from_records(spark, [])) == []


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_byte_for_byte(spark, tmp_path, compression):
    records = [
        make_warc_record(str(i), bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n" * i)
        for i in range(5)
    ]
    records_df = frame(
        spark, [(record,) for record in [*records, None]], record="binary"
    ).coalesce(2)
    write_warc(records_df, str(tmp_path / "archive"), compression)
    assert [
        record
        for (record,) in collect_sorted_tuples(
            read_warc(spark, str(tmp_path / "archive")), "record"
        )
    ] == records


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["held whole", "streamed"])
def test_reader_resumes_after_invalid_bytes_and_reports_truncated_stream(
    spark, tmp_path, whole_file_bytes
):
    first = make_warc_record("1")
    second = make_warc_record("2")
    (tmp_path / "a.warc").write_bytes(first + b"junk\nmore junk\n" + second)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:40]
    )
    rows = [
        row[1:]
        for row in collect_sorted_tuples(
            read_warc(spark, str(tmp_path), whole_file_bytes)
        )
    ]
    assert rows == [
        (0, first),
        (len(first), None),
        (len(first) + 15, second),
        (0, first),
        (len(first), None),
    ]


def test_reader_streams_oversized_file_alongside_small_and_empty_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", 1000)
    assert collect_sorted_tuples(read_warc(session, str(tmp_path))) == []
    records = [make_warc_record(f"<urn:x:{i}>", bytes(range(256))) for i in range(300)]
    records_by_file = {
        "small.warc": records[:1],
        "large 100%.warc": records[1:],
        "empty.warc": [],
    }
    for name, file_records in records_by_file.items():
        (tmp_path / name).write_bytes(b"".join(file_records))
    actual = collect_sorted_tuples(
        read_warc(session, str(tmp_path), whole_file_bytes=1000), "file", "record"
    )
    assert actual == sorted(
        (f"file:{tmp_path / name}", record)
        for name, file_records in records_by_file.items()
        for record in file_records
    )
