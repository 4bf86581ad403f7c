"""Tests for WARC round trips and capture assembly. All archives and URLs are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, lit

from tallyloom.llm import queries, warc
from tallyloom.llm.tables import PAGES
from tallyloom.operators import joins
from tests.llm.support import EDGE_CASE_TEXTS, read_table_rows, write_corpus
from tests.support import assert_same_rows, create_df

FAKE_RECORD_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4


def make_warc_record(record_type, record_id, *headers, block=b""):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_with_digests_and_revisit_records(spark, sample_dir, tmp_path):
    bodies = [*EDGE_CASE_TEXTS, "é" * 50, "x" * 99, FAKE_RECORD_HEADERS] * 3
    pages = [
        (5000 - i, [None, "http://a.example/\r\nX: é"][i % 2], body)
        for i, body in enumerate(bodies)
    ]
    pages += [
        (None, "no id", "é" * 50),
        pages[0],
        pages[8],
        *read_table_rows(sample_dir, "pages"),
    ]
    expected = []
    for page_id, _, body in pages:
        payload = (body or "").encode()
        original_id = min(
            other_id
            for other_id, _, other_body in pages
            if other_body == body and other_id is not None
        )
        type_and_reference = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    result_df = queries.archived_pages(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(result_df.select(result_df.columns[:5]), expected)


def test_payload_bytes_round_trip_across_files_without_broadcast_joins(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    bodies = [*EDGE_CASE_TEXTS, FAKE_RECORD_HEADERS] * 2
    archive_dir = tmp_path / "a crawl"
    pages = [(i, f"https://a.example/{i}?q#top", body) for i, body in enumerate(bodies)]
    pages_df = create_df(spark, PAGES, pages).withColumns(
        {"digest": lit(1), "payload": lit(2)}
    )
    warc.write_archives(pages_df.coalesce(1), str(archive_dir), archive_bytes=2000)
    assert len(files := list(archive_dir.iterdir())) > 3
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n") for path in files
    )
    captures_df = warc.resolve_revisits(
        warc.assemble_captures(
            warc.read_archives(warc.list_archives(spark, str(archive_dir)))
        )
    )
    assert_same_rows(
        captures_df.select(
            "url",
            "request.http_head",
            coalesce("original.response.payload", "response.payload"),
        ),
        [
            (
                url,
                f"GET /{page_id}?q HTTP/1.1\r\nHost: a.example",
                (body or "").encode(),
            )
            for page_id, url, body in pages
        ],
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def test_resolves_concurrent_to_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    content_type_header = "Content-Type: application/warc-fields"
    (tmp_path / "one.warc").write_bytes(
        make_warc_record("warcinfo", "info")
        + make_warc_record("response", "a")
        + make_warc_record(
            "response",
            "b",
            "WARC-Concurrent-To: <b-request>",
            "WARC-Concurrent-To: <b-2>",
        )
        + make_warc_record("revisit", "lonely", "WARC-Refers-To: <elsewhere>")
    )
    second_archive = (
        make_warc_record("request", "a-request", "WARC-Concurrent-To: <a>")
        + make_warc_record(
            "metadata",
            "a-1",
            "WARC-Concurrent-To: <a-request>",
            content_type_header,
            block=b"Via: one\r\n two\r\nvia: 3\r\n",
        )
        + make_warc_record("request", "b-request")
        + make_warc_record("metadata", "b-1", "WARC-Concurrent-To: <b-request>")
        + make_warc_record("metadata", "b-2", "WARC-Concurrent-To: <b>")
        + make_warc_record("request", "unanswered", "WARC-Concurrent-To: <missing>")
    )
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(second_archive))
    captures = sorted(
        warc.assemble_captures(
            warc.read_archives(warc.list_archives(spark, str(tmp_path)))
        ).collect()
    )
    assert [
        (
            c.capture_id,
            c.request and c.request.record_id,
            [m.record_id for m in c.metadata],
        )
        for c in captures
    ] == [
        ("<a>", "<a-request>", ["<a-1>"]),
        ("<b>", "<b-request>", ["<b-1>", "<b-2>"]),
        ("<lonely>", None, []),
    ]
    assert captures[0].metadata[0].fields == {"via": "one two\n3"}


@pytest.mark.parametrize(
    "content",
    [
        pytest.param(
            make_warc_record("response", "a", block=b"cut off")[:-8], id="cut off"
        ),
        pytest.param(
            make_warc_record(
                "response", "a", "WARC-Payload-Digest: sha256:" + "0" * 64
            ),
            id="wrong digest",
        ),
    ],
)
def test_corrupt_archive_raises_error_with_file_name(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PySparkException, match="cannot read .*damaged.warc"):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()
