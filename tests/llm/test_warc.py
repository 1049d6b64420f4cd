"""Test WARC round trips and error handling for deliberately corrupted archives."""

import base64
import gzip
import io
import random
from hashlib import sha1, sha256
from pathlib import Path

import pytest

from lakelore.llm import jobs
from lakelore.llm.warc import build_page_index, read_warc, write_warc
from lakelore.llm.warc_records import encode_record, read_records
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, create_dataframe, to_tuples

PAGE_SCHEMA = "page_id long, url string, html string, digest string"
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"good")


def read(data, max_record_bytes=2**24):
    return [
        (r.payload, r.error) for r in read_records(io.BytesIO(data), max_record_bytes)
    ]


def corrupt_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(sha1(payload).digest()).decode()


def test_records_are_length_delimited_and_readable_by_offset():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        random.Random(0).randbytes(200_000),
        bytes(2**22),
    ]
    data = b"".join(
        encode_record({"WARC-Type": "resource"}, block) for block in blocks * 2
    )
    records = list(read_records(io.BytesIO(data), 2**24))
    assert [(r.payload, r.error) for r in records] == [
        (block, None) for block in blocks * 2
    ]
    assert all(
        read(data[record.offset :])[0][0] == record.payload for record in records
    )


@pytest.mark.parametrize(
    "damaged, error",
    [
        (corrupt_record(b"good", b"evil"), "wrong block digest"),
        (
            corrupt_record(b"Content-Length: 4", b"Content-Length: 3"),
            "wrong Content-Length",
        ),
        (
            corrupt_record(b"Content-Length: 4", b"Content-Length: x"),
            "wrong Content-Length",
        ),
        (corrupt_record(b"sha1:", b"crc:"), "unknown block digest algorithm"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"good"),
            "wrong payload digest",
        ),
        (encode_record({}, bytes(5000)), "record too large"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (VALID_RECORD[:-8] + bytes(8), "corrupt gzip member"),
        (b"junk\x1f\x8b\x08\xffjunk", "corrupt gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    assert [
        actual for _, actual in read(VALID_RECORD + damaged + VALID_RECORD, 1000)
    ] == [None, error, None]


def test_truncated_archive_ends_with_error():
    assert read(VALID_RECORD + VALID_RECORD[:-9]) == [
        (b"good", None),
        (None, "truncated gzip member"),
    ]
    assert read(b"") == []


def test_parses_folded_headers_and_sha256_digests():
    header = "WARC/1.0\r\nwarc-type: response\r\nNote: one\r\n\ttwo\r\ncontent-type: application/http"
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    header += f"\r\nWARC-Payload-Digest: SHA-256:{sha256(b'body').hexdigest()}"
    raw_record = (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    (record,) = read_records(io.BytesIO(gzip.compress(raw_record)), 1000)
    assert (record.payload, record.error, record.headers["note"]) == (
        b"body",
        None,
        "one two",
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    long_page = generate_text(1, 40_000)
    output_dir = str(tmp_path / "with space%20")
    responses = [
        (50, "http://a.example/\r\nWARC-Type: x", "hot 😀"),
        (61, None, ""),
        (62, "http://b.example/é", long_page),
        (None, "http://c.example/", "\r\n\r\n"),
        (63, "http://d.example/", "twice"),
    ]
    revisits = {(n, f"http://a.example/{n}", "hot 😀"): 50 for n in [None, *range(20)]}
    revisits |= {(60, "", None): 61, (63, "http://d.example/", "twice"): 63}
    pages_df = create_dataframe(
        spark, PAGE_SCHEMA, [(*row, "extra") for row in [*responses, *revisits]]
    )

    files_df = write_warc(pages_df, output_dir, file_bytes=100_000)
    assert sum(count for _, count in to_tuples(files_df)) == pages_df.count()
    assert len(list(Path(output_dir).iterdir())) == files_df.count() > 1
    records_df = read_warc(spark, output_dir, streamed=True)
    assert_same_rows(
        records_df.where("record_type = 'response'").select("payload"),
        [(html.encode(),) for *_, html in responses],
    )
    assert_same_rows(
        build_page_index(read_warc(spark, output_dir)).drop("url"),
        [
            (row[0], *payload_length_and_digest(row[2]), "response", None, None)
            for row in responses
        ]
        + [
            (row[0], *payload_length_and_digest(row[2]), "revisit", refers_to, None)
            for row, refers_to in revisits.items()
        ],
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, out):
    rows = [
        (n, "http://a.example/", html, None) for n, html in enumerate(["ab", "abc"] * 2)
    ]
    write_warc(create_dataframe(spark, PAGE_SCHEMA, rows), out, min_revisit_bytes=3)
    index_df = build_page_index(read_warc(spark, out))
    assert dict(to_tuples(index_df.select("page_id", "refers_to"))) == {
        0: None,
        1: 3,
        2: None,
        3: None,
    }


def test_empty_input_returns_empty_index(spark, out):
    assert write_warc(create_dataframe(spark, PAGE_SCHEMA, []), out).isEmpty()
    assert build_page_index(read_warc(spark, out)).isEmpty()


def test_job_indexes_every_page(spark, sample):
    pages = sample.rows("FROM pages ORDER BY page_id")
    last_id_by_html = {page["html"] or "": page["page_id"] for page in pages}
    expected = []
    for page in pages:
        response_id = last_id_by_html[page["html"] or ""]
        type_and_ref = (
            ("response", None)
            if response_id == page["page_id"]
            else ("revisit", response_id)
        )
        expected.append(
            (
                page["page_id"],
                *payload_length_and_digest(page["html"]),
                *type_and_ref,
                page["url"],
                None,
            )
        )
    assert_same_rows(jobs.archive_pages(spark, sample.path), expected)
