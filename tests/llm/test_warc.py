"""Test WARC reading and writing using synthetic archives and simulated corruption."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from datetime import datetime, timezone
from pathlib import Path

import pytest

from stocklens.llm.task_files import create_file
from stocklens.llm.warc import (
    list_archives,
    read_archives,
    read_records,
    write_archives,
)
from tests.llm.corpus import prose
from tests.support import create_df

CAPTURE_TIME = datetime(2024, 10, 15, tzinfo=timezone.utc)
SCHEMA = "page_id long, url string, html string, key long, payload long"


def make_warc_record(block: bytes, *fields: str, length: int | None = None) -> bytes:
    length_field = f"content-length: {len(block) if length is None else length}"
    header = "\r\n".join(
        ["WARC/1.0", "WARC-Type: resource", *fields, length_field, "", ""]
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", mtime=0)


def read(*members: bytes) -> list[dict]:
    return list(read_records(io.BytesIO(b"".join(members))))


def test_records_are_framed_by_length_and_located_by_offset():
    blocks = [
        b"",
        b"a\r\n\r\nWARC/1.0\r\n\r\n",
        random.Random(1).randbytes(3_000_000),
        bytes(5_000_000),
    ]
    members = [
        make_warc_record(block, "WARC-Target-URI:", "  folded") for block in blocks
    ]
    records = read(*members)
    assert [r["payload"] for r in records] == blocks and {
        r["url"] for r in records
    } == {"folded"}
    assert [r["offset"] for r in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]
    assert not any("problem" in r for r in records) and read() == []


def test_digests_are_verified():
    valid_digest = hashlib.sha256(b"body").hexdigest()
    content_type = "Content-Type: application/http"
    records = read(
        make_warc_record(b"body", f"WARC-Block-Digest: SHA-256:{valid_digest}"),
        make_warc_record(
            b"HTTP/1.1 200 OK\r\n\r\nbody",
            content_type,
            f"WARC-Payload-Digest: sha256:{valid_digest}",
        ),
        make_warc_record(b"bodY", f"WARC-Block-Digest: sha256:{valid_digest}"),
        make_warc_record(b"bodY", f"WARC-Payload-Digest: sha1:{'A' * 32}"),
    )
    errors = [r.get("problem") for r in records]
    assert errors == [
        None,
        None,
        "the block digest differs",
        "the payload digest differs",
    ]


@pytest.mark.parametrize(
    "damaged",
    [
        make_warc_record(b"too short", length=10**15),
        make_warc_record(b"too long", length=2),
        make_warc_record(b"x" * 500)[:-20],
        make_warc_record(b"checksum")[:-8] + bytes(8),
        gzip.compress(b"no header at all"),
        b"not gzip \x1f\x8b\x08 either",
    ],
    ids=["short", "long", "cut", "checksum", "header", "junk"],
)
def test_corrupt_record_is_reported_once_without_losing_valid_records(damaged):
    first = make_warc_record(b"first")
    last = make_warc_record(b"last")
    records = read(first, damaged, last, damaged)
    assert [r.get("payload") for r in records] == [b"first", None, b"last", None]
    assert (
        records[1]["problem"]
        and records[3]["problem"]
        and records[1]["offset"] == len(first)
    )


def test_round_trip_with_revisits_and_edge_case_rows(huge, tmp_path):
    duplicate_html = "é" * 500
    short_html = "x" * 999
    long_html = prose(random.Random(2), 300_000)
    rows = [
        (i, f"http://a.example/{i}", duplicate_html) for i in (*range(20), 19, None)
    ]
    rows += [
        (30, "u", short_html),
        (31, "u", short_html),
        (32, None, None),
        (33, "a b\r\nX: é", ""),
        (34, "u", long_html),
    ]
    pages = create_df(huge, SCHEMA, [(*row, 0, 0) for row in rows])
    files = write_archives(pages, str(tmp_path), CAPTURE_TIME, file_bytes=1500)
    records = read_archives(files.union(files)).collect()
    assert len(records) == len(rows) and not any(r.problem for r in records)
    by_page = {r.page_id: r for r in records}
    for page_id, _, html in rows:
        record = by_page[page_id]
        payload = (html or "").encode()
        assert (record.payload_bytes, record.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        if page_id in range(19):
            assert (record.record_type, record.refers_to_page_id, record.payload) == (
                "revisit",
                19,
                None,
            )
            assert record.refers_to == by_page[19].record_id
        else:
            assert (record.record_type, record.refers_to_page_id, record.payload) == (
                "response",
                None,
                payload,
            )
    assert (by_page[32].url, by_page[33].url) == (
        "about:blank",
        "a%20b%0D%0AX:%20%C3%A9",
    )
    listed_records = read_archives(
        list_archives(huge, str(tmp_path)), with_payload=False
    ).collect()
    assert sorted(r.record_id for r in listed_records) == sorted(
        r.record_id for r in records
    )
    content = Path(by_page[34].path.removeprefix("file:")).read_bytes()[
        by_page[34].offset :
    ]
    assert gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages, str(tmp_path), CAPTURE_TIME)


def test_failed_task_leaves_no_partial_archive(tmp_path):
    path = tmp_path / "part.warc.gz"
    with pytest.raises(InterruptedError), create_file(str(path)) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    with create_file(str(path)) as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_empty_table(spark, tmp_path):
    files = write_archives(create_df(spark, SCHEMA, []), str(tmp_path), CAPTURE_TIME)
    assert read_archives(files).collect() == []
