"""Web archives (WARC 1.1, ISO 28500) with one gzip member per record.

The reader streams each file sequentially, holding one record in memory at a time. The writer
deduplicates payloads, storing each once and writing revisit records for the duplicates.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stocklens.filesystem import FileSystem, escape_glob, join_path
from stocklens.llm.arrays import ROW_OVERHEAD_BYTES, SLICE_BYTES, iter_text_slices
from stocklens.llm.task_files import create_file, open_file, make_path_qualifier
from stocklens.operators.joins import detect_skew, salted_join
from stocklens.scratch import Workspace, write_table
from stocklens.tuning import shuffle_partitions

RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "refers_to_page_id": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile")
    archive_reader = reader.options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup="true"
    )
    return archive_reader.load(escape_glob(folder)).select("path")


def read_archives(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read each distinct, non-null ``path`` into one ``RECORDS_SCHEMA`` row per record.

    The payload is the block after any HTTP header, and ``payload_digest`` is its hexadecimal
    SHA-1. Revisit records have no payload and report their declared length and digest.

    ``problem`` is null only if the record is complete and the gzip checksum and all declared
    digests match. A corrupt byte range produces one row with its offset and problem, and reading
    resumes at the next valid record. Empty input produces no rows.
    """
    qualify_path = make_path_qualifier(files.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_file(qualify_path(path)) as stream:
                for record in read_records(stream):
                    n_bytes += len(record.get("payload") or b"") + ROW_OVERHEAD_BYTES
                    payload = record.get("payload") if with_payload else None
                    rows.append(record | {"path": path, "payload": payload})
                    if n_bytes >= 8 * SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)

    paths = files.select("path").dropna()
    distinct_paths = paths.repartition(
        shuffle_partitions(files.sparkSession), "path"
    ).distinct()
    return distinct_paths.mapInArrow(read_partition, from_arrow_schema(RECORDS_SCHEMA))


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    level: int = 4,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` in a new folder; return each file's ``path``.

    Paths are fully qualified URIs, even if ``folder`` has no scheme.

    Every row produces one record. Among identical payloads of at least ``min_revisit_bytes``, the
    largest page id gets the response record and the others get revisit records. Rows with a null
    id and duplicates of the largest id's row are also written as responses. Null HTML becomes an
    empty payload, a null URL becomes ``about:blank``, and other URLs are percent-encoded as
    needed. Other columns are ignored. Pages are never truncated, and empty input produces no
    archive files.

    The ``_files`` manifest is written last and serves as the completion marker.
    """
    spark = pages.sparkSession
    folder = FileSystem(spark).qualified(folder)
    if FileSystem(spark).names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    df = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    # Small payloads are never deduplicated, so key them by page to avoid partition skew.
    is_large = F.octet_length("payload") >= min_revisit_bytes
    page_key = F.xxhash64("page_id", "url").cast("string")
    df = df.withColumn(
        "key", F.when(is_large, F.sha2("payload", 256)).otherwise(page_key)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        records = (
            _build_page_record(date, **page)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        prefix = join_path(folder, f"part-{TaskContext.get().partitionId():06d}")
        paths = _write_files(
            (_gzip_compress(record, level) for record in records), prefix, file_bytes
        )
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    with Workspace(spark) as workspace:
        key_stats = df.groupBy("key").agg(
            F.max("page_id").alias("last"), F.count("*").alias("n")
        )
        duplicate_keys = workspace.table(key_stats.where(F.col("n") > 1))
        df = df.withColumn("spread", F.xxhash64("page_id", "url"))
        skew = detect_skew(duplicate_keys, ["key"], "spread", weight="n")
        original_page_id = F.when(
            is_large & (F.col("page_id") < F.col("last")), F.col("last")
        )
        records = salted_join(df, duplicate_keys, ["key"], "left", skew).select(
            "page_id", "url", "payload", original_page_id.alias("original")
        )
        write_table(
            records.mapInArrow(write_partition, "path string"),
            join_path(folder, "_files"),
        )
    return spark.read.schema("path string").parquet(
        join_path(escape_glob(folder), "_files", "*")
    )


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield the records of a seekable archive in order."""
    reader = _GzipMemberReader(stream)
    in_corrupt_range = False
    while (offset := reader.next_member()) is not None:
        try:
            record = _parse_record(io.BufferedReader(_NonClosingStream(reader)))
            in_corrupt_range = False
            yield record | {"offset": offset}
        except (ValueError, EOFError, zlib.error) as error:
            if not in_corrupt_range:
                yield {"offset": offset, "problem": str(error)}
            in_corrupt_range = True
            reader.skip_to_gzip_start(offset + 1)


class _GzipMemberReader:
    """Incrementally decompresses a file's gzip members in order."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._unread = b""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def next_member(self) -> int | None:
        """Advance to the next member and return its offset, or None at EOF."""
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return self._stream.tell() - len(self._unread) if self._unread else None

    def inflate(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` of decompressed data, or empty bytes at the member's end."""
        inflater = self._inflater
        while not inflater.eof:
            compressed = self._unread or self._stream.read(_READ_BYTES)
            data = inflater.decompress(compressed, max_bytes)
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            if data:
                return data
            if not compressed and not inflater.eof:
                raise EOFError("the file ends inside a record")
        return b""

    def skip_to_gzip_start(self, offset: int) -> None:
        self._stream.seek(offset)
        self._unread = buffer = b""
        while chunk := self._stream.read(_READ_BYTES):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
            if (magic_offset := buffer.find(_GZIP_MAGIC)) >= 0:
                self._unread = buffer[magic_offset:]
                return


class _NonClosingStream(io.RawIOBase):
    """A file-like view of the current gzip member. Closing it leaves the archive open."""

    def __init__(self, archive: _GzipMemberReader) -> None:
        self._archive = archive

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._archive.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _parse_record(member: BinaryIO) -> dict:
    version, fields = _read_header(member)
    if (
        not version.startswith(b"WARC/")
        or (length := _parse_int_field(fields, "content-length")) is None
    ):
        raise ValueError("no WARC header with a Content-Length")
    content = io.BytesIO()
    while content.tell() < length:
        if not content.write(member.read(min(length - content.tell(), SLICE_BYTES))):
            break
    if length < 0 or member.read(len(_RECORD_END) + 1) != _RECORD_END:
        raise ValueError("the record does not end where its Content-Length says")

    block, http_headers = content.getvalue(), {}
    content.seek(0)
    if fields.get("content-type", "").startswith("application/http"):
        _, http_headers = _read_header(content)
    payload = content.read()
    declared_digest = fields.get("warc-payload-digest")
    record = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": _parse_int_field(fields, "warc-page-id"),
        "refers_to": fields.get("warc-refers-to"),
        "refers_to_page_id": _parse_int_field(fields, "warc-refers-to-page-id"),
    }
    if record["record_type"] == "revisit":
        record["payload_bytes"] = _parse_int_field(http_headers, "content-length")
        record["payload_digest"] = (
            declared_digest and _parse_digest(declared_digest)[1].hex()
        )
    else:
        record["payload"], record["payload_bytes"] = payload, len(payload)
        record["payload_digest"] = hashlib.sha1(payload).hexdigest()
        if not _digest_matches(declared_digest, payload):
            record["problem"] = "the payload digest differs"
    if not _digest_matches(fields.get("warc-block-digest"), block):
        record["problem"] = "the block digest differs"
    return record


def _read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Read the first line and the header fields up to a blank line, lowercasing field names."""
    first_line = stream.readline(_MAX_HEADER_BYTES)
    fields = {}
    name = ""
    while (
        line := stream.readline(_MAX_HEADER_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip()
    return first_line, fields


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    value = fields.get(name, "")
    is_number = value.removeprefix("-").isdecimal() and len(value) <= 20
    return int(value) if is_number and -(1 << 63) <= int(value) < 1 << 63 else None


def _parse_digest(field: str) -> tuple[str, bytes]:
    """Parse ``algorithm:digest`` (Base32 or hex) into the algorithm name and digest bytes."""
    algorithm, _, value = field.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    value = value.rstrip("=")
    if len(value) == 2 * hashlib.new(algorithm).digest_size:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)


def _digest_matches(field: str | None, content: bytes) -> bool:
    if not field:
        return True
    algorithm, expected_digest = _parse_digest(field)
    return hashlib.new(algorithm, content).digest() == expected_digest


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = _sha1_digest(payload)

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{target_page_id}/{digest}').urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        payload if original is None else b""
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION) if url else "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Block-Digest": _sha1_digest(block),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original is not None:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Page-ID"] = original
    return _encode_header("WARC/1.1", fields) + block + _RECORD_END


def _encode_header(first_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _gzip_compress(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _write_files(members: Iterable[bytes], prefix: str, file_bytes: int) -> list[str]:
    members, paths = iter(members), []
    for first_member in members:
        paths.append(f"{prefix}-{len(paths):04d}.warc.gz")
        with create_file(paths[-1]) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                if stream.tell() >= file_bytes:
                    break
    return paths
