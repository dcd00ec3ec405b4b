"""Deduplication of repeated line sequences using content-defined chunking.

A rolling hash is computed over each document's line hashes, and a chunk ends at every local
minimum. A boundary thus depends only on nearby lines, so a shared passage is split the same way
wherever it appears, and chunks average three lines. Blank lines are not hashed; they stay with
the preceding line.

The chunks at either end of a duplicated passage also contain surrounding lines, so they do not
match. To remove more of the passage, each text is chunked a second time at the local maxima, which
fall between the minima, and each long line is also treated as a chunk of its own.

Only fingerprints are counted across the corpus. Chunks that share one are then extracted and
compared byte by byte, so a hash collision never removes text. A single shuffle of the texts is
reused for both extracting and removing those chunks.
"""

from __future__ import annotations

from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import evaluate_once
from stocklens.llm.arrays import HASH_MULTIPLIER, apply_text_udf, to_utf8_bytes
from stocklens.llm.columns import hint_shuffle_hash, bind_once, unwrap_rows, wrap_rows
from stocklens.operators.joins import detect_skew, salted_join
from stocklens.scratch import Workspace, materialize
from stocklens.tuning import rows_per_task

_CHUNK_FIELDS = ("start", "n_bytes", "fingerprint")
_CHUNKS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: long' for name in _CHUNK_FIELDS)}>>"
)


def remove_repeated_chunks(
    documents_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 2,
    long_line_words: int = 50,
    fingerprint_bits: int = 63,
) -> DataFrame:
    """Deduplicate multi-line chunks across the corpus, keeping the first occurrence of each.

    Occurrences are ordered by id (nulls first) and then by position in the text. Duplicates within
    a document are also removed. A chunk needs two non-blank lines or one long line, so an isolated
    short line is kept however often it repeats. Chunks overlap, but the first occurrence of a line
    is never removed.

    Every row is returned with its remaining lines in order, plus ``n_chunks_removed`` and
    ``n_bytes_removed``, which replace columns of those names. A fully duplicated text becomes
    empty; null and empty texts are unchanged. Rows with the same id and text are treated as one
    document and get the same result, and different texts with the same id are ordered by hash.
    Texts are never truncated for chunking, and empty input gives empty output.

    Args:
        window: The rolling hash window size, in lines.
        long_line_words: A line with more words than this is considered long.
        fingerprint_bits: Fewer bits cause more byte comparisons but do not affect results.
    """
    text = F.col(text_column).cast("string")
    document_key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash")
    )
    # Match the type the key has when read back from a table, so joins do not need to cast it.
    id_type = documents_df.select(id_column).dtypes[0][1]
    wrapped_df = wrap_rows(
        documents_df,
        document=document_key.cast(f"struct<id: {id_type}, text_hash: long>"),
    )
    text = F.col("row")[text_column].cast("string")

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct([(name, pa.int64()) for name in _CHUNK_FIELDS])
        text_chunks = [
            _fingerprint_chunks(t, window, long_line_words, fingerprint_bits)
            for t in to_utf8_bytes(texts)
        ]
        return pa.array(text_chunks, pa.list_(chunk_type))

    with Workspace(documents_df.sparkSession) as workspace:
        chunks_df = workspace.table(
            wrapped_df.select(
                "document",
                F.inline_outer(apply_text_udf(chunk_texts, _CHUNKS_SCHEMA, text)),
            )
        ).filter(F.col("start").isNotNull())
        candidates_df = materialize(
            _group_spans_by_document(
                _find_duplicate_candidates(workspace, chunks_df), "salt"
            )
        )

    passages_df = _join_spans(wrapped_df, candidates_df).select(
        "document", F.inline(_extract_spans(text))
    )
    has_duplicates = F.col("spans").isNotNull()
    cleaned_df = _join_spans(
        wrapped_df, _group_spans_by_document(_find_duplicate_occurrences(passages_df))
    ).withColumn("rest", F.when(has_duplicates, _remove_spans(text)).otherwise(text))
    n_bytes = F.octet_length(text) - F.octet_length("rest")
    return unwrap_rows(
        cleaned_df,
        **{text_column: F.col("rest")},
        n_chunks_removed=F.when(has_duplicates, F.size("spans"))
        .otherwise(0)
        .cast("long"),
        n_bytes_removed=F.when(has_duplicates, n_bytes).otherwise(0).cast("long"),
    )


def get_original_texts(cleaned_df: DataFrame, originals_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and original ``text`` of cleaned documents that had lines removed.

    An original matches only if it contains every line of the cleaned text, which excludes ids that
    refer to different documents in the two tables. Null ids and null or empty texts are skipped.
    """
    text = F.col("text").cast("string")
    line_hashes = F.transform(F.split(text, "\n"), lambda line: F.xxhash64(line))
    remaining_df = cleaned_df.filter(text != "").select(
        "doc_id", F.octet_length(text), line_hashes
    )
    joined_df = originals_df.select("doc_id", "text").join(
        hint_shuffle_hash(remaining_df.toDF("doc_id", "bytes_left", "lines_left")),
        "doc_id",
    )
    is_source = F.size(F.array_except("lines_left", line_hashes)) == 0
    is_longer = F.octet_length(text) > F.col("bytes_left")
    return joined_df.filter(is_longer & is_source).select("doc_id", "text")


def chunk_ranges(
    lines: list[bytes], window: int = 2, long_line_words: int = 50
) -> list[tuple[int, int]]:
    """Return the ``(start, end)`` line range of every chunk, in ascending order."""
    non_blank = [i for i, line in enumerate(lines) if line.strip()]
    ranges = {
        (i, i + 1)
        for i in non_blank
        if len(lines[i].split(None, long_line_words)) > long_line_words
    }
    if len(non_blank) > 1:
        window_hashes = _rolling_hashes(
            [xxhash.xxh3_64_intdigest(lines[i]) for i in non_blank], window
        )
        interior = range(1, len(non_blank) - 2)
        for hashes in (window_hashes, [-value for value in window_hashes]):
            boundaries = [
                non_blank[i + 1]
                for i in interior
                if hashes[i - 1] > hashes[i] < hashes[i + 1]
            ]
            ranges.update(pairwise([0, *boundaries, len(lines)]))
    return sorted(ranges)


def _rolling_hashes(hashes: list[int], window: int) -> list[int]:
    base = int(HASH_MULTIPLIER)
    outgoing_weight = pow(base, window, 1 << 64)
    value = 0
    window_hashes = []
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        value = (value * base + incoming - outgoing * outgoing_weight) % (1 << 64)
        window_hashes.append(value)
    return window_hashes


def _fingerprint_chunks(
    text: bytes, window: int, long_line_words: int, bits: int
) -> list[tuple[int, int, int]]:
    lines = text.split(b"\n")
    offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    chunks = []
    for start, end in chunk_ranges(lines, window, long_line_words):
        content = text[offsets[start] : offsets[end] - 1]
        chunks.append(
            (
                offsets[start],
                len(content),
                xxhash.xxh3_64_intdigest(content) >> 64 - bits,
            )
        )
    return chunks


def _find_duplicate_candidates(workspace: Workspace, chunks_df: DataFrame) -> DataFrame:
    """Return chunks with a repeated fingerprint, adding a ``salt`` for skewed fingerprints.

    Both the chunks per salt and the salts per fingerprint are roughly bounded by the larger of
    ``rowsPerTask`` and the square root of the fingerprint's count.
    """
    counts_df = workspace.table(
        chunks_df.groupBy("fingerprint").agg(F.count("*").alias("n")).filter("n > 1")
    )
    skew = detect_skew(counts_df, ["fingerprint"], "spread", weight="n")
    hashed_df = chunks_df.withColumn("spread", F.xxhash64("document", "start"))
    joined_df = salted_join(hashed_df, counts_df, ["fingerprint"], "inner", skew)
    n_salts = F.ceil(
        F.col("n")
        / F.greatest(F.sqrt("n"), F.lit(rows_per_task(joined_df.sparkSession)))
    )
    return joined_df.withColumn("salt", F.when(n_salts > 1, F.pmod("spread", n_salts)))


def _find_duplicate_occurrences(passages_df: DataFrame) -> DataFrame:
    """Return the locations of passages that are byte-identical to an earlier occurrence.

    Passages are first deduplicated within each salt. Only the first occurrence in each salt is
    then compared across salts, so the content of any other passage is shuffled at most once.
    """

    def collect_locations(df: DataFrame, location: Column, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sort_array(F.collect_set(location)).alias("places")
        )

    per_salt_df = collect_locations(
        passages_df, F.struct("document", "start", "n_bytes"), "content", "salt"
    )
    salted_df = per_salt_df.withColumn(
        "is_salted", evaluate_once(F.col("salt").isNotNull())
    ).filter("is_salted")
    cross_salt_df = collect_locations(salted_df, F.col("places")[0], "content")
    groups_df = per_salt_df.select("places").unionByName(cross_salt_df.select("places"))
    return groups_df.select(F.inline(F.slice("places", 2, F.size("places"))))


def _group_spans_by_document(chunks_df: DataFrame, *extra_columns: str) -> DataFrame:
    spans = F.sort_array(F.collect_set(F.struct("start", "n_bytes", *extra_columns)))
    return chunks_df.groupBy("document").agg(spans.alias("spans"))


def _join_spans(wrapped_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Left join the wrapped rows to their document's ``spans``.

    The whole row struct is passed through to prevent column pruning. Every such join then needs
    an identical shuffle of the rows, which Spark runs only once per query.
    """
    joined_df = wrapped_df.join(hint_shuffle_hash(spans_df), "document", "left")
    return joined_df.withColumn("row", bind_once(F.col("row"), lambda row: row))


def _extract_spans(text: Column) -> Column:
    """Return the row's ``spans`` with each span's bytes added as ``content``."""
    return bind_once(
        text.cast("binary"),
        lambda data: F.transform(
            "spans",
            lambda s: s.withField("content", data.substr(s.start + 1, s.n_bytes)),
        ),
    )


def _remove_spans(text: Column) -> Column:
    """Remove the row's ``spans`` from the text and rejoin the remaining lines.

    Spans may overlap. With their starts and ends sorted independently, there is a gap wherever the
    n-th end precedes the next start.
    """
    span_ends = F.sort_array(
        F.transform("spans", lambda span: span.start + span.n_bytes + 1)
    )
    gap_starts = F.concat(F.array(F.lit(0).cast("long")), span_ends)
    gap_ends = F.concat("spans.start", F.array(F.octet_length(text).cast("long") + 1))

    def extract_gaps(data: Column) -> Column:
        return F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.when(b > a, data.substr(a + 1, b - a - 1).cast("string")),
        )

    return F.array_join(bind_once(text.cast("binary"), extract_gaps), "\n")
