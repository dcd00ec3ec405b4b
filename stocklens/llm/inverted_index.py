"""A document-partitioned inverted index with block-compressed posting lists.

Each task indexes its own input, so the corpus is not shuffled and every posting list, even for
the most frequent term, is bounded by the shard size. Within a shard, documents are numbered in
id order. Posting lists are split into varint-encoded blocks, each with a summary that gives an
upper bound on its scores without decompressing it. Summaries do not depend on corpus statistics,
so the index is built in a single pass and rows for new documents can simply be appended.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stocklens.llm.arrays import (
    array_from_offsets,
    expand_ranges,
    normalize_texts,
    build_normalization_table,
    rebatch_by_bytes,
    lengths_to_offsets,
    apply_text_udf,
    iter_text_slices,
    find_word_boundaries,
    extract_words,
)

# A term is a run of ASCII alphanumeric or non-ASCII characters.
TERM_NORMALIZATION_TABLE = build_normalization_table(
    byte for byte in range(0x80) if not chr(byte).isalnum()
)

# Sentinel term for the row that lists a shard's documents. Real terms are never empty.
ALL_DOCUMENTS = ""
SHARD_BYTES = 16 << 20
BLOCK_POSTINGS = 64

INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "summaries": pa.binary(),
        "postings": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
    }
)


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Index a corpus as ``INDEX_SCHEMA`` rows. Write them to Parquet to reuse across searches.

    Each shard has one row per term, plus an ``ALL_DOCUMENTS`` row with the ``doc_ids`` and
    ``lengths`` of its documents. Only A-Z is lowercased, and texts are never truncated. Each input
    row is one document, including duplicates. Rows with a null id or no terms (such as null or
    empty text) are skipped. Empty input produces no rows. Other columns are ignored.

    Shard ids start at a random offset on each call, so the results of several calls can be unioned
    into a single index of all their documents.

    Args:
        shard_bytes: Bytes of text to index per shard. Does not affect search results.
    """
    base_shard_id = secrets.randbits(62)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = rebatch_by_bytes(batches, "text", shard_bytes)
        for shard, rows in enumerate(
            shards, base_shard_id + (TaskContext.get().partitionId() << 32)
        ):
            yield from index_shard(shard, rows).to_batches(1 << 16)

    rows = documents.select(
        F.col(id_column).cast("long"), F.col(text_column).cast("string")
    )
    return (
        rows.toDF("doc_id", "text")
        .dropna()
        .mapInArrow(index_partition, from_arrow_schema(INDEX_SCHEMA))
    )


def extract_terms(text: Column) -> Column:
    """Split text into an ordered array of terms using the index's tokenizer."""
    return apply_text_udf(_tokenize_terms, "array<string>", text)


def index_shard(shard: int, documents: pa.Table) -> pa.Table:
    """Build one shard's ``INDEX_SCHEMA`` rows from its ``doc_id`` and ``text`` columns."""
    documents = documents.sort_by("doc_id")
    terms = _tokenize_terms(documents["text"])
    lengths = np.diff(terms.offsets).astype(np.int64)
    doc_ids = documents["doc_id"].to_numpy()[lengths > 0]
    lengths = lengths[lengths > 0]
    if not (n_docs := len(doc_ids)):
        return INDEX_SCHEMA.empty_table()
    terms = terms.values.dictionary_encode()
    term_doc_keys = terms.indices.to_numpy() * np.int64(n_docs) + np.repeat(
        np.arange(n_docs), lengths
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    doc_freqs = np.bincount(term_doc_keys // n_docs)
    doc_indices = term_doc_keys % n_docs

    first_block, _, block_sizes = _compute_block_layout(doc_freqs)
    block_offsets = lengths_to_offsets(block_sizes)
    doc_gaps = np.diff(doc_indices, prepend=0)
    doc_gaps[block_offsets[:-1]] = doc_indices[block_offsets[:-1]]
    postings, posting_offsets = _encode_varints([doc_gaps, term_freqs])
    summaries, summary_offsets = _encode_varints(
        [
            doc_indices[block_offsets[1:] - 1],
            np.diff(posting_offsets[block_offsets]),
            np.maximum.reduceat(term_freqs, block_offsets[:-1]),
            np.minimum.reduceat(lengths[doc_indices] // term_freqs, block_offsets[:-1]),
        ]
    )
    posting_lists = {
        "shard": np.full(len(doc_freqs), shard),
        "term": terms.dictionary,
        "n_docs": doc_freqs,
        "summaries": array_from_offsets(
            summaries, summary_offsets[first_block], pa.binary()
        ),
        "postings": array_from_offsets(
            postings, posting_offsets[block_offsets[first_block]], pa.binary()
        ),
    }
    all_documents_row = dict(
        shard=shard, term=ALL_DOCUMENTS, n_docs=n_docs, doc_ids=doc_ids, lengths=lengths
    )
    tables = [
        pa.Table.from_pylist([all_documents_row], INDEX_SCHEMA),
        pa.table(posting_lists),
    ]
    return pa.concat_tables(tables, promote_options="default")


class PostingLists:
    """Posting lists from one shard, numbered in row order and decompressed on demand.

    Attributes:
        first_block: Index of each list's first block, followed by the total block count.
        list_of: Index of the posting list that each block belongs to.
        max_count: Maximum term frequency in each block.
        min_spacing: Minimum ratio of document length to term frequency in each block, rounded down.
    """

    def __init__(self, rows: pa.Table) -> None:
        self.first_block, self.list_of, self._sizes = _compute_block_layout(
            rows["n_docs"].to_numpy()
        )
        summaries = _decode_varints(_concat_bytes(rows["summaries"]), 4)
        last_docs, n_bytes, self.max_count, self.min_spacing = summaries
        self._ends = self.list_of << 32 | last_docs
        self._postings = _concat_bytes(rows["postings"])
        self._n_bytes = n_bytes
        self._offsets = lengths_to_offsets(n_bytes)

    def seek(
        self, list_indices: np.ndarray, doc_indices: np.ndarray | int
    ) -> np.ndarray:
        """Return the block of each list that could contain the document, or one past its last."""
        return np.searchsorted(self._ends, list_indices << 32 | doc_indices)

    def decompress(
        self, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each decoded posting's index into ``blocks``, document index and term frequency."""
        _, byte_positions = expand_ranges(self._offsets[blocks], self._n_bytes[blocks])
        doc_gaps, term_freqs = _decode_varints(self._postings[byte_positions], 2)
        block_sizes = self._sizes[blocks]
        prefix_sums = lengths_to_offsets(doc_gaps)
        block_indices = np.repeat(np.arange(len(blocks)), block_sizes)
        return (
            block_indices,
            prefix_sums[1:]
            - prefix_sums[lengths_to_offsets(block_sizes)[:-1]][block_indices],
            term_freqs,
        )


def _tokenize_terms(texts: pa.Array) -> pa.ListArray:
    data, text_starts = normalize_texts(texts, TERM_NORMALIZATION_TABLE)
    word_boundaries = find_word_boundaries(data)
    term_offsets = np.searchsorted(word_boundaries[::2], text_starts).astype(np.int32)
    return pa.ListArray.from_arrays(term_offsets, extract_words(data, word_boundaries))


def _compute_block_layout(
    list_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each posting list's first block index, and each block's list index and size."""
    n_blocks = -(-list_sizes // BLOCK_POSTINGS)
    list_indices, block_ordinals = expand_ranges(np.zeros_like(n_blocks), n_blocks)
    block_sizes = np.minimum(
        list_sizes[list_indices] - block_ordinals * BLOCK_POSTINGS, BLOCK_POSTINGS
    )
    return lengths_to_offsets(n_blocks), list_indices, block_sizes


def _encode_varints(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Encode rows of non-negative integers as LEB128 varints; return the bytes and row offsets."""
    values = np.column_stack(columns).ravel()
    offsets = lengths_to_offsets(
        np.searchsorted(1 << 7 * np.arange(1, 9), values, "right") + 1
    )
    data = np.zeros(offsets[-1], np.uint8)
    byte_positions = offsets[:-1]
    while len(values):
        has_more = values > 0x7F
        data[byte_positions] = values & 0x7F | has_more << 7
        values = values[has_more] >> 7
        byte_positions = byte_positions[has_more] + 1
    return data, offsets[:: len(columns)]


def _decode_varints(data: np.ndarray, n_columns: int) -> np.ndarray:
    byte_positions = np.flatnonzero(data <= 0x7F)
    values = data[byte_positions].astype(np.int64)
    pending = np.flatnonzero(data[byte_positions - 1] > 0x7F)
    while len(pending):
        byte_positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[byte_positions[pending]] & 0x7F
        pending = pending[data[byte_positions[pending] - 1] > 0x7F]
    return values.reshape(-1, n_columns).T


def _concat_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8)
