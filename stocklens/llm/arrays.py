"""Executor-side array helpers for batch slicing, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = 0x20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Target slice size. Keeps intermediate arrays small regardless of the session's Arrow batch size.
SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` has words ``first[i]:first[i + 1]``."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def spelled(self, word_indices: np.ndarray) -> list[bytes]:
        bounds = zip(
            self.starts[word_indices].tolist(), self.ends[word_indices].tolist()
        )
        return [self.data[start:end] for start, end in bounds]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, "right") - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    columns = iter(columns)
    combined = next(columns)
    for column in columns:
        combined = combined * HASH_MULTIPLIER + column
    return mix64(combined)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges ``starts[i]:starts[i] + lengths[i]`` into parallel ``(i, value)`` arrays."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. Values must be sorted by row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``SLICE_BYTES`` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )
    split_indices = (
        np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], text_column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of ``target_bytes``, plus at most one ``text_column`` slice."""
    buffer, buffered_bytes = [], 0
    for batch_slice in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch[text_column])
    ):
        buffer.append(batch_slice)
        buffered_bytes += batch_slice.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, one slice of rows at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in iter_text_slices(texts)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(text.cast("string"))


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""
    serialized = cloudpickle.dumps(value)

    class PickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (serialized,)

    return spark.sparkContext.broadcast(PickleWrapper())


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def build_normalization_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps separators to spaces."""
    separators = set(separators)
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def normalize_texts(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """Return a space-delimited buffer of normalized texts and their offsets, including the end."""
    encoded_texts = to_utf8_bytes(texts)
    # Pad the buffer so an eight-byte read at any text position stays in bounds.
    data = b" ".join([b"", *encoded_texts, b" " * 8]).translate(table)
    return data, lengths_to_offsets([len(text) + 1 for text in encoded_texts]) + 1


def split_words(texts: pa.Array, table: bytes) -> WordBatch:
    """Split texts into words and hash them, using a table from ``build_normalization_table``."""
    data, text_starts = normalize_texts(texts, table)
    boundaries = find_word_boundaries(data)
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    hashes = _word_hashes(data, starts, ends - starts)
    return WordBatch(
        data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts)
    )


def find_word_boundaries(data: bytes) -> np.ndarray:
    """Return alternating word start and end offsets. ``data`` must begin and end with a space."""
    in_word = np.frombuffer(data, np.uint8) != SPACE
    return np.flatnonzero(in_word[1:] != in_word[:-1]) + 1


def array_from_offsets(
    data: bytes | np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a zero-copy string or binary array from a buffer and ascending offsets."""
    int32_offsets = offsets.astype(np.int32) if len(offsets) else np.zeros(1, np.int32)
    return pa.Array.from_buffers(
        kind, len(int32_offsets) - 1, [None, *map(pa.py_buffer, (int32_offsets, data))]
    )


def extract_words(data: bytes, boundaries: np.ndarray) -> pa.StringArray:
    """Extract words using the offsets returned by ``find_word_boundaries``."""
    return array_from_offsets(data, boundaries, pa.string()).take(
        np.arange(0, len(boundaries), 2)
    )


def _word_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_block + lengths.astype(np.uint64) * HASH_MULTIPLIER)
    pending_indices = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending_indices] - offset
        block = (
            uint64_view[starts[pending_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending_indices] = mix64(hashes[pending_indices] ^ block)
        pending_indices = pending_indices[remaining_bytes > 8]
    for i in pending_indices:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes
