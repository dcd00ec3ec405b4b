"""Benchmark decontamination by Wu-Manber multi-pattern search.

Implements Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994), with words as the
alphabet and the benchmark's word n-grams as the patterns. The corpus is scanned in place without
a shuffle, so duplicates and frequent passages cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import evaluate_once
from stocklens.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    WordBatch,
    to_list_array,
    broadcast,
    combine_hashes,
    expand_ranges,
    build_normalization_table,
    apply_text_udf,
    split_words,
)
from stocklens.llm.columns import get_integer_columns, unwrap_rows, wrap_rows
from stocklens.operators.joins import broadcast_or_salted_join, union_by_name
from stocklens.scratch import Workspace, materialize

# Words are runs of ASCII alphanumerics and non-ASCII characters.
WORD_NORMALIZATION_TABLE = build_normalization_table(
    [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
)

_MATCH_SCHEMA = "n_words long, hit_offsets array<long>, item_ids array<string>"
_ARRAY_FIELDS = ("hit_offsets", "item_ids")
_LANE_WORDS = 128


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 10,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Find benchmark passages in each document, ignoring ASCII case and punctuation.

    A pattern is any ``window`` consecutive words of an item, or the entire item if it is shorter.
    The documents are returned with these columns added, replacing any of the same name:

    - ``n_words``: the number of words;
    - ``hit_offsets``: the UTF-8 byte offset of every matched word, in ascending order;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``contaminated``: whether any pattern matched.

    Each result depends only on the row's full text, so duplicate rows get identical results. Null
    and empty texts have no words in either input. An empty benchmark produces no matches, and an
    empty ``documents`` table returns no rows. A null item id is reported as the empty string.

    Args:
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        bytes_per_pass: Size limit for each broadcast, which may be exceeded by one item. A larger
            benchmark is searched in batches, with the same result. Each batch rescans the
            documents and stores only its matches.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = documents.sparkSession
    text = F.col("row")[text_column]
    df = wrap_rows(
        documents, spread=F.xxhash64(F.lit(0), *get_integer_columns(documents))
    )
    df = df.withColumn("digest", F.sha2(text.cast("string"), 256))
    batches = _iter_benchmark_batches(benchmark, bytes_per_pass)
    matcher = broadcast(spark, BenchmarkMatcher(next(batches), window))
    previous_matches = []
    with Workspace(spark) as workspace:
        for batch in batches:
            previous_matches.append(
                workspace.table(
                    _aggregate_matches_by_text(df, _find_matches(matcher, text))
                )
            )
            matcher.destroy()
            matcher = broadcast(spark, BenchmarkMatcher(batch, window))
        df = df.withColumn("found", _find_matches(matcher, text))
        if previous_matches:
            df = _merge_previous_matches(df, union_by_name(previous_matches))
    return unwrap_rows(
        df,
        n_words=F.col("found.n_words"),
        hit_offsets=F.col("found.hit_offsets"),
        item_ids=F.col("found.item_ids"),
        contaminated=F.size("found.hit_offsets") > 0,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination`` and return the rest unchanged."""
    annotated = find_contamination(
        wrap_rows(documents, text=F.col(text_column)), benchmark, window=window
    )
    return unwrap_rows(annotated.filter(~F.col("contaminated")))


def _iter_benchmark_batches(
    benchmark: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Fetch ``(id, text)`` items in size-bounded batches, always yielding at least one batch."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.filter(F.col("text").isNotNull()).select(item_id, "text")
    batch, n_bytes = [], 0
    for item in items.toLocalIterator():
        if n_bytes >= max_bytes:
            yield batch
            batch, n_bytes = [], 0
        batch.append(tuple(item))
        n_bytes += len(item.text.encode()) + ROW_OVERHEAD_BYTES
    yield batch


def _find_matches(matcher: Broadcast, text: Column) -> Column:
    return apply_text_udf(
        lambda texts: matcher.value.search(texts), _MATCH_SCHEMA, text
    )


def _aggregate_matches_by_text(df: DataFrame, matches: Column) -> DataFrame:
    """Return one batch's matches and the row count ``n_rows`` for each distinct matched text."""
    matched = df.select("digest", evaluate_once(matches).alias("found")).filter(
        F.size("found.hit_offsets") > 0
    )
    array_columns = (F.col("found")[name].alias(name) for name in _ARRAY_FIELDS)
    return matched.groupBy("digest", *array_columns).agg(F.count("*").alias("n_rows"))


def _merge_previous_matches(df: DataFrame, previous_matches: DataFrame) -> DataFrame:
    """Merge matches from earlier benchmark batches into ``found``, joining on the text digest."""
    aggs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in _ARRAY_FIELDS
    )
    matches_by_digest = materialize(
        previous_matches.groupBy("digest").agg(*aggs, F.max("n_rows").alias("n_rows"))
    )
    merged_arrays = (
        F.array_sort(F.array_union(f"found.{name}", name)).alias(name)
        for name in _ARRAY_FIELDS
    )
    merged_matches = F.when(
        F.col("n_rows").isNotNull(), F.struct("found.n_words", *merged_arrays)
    )
    joined = broadcast_or_salted_join(
        df, matches_by_digest, ["digest"], "spread", weight="n_rows"
    )
    return joined.withColumn("found", F.coalesce(merged_matches, "found"))


class BenchmarkMatcher:
    """Multi-pattern matcher for a batch of benchmark items.

    Each pattern length has its own table. Otherwise, one short item would cap every shift at its
    length.
    """

    def __init__(self, items: list[tuple[str, str]], window: int) -> None:
        unique_ids, item_codes = np.unique(
            np.array([i for i, _ in items], object), return_inverse=True
        )
        self._item_ids = pa.array(unique_ids, pa.string())
        words = split_words(
            pa.array([text for _, text in items], pa.string()), WORD_NORMALIZATION_TABLE
        )
        self._codes: dict[bytes, int] = {}
        word_bytes = words.spelled(np.arange(len(words.starts)))
        codes = np.array(
            [self._codes.setdefault(w, len(self._codes)) for w in word_bytes], np.int32
        )
        n_words = np.diff(words.first)
        lengths = np.minimum(n_words, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            selected = np.flatnonzero(lengths == length)
            item_idx, starts = expand_ranges(
                words.first[selected], n_words[selected] - length + 1
            )
            window_items = item_codes[selected[item_idx]]
            self._tables.append(
                PatternTable(length, words.hashes, codes, starts, window_items)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts, WORD_NORMALIZATION_TABLE)
        is_hit = np.zeros(len(words.starts), bool)
        text_item_pairs = [np.empty((0, 2), np.int64)]
        for table in self._tables:
            positions, patterns = self._confirm(words, table)
            is_hit[positions] = True
            matches = np.unique(
                np.column_stack([words.text_of(positions[:, 0]), patterns]), axis=0
            )
            match_idx, items = table.items_of(matches[:, 1])
            text_item_pairs.append(np.column_stack([matches[match_idx, 0], items]))
        hits = np.flatnonzero(is_hit)
        hit_text_idx = words.text_of(hits)
        offsets = pa.array(words.starts[hits] - words.text_starts[hit_text_idx])
        item_text_idx, items = np.unique(np.concatenate(text_item_pairs), axis=0).T
        columns = {
            "n_words": pa.array(np.diff(words.first)),
            "hit_offsets": to_list_array(hit_text_idx, offsets, len(texts)),
            "item_ids": to_list_array(
                item_text_idx, self._item_ids.take(items), len(texts)
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _confirm(
        self, words: WordBatch, table: PatternTable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Verify the candidates and return the word positions and pattern of each exact match."""
        ends, patterns = table.candidates(words.hashes)
        positions = ends[:, None] + np.arange(1 - table.length, 1)
        unique_positions, inverse = np.unique(positions, return_inverse=True)
        codes = np.array(
            [self._codes.get(word, -1) for word in words.spelled(unique_positions)],
            np.int32,
        )
        is_match = (
            codes[inverse.reshape(positions.shape)] == table.spelling(patterns)
        ).all(axis=1)
        is_match &= words.text_of(positions[:, 0]) == words.text_of(ends)
        return positions[is_match], patterns[is_match]


class PatternTable:
    """Wu-Manber SHIFT, HASH and PREFIX tables for patterns of a single length.

    Args:
        hashes, codes: The hash and exact vocabulary id of each benchmark word.
        starts, window_items: The start word index and benchmark item of each window.
    """

    def __init__(
        self,
        length: int,
        hashes: np.ndarray,
        codes: np.ndarray,
        starts: np.ndarray,
        window_items: np.ndarray,
    ) -> None:
        self.length = length
        self._block = min(3, (length + 1) // 2)
        self._bits = min(max((len(starts) * 32).bit_length(), 16), 24)
        self._codes = codes
        _, first_idx, window_patterns = np.unique(
            codes[starts[:, None] + np.arange(length)],
            axis=0,
            return_index=True,
            return_inverse=True,
        )
        ends = starts[first_idx] + length - 1
        max_shift = min(length - self._block + 1, 255)
        self._shift = np.full(1 << self._bits, max_shift, np.uint8)
        for distance in reversed(range(max_shift)):
            self._shift[self._block_slots(hashes, ends - distance)] = distance
        keys = self._bucket_keys(hashes, ends)
        self._by_key = np.argsort(keys)
        self._keys = keys[self._by_key]
        self._starts = starts[first_idx]
        patterns, self._items = np.unique(
            np.column_stack([window_patterns, window_items]), axis=0
        ).T
        self._first_item = np.searchsorted(patterns, np.arange(len(first_idx) + 1))

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the zero-shift positions, where a pattern may end.

        The text is split into lanes whose cursors all advance in one vectorized operation.
        """
        cursors = np.arange(self.length - 1, len(hashes), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shift[self._block_slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidate_ends)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each zero-shift position with patterns sharing its suffix bucket and prefix hash."""
        ends = self.stops(hashes)
        keys = self._bucket_keys(hashes, ends)
        low = np.searchsorted(self._keys, keys)
        high = np.searchsorted(self._keys, keys, "right")
        end_idx, entries = expand_ranges(low, high - low)
        return ends[end_idx], self._by_key[entries]

    def spelling(self, patterns: np.ndarray) -> np.ndarray:
        return self._codes[self._starts[patterns, None] + np.arange(self.length)]

    def items_of(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self._first_item[patterns]
        pattern_idx, entries = expand_ranges(
            starts, self._first_item[patterns + 1] - starts
        )
        return pattern_idx, self._items[entries]

    def _block_slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block_hash = combine_hashes(
            hashes[ends - offset] for offset in range(self._block)
        )
        return block_hash >> np.uint64(64 - self._bits)

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix bucket into the high bits and the prefix hash into the low bits."""
        offsets = range(self._block - 1, self.length)
        prefix_hash = combine_hashes(
            hashes[ends - offset] for offset in offsets
        ) >> np.uint64(self._bits)
        return (
            self._block_slots(hashes, ends) << np.uint64(64 - self._bits) | prefix_hash
        )
