"""Shingle sets and their banded one-permutation MinHash signatures.

Each shingle is hashed once, and the hash range is split into bins that each keep their minimum
(Li, Owen and Zhang, 2012). An empty bin copies the first filled bin on its own random probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from stocklens.llm.arrays import (
    combine_hashes,
    expand_ranges,
    build_normalization_table,
    mix64,
    lengths_to_offsets,
    split_words,
)

# Words are separated by ASCII whitespace.
WORD_NORMALIZATION_TABLE = build_normalization_table(b" \t\n\v\f\r")

SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_MAX_BAND_WIDTH = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text with at least one word is one shingle.
        threshold: The minimum Jaccard similarity for two shingle sets to be near duplicates.
        n_bands: The number of LSH bands, and therefore of buckets per document.
        max_miss: The maximum false negative rate: the probability that a pair exactly at the
            threshold shares no bucket. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 40
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        if self._miss(1) > self.max_miss:
            raise ValueError("this threshold needs more bands")

    @cached_property
    def band_width(self) -> int:
        """The most bins per band that ``max_miss`` allows, which minimizes false positives."""
        return max(
            w for w in range(1, _MAX_BAND_WIDTH + 1) if self._miss(w) <= self.max_miss
        )

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def reaches(self, numerator, denominator):
        """Check if ``numerator / denominator`` meets the threshold, for integer arrays or columns."""
        return numerator * self.ratio.denominator >= denominator * self.ratio.numerator

    def excess(self, n_shingles, n_differences):
        """Return how far a set's difference from a reference set exceeds its share of the limit.

        Two sets differ on the shingles where exactly one of them differs from the reference. They
        therefore meet the similarity threshold if and only if ``makes_up_for`` holds for their
        number of shared differences and their summed excess.
        """
        numerator, denominator = self.ratio.as_integer_ratio()
        return n_differences * (denominator + numerator) - n_shingles * (
            denominator - numerator
        )

    def makes_up_for(self, n_shared_differences, excess):
        return n_shared_differences * (2 * sum(self.ratio.as_integer_ratio())) >= excess

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = split_words(texts, WORD_NORMALIZATION_TABLE)
        width = self.shingle_words
        shingles = _hash_shingles(words.hashes, width)
        return [
            (
                _distinct(shingles[start : end - width + 1])
                if end - start >= width
                else _hash_shingles(words.hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.first.tolist())
        ]

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, 128-bit shingle set digest and LSH bucket per band."""
        sets = self.sets(texts)
        bands = self.minima(sets).reshape(-1, self.band_width)
        band_ids = np.tile(np.arange(self.n_bands, dtype=np.uint64), len(sets))
        buckets = pa.array(combine_hashes([band_ids, *bands.T]).view(np.int64))
        offsets = np.arange(len(sets) + 1, dtype=np.int32) * self.n_bands
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "buckets": pa.ListArray.from_arrays(offsets, buckets),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one densified row of bin minima per set. Empty sets get a row of zeros."""
        n_bins = len(self._probes)
        hashes = np.concatenate([np.empty(0, np.uint64), *sets])
        bins = (hashes >> np.uint64(32)).astype(np.int64) * n_bins >> 32
        slots = np.repeat(np.arange(len(sets)) * n_bins, [len(s) for s in sets]) + bins
        min_indices = np.flatnonzero(np.diff(slots, prepend=-1))
        minima = np.zeros(len(sets) * n_bins, np.uint64)
        filled = np.zeros(len(minima), bool)
        minima[slots[min_indices]], filled[slots[min_indices]] = (
            hashes[min_indices],
            True,
        )

        filled_by_set = filled.reshape(-1, n_bins)
        rows, empty_bins = np.nonzero(
            ~filled_by_set & filled_by_set.any(axis=1, keepdims=True)
        )
        rows = rows * n_bins
        for probe in self._probes:
            if not len(empty_bins):
                break
            source_slots = rows + probe[empty_bins]
            found = filled[source_slots]
            minima[(rows + empty_bins)[found]] = minima[source_slots[found]]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
        return minima.reshape(-1, n_bins)

    @cached_property
    def _probes(self) -> np.ndarray:
        """The probe sequence of each bin (column) by attempt (row), with no repeats in a sequence."""
        n_bins = self.n_bands * self.band_width
        random_keys = mix64(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        return np.argsort(random_keys.reshape(n_bins, n_bins), axis=0)

    def _miss(self, band_width: int) -> float:
        return (1 - self.threshold**band_width) ** self.n_bands

    def merge_classes(self, sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Merge labelled clusters connected by a near-duplicate pair. Sets must be non-empty."""
        sizes = np.array([len(s) for s in sets])
        offsets = lengths_to_offsets(sizes)
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )

        def count_per_set(shingle_mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(
                shingle_mask[shingle_ids], offsets[:-1], dtype=np.int64
            )

        def find_neighbours(node: int) -> np.ndarray:
            in_set = np.zeros(len(doc_freqs), bool)
            in_set[shingle_ids[offsets[node] : offsets[node + 1]]] = True
            n_common = count_per_set(in_set)
            return self.reaches(n_common, sizes + sizes[node] - n_common)

        return _merged(
            labels, self.reaches(count_per_set(doc_freqs > 1), sizes), find_neighbours
        )

    def merge_by_differences(
        self, differences: pa.ListArray, excess: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Merge like ``merge_classes``, using each set's excess and differences from a reference."""
        set_ids = differences.value_parent_indices().to_numpy()
        shingles = differences.flatten()
        offsets = np.searchsorted(set_ids, np.arange(len(labels) + 1))
        _, shingle_ids, doc_freqs = np.unique(
            shingles.to_numpy(), return_inverse=True, return_counts=True
        )
        postings = set_ids[np.argsort(shingle_ids, kind="stable")]
        posting_offsets = lengths_to_offsets(doc_freqs)

        def find_neighbours(node: int) -> np.ndarray:
            node_shingles = shingle_ids[offsets[node] : offsets[node + 1]]
            matching_sets = postings[
                expand_ranges(posting_offsets[node_shingles], doc_freqs[node_shingles])[
                    1
                ]
            ]
            n_common = np.bincount(matching_sets, minlength=len(labels))
            return self.makes_up_for(n_common, excess + excess[node])

        n_shared = np.bincount(
            set_ids[doc_freqs[shingle_ids] > 1], minlength=len(labels)
        )
        return _merged(
            labels, self.makes_up_for(n_shared, excess + excess.min()), find_neighbours
        )


def _merged(
    labels: np.ndarray,
    is_candidate: np.ndarray,
    find_neighbours: Callable[[int], np.ndarray],
) -> np.ndarray:
    """Merge connected clusters, assigning each connected component its smallest label.

    One member of the largest cluster is compared with all other nodes, followed by each candidate
    still outside that cluster. Pairs within the cluster are already connected, so skipping them
    does not affect the result.
    """
    candidates = np.flatnonzero(is_candidate)
    if not len(candidates):
        return labels
    _, first_indices, cluster_sizes = np.unique(
        labels[candidates], return_index=True, return_counts=True
    )
    anchor = candidates[first_indices[cluster_sizes.argmax()]]
    labels = labels.copy()
    for i, node in enumerate([anchor, *candidates]):
        if i and labels[node] == labels[anchor]:
            continue
        neighbour_labels = labels[find_neighbours(node)]
        if neighbour_labels.min() != neighbour_labels.max():
            labels[np.isin(labels, neighbour_labels)] = neighbour_labels.min()
    return labels


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    n_shingles = max(len(word_hashes) - width + 1, 0)
    return combine_hashes(
        word_hashes[shift : shift + n_shingles] for shift in range(width)
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]
