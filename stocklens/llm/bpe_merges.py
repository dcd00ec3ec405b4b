"""Vectorized byte-pair encoding (BPE) merges over a batch of words.

The symbols of all words are stored in one flat array, with a parallel array holding the rank of
the pair that starts at each symbol. Ranks are found by binary search over the sorted pair keys.
Each pass merges every word's lowest-ranked pair, recomputes ranks only for pairs adjacent to a
merge, and removes finished words from the working arrays.

Naively, a very long word would need one pass for each of its thousands of ranks. However, a pair
can only lose a symbol to a token built from a lower-ranked pair within the maximum token length.
Words are therefore split into chunks of that length, and a pair is merged once it has the lowest
rank in its own chunk and both adjacent chunks. This gives the same result in a number of passes
that does not grow with word length.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stocklens.llm.arrays import expand_ranges, lengths_to_offsets

_NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """Lookup table of BPE merge rules.

    Args:
        merges: ``(left, right, merged)`` token ids, in ascending rank order.
        max_token_length: An upper bound on the number of base symbols in any token.
    """

    def __init__(
        self, merges: Sequence[tuple[int, int, int]], max_token_length: int
    ) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError("a merge uses a token that a later merge makes")
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self._keys = np.append(-1, keys[order])
        self._rank_of_key = np.append(_NO_MERGE, order).astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._stretch = max_token_length

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated non-empty words and return the token ids and per-word offsets."""
        word_starts, symbols = lengths_to_offsets(lengths), symbols.astype(np.int32)
        tokens, positions = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        is_last = np.zeros(len(symbols), bool)
        is_last[word_starts[1:] - 1] = True
        ranks = self._ranks(symbols, is_last, positions)
        while len(symbols):
            to_merge, is_finished = self._due_pairs(ranks, is_last)
            tokens[positions[is_finished]] = symbols[is_finished]
            symbols[to_merge], is_last[to_merge] = (
                self._merged[ranks[to_merge]],
                is_last[to_merge + 1],
            )
            ranks[to_merge] = ranks[to_merge - 1] = -1
            is_finished[to_merge + 1] = True
            active = np.flatnonzero(~is_finished)
            symbols, positions, is_last, ranks = (
                a[active] for a in (symbols, positions, is_last, ranks)
            )
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, is_last, changed)
        token_positions = np.flatnonzero(tokens >= 0)
        return tokens[token_positions], np.searchsorted(token_positions, word_starts)

    def _ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, pairs: np.ndarray
    ) -> np.ndarray:
        keys = symbols[pairs].astype(np.int64) << 32 | symbols.take(
            pairs + 1, mode="clip"
        )
        key_idx = np.searchsorted(self._keys, keys, "right") - 1
        can_merge = (self._keys[key_idx] == keys) & ~is_last[pairs]
        return self._rank_of_key[key_idx * can_merge]

    def _due_pairs(
        self, ranks: np.ndarray, is_last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs to merge in this pass and a mask of symbols in fully merged words."""
        word_starts = np.append(0, np.flatnonzero(is_last) + 1)
        lengths = np.diff(word_starts)
        word_idx, chunk_idx = expand_ranges(
            np.zeros_like(lengths), -(-lengths // self._stretch)
        )
        chunk_starts = word_starts[word_idx] + chunk_idx * self._stretch
        chunk_min = np.minimum.reduceat(ranks, chunk_starts)
        local_min = chunk_min.copy()
        non_first = np.flatnonzero(chunk_idx)
        local_min[non_first] = np.minimum(
            local_min[non_first], chunk_min[non_first - 1]
        )
        local_min[non_first - 1] = np.minimum(
            local_min[non_first - 1], chunk_min[non_first]
        )
        is_local_min = ranks == np.repeat(
            local_min, np.diff(chunk_starts, append=len(ranks))
        )
        to_merge = np.flatnonzero(is_local_min & (ranks != _NO_MERGE))

        # Pairs overlap in a run such as "aaaa", so merge every other pair, starting from the left.
        run_starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        first_in_run = run_starts[np.searchsorted(run_starts, to_merge, "right") - 1]
        to_merge = to_merge[
            is_local_min[first_in_run] & ((to_merge - first_in_run) % 2 == 0)
        ]
        is_finished = (
            np.minimum.reduceat(chunk_min, np.flatnonzero(chunk_idx == 0)) == _NO_MERGE
        )
        return to_merge, np.repeat(is_finished, lengths)
