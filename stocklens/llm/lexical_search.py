"""Exact top-k BM25 search over an inverted index using Block-Max MaxScore.

MaxScore (Turtle and Flood, 1995) sorts a query's posting lists by their maximum score contribution.
The lowest-scoring lists whose combined upper bound cannot exceed the current k-th best score are
non-essential: only documents in the remaining lists are candidates. Block-level upper bounds
(Ding and Suel, 2011) then prune most candidates before any block of a non-essential list is
decompressed.

Only the compressed posting lists of the query terms are shuffled. A task searches one shard at a
time for a bounded group of queries and merges their top-k heaps incrementally, so each shard is
pruned using the top scores of earlier shards. Per-task hits are then merged into the final top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.arrays import ROW_OVERHEAD_BYTES, expand_ranges
from stocklens.llm.inverted_index import (
    ALL_DOCUMENTS,
    PostingLists,
    build_index,
    extract_terms,
)
from stocklens.operators.joins import broadcast_or_salted_join, union_by_name
from stocklens.scratch import Workspace, materialize
from stocklens.tuning import shuffle_partitions

QUERY_GROUP_BYTES = 1 << 20

# Documents are scanned in growing windows, and the score threshold is updated after each one.
# _WINDOW_CELLS caps the window size multiplied by the query's number of posting lists.
_FIRST_WINDOW = 256
_WINDOW_GROWTH = 4
_WINDOW_CELLS = 1 << 21

_HITS_SCHEMA = pa.schema(dict.fromkeys(["query", "doc_id", "score"], pa.int64()))
_NO_SCORES = np.empty(0, np.int64)


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so summation order cannot change a score or break a tie.

    Attributes:
        n_docs, n_terms: The total numbers of documents and term occurrences in the corpus.
        k1_tenths: The term frequency saturation parameter k1, in tenths.
        b_percent: The document length normalization parameter b, as a percentage below 100.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency in thousandths."""
        return F.floor(1000 * F.ln((2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization term for the denominator of ``impact``."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def impact(term_freqs: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the term frequency component of the score, before IDF weighting."""
        return 10**9 * term_freqs // (1000 * term_freqs + damping)

    def highest_impact(
        self, max_count: np.ndarray, min_spacing: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each block's impact, allowing for rounding in ``damping``."""
        per_term = self.b_percent * self.n_docs / self.n_terms
        per_occurrence = (99 - self.b_percent) / max_count + per_term * min_spacing
        return (10**9 / (1000 + self.k1_tenths * per_occurrence)).astype(np.int64) + 1


def search_documents(
    documents_df: DataFrame, queries_df: DataFrame, k: int = 10
) -> DataFrame:
    """Build a temporary index from ``doc_id`` and ``text`` and query it with ``search_index``."""
    with Workspace(documents_df.sparkSession) as workspace:
        return search_index(workspace.table(build_index(documents_df)), queries_df, k)


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    group_bytes: int = QUERY_GROUP_BYTES,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A score is the sum of ``Bm25`` weight times impact over the query's terms, including repeats,
    and must be positive. Ties are broken by ascending document id. Queries may be of any length.
    Null, empty and unmatched queries return no rows, as does an empty index or query table.
    Queries are deduplicated on id and text, and each distinct query is ranked separately, even
    if its id is null or shared. Other columns are ignored.

    Args:
        index_df: The stored output of one or more ``build_index`` calls. Duplicate shards raise.
        queries_df: Queries with ``item_id`` and ``text`` columns.
        group_bytes: The bytes of query text a task processes at a time. Does not affect results.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent < 100:
        raise ValueError(
            "k must be positive, k1 not negative, and b from 0 to 99 percent"
        )
    spark = index_df.sparkSession
    n_terms = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, n: acc + n)
    totals_df = index_df.filter(F.col("term") == ALL_DOCUMENTS).agg(
        F.sum("n_docs"), F.sum(n_terms)
    )
    bm25 = Bm25(*(total or 0 for total in totals_df.first()), k1_tenths, b_percent)
    # Each task attempt unpickles its own copy, so retries never count a shard twice.
    searcher = ShardSearcher(bm25, k)

    def search_shard(cell: pa.Table) -> pa.Table:
        return searcher.hits(cell)

    with Workspace(spark) as workspace:
        distinct_df = queries_df.select(
            "item_id", F.col("text").cast("string")
        ).distinct()
        keyed_queries_df = workspace.table(
            distinct_df.withColumn("query", F.monotonically_increasing_id())
        )
        requests_df = _build_search_requests(
            workspace, keyed_queries_df, index_df, bm25, group_bytes
        )
        # Searches are expensive for their input size, so fix the partition count to avoid coalescing.
        hits_df = (
            broadcast_or_salted_join(
                index_df, requests_df, ["term"], "shard", "inner", weight="n_shards"
            )
            .repartition(shuffle_partitions(spark), "shard", "group")
            .groupBy("group", "shard")
            .applyInArrow(search_shard, "query long, doc_id long, score long")
        )
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top_k_df = hits_df.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        results_df = top_k_df.join(keyed_queries_df, "query")
        return materialize(results_df.select("item_id", "rank", "doc_id", "score"))


def _build_search_requests(
    workspace: Workspace,
    queries_df: DataFrame,
    index_df: DataFrame,
    bm25: Bm25,
    group_bytes: int,
) -> DataFrame:
    """Return one row per query ``group`` and indexed ``term``, with its weight and its queries."""
    n_bytes = (
        queries_df.agg(F.sum(F.octet_length("text") + ROW_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    group = F.pmod(F.xxhash64("query"), F.lit(math.ceil(n_bytes / group_bytes))).alias(
        "group"
    )
    query_terms_df = workspace.table(
        queries_df.select(
            group, "query", F.explode_outer(extract_terms(F.col("text"))).alias("term")
        )
        .groupBy("group", "term", "query")
        .agg(F.count("*").alias("repeats"))
        .groupBy("group", "term")
        .agg(F.collect_list(F.struct("query", "repeats")).alias("askers"))
    )
    metadata_requests_df = query_terms_df.select(
        "group", F.lit(ALL_DOCUMENTS).alias("term")
    ).distinct()
    query_terms_df = union_by_name([query_terms_df, metadata_requests_df])
    terms_df = workspace.table(query_terms_df.select("term").distinct())
    weights_df = workspace.table(
        broadcast_or_salted_join(
            index_df.select("term", "shard", "n_docs"),
            terms_df,
            ["term"],
            "shard",
            "inner",
        )
        .groupBy("term")
        .agg(
            bm25.weight(F.sum("n_docs")).alias("weight"), F.count("*").alias("n_shards")
        )
    )
    return workspace.table(query_terms_df.join(weights_df, "term"))


class ShardSearcher:
    """Searches shards sequentially, tracking the top ``k`` scores per query in the current group."""

    def __init__(self, bm25: Bm25, k: int) -> None:
        self._bm25, self._k = bm25, k
        self._group: int | None = None
        self._heaps: dict[int, np.ndarray] = {}

    def hits(self, cell: pa.Table) -> pa.Table:
        """Return top-k candidates from one shard's index rows joined to one group's requests."""
        is_metadata = pc.equal(cell["term"], ALL_DOCUMENTS)
        metadata = cell.filter(is_metadata)
        postings = cell.filter(pc.invert(is_metadata))
        if len(metadata) > 1:
            raise ValueError(
                f"shard {metadata['shard'][0]} of the index was stored more than once"
            )
        if not len(postings):
            return _HITS_SCHEMA.empty_table()
        if (group := cell["group"][0].as_py()) != self._group:
            self._group, self._heaps = group, {}
        doc_ids, lengths = (
            metadata[name][0].values.to_numpy() for name in ("doc_ids", "lengths")
        )
        scorer = MaxScore(PostingLists(postings), lengths, self._bm25)
        hits = []
        for query_id, list_ids, weights in _iter_query_postings(postings):
            previous_scores = self._heaps.get(query_id, _NO_SCORES)
            docs, scores = scorer.top(list_ids, weights, self._k, previous_scores)
            self._heaps[query_id] = np.sort(np.append(previous_scores, scores))[
                -self._k :
            ]
            hits.append([np.full(len(docs), query_id), doc_ids[docs], scores])
        return pa.table(list(np.hstack(hits)), schema=_HITS_SCHEMA)


def _iter_query_postings(
    postings: pa.Table,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query's id with the row indices and weights of its posting lists."""
    term_queries = postings["askers"].combine_chunks()
    list_ids = pc.list_parent_indices(term_queries).to_numpy()
    query_ids, repeats = (
        field.to_numpy() for field in term_queries.flatten().flatten()
    )
    weights = repeats * postings["weight"].to_numpy()[list_ids]
    query_order = np.argsort(query_ids)
    for start, end in pairwise(
        np.flatnonzero(np.diff(query_ids[query_order], prepend=-1, append=-1))
    ):
        indices = query_order[start:end]
        yield query_ids[indices[0]], list_ids[indices], weights[indices]


class MaxScore:
    """Block-Max MaxScore search over one shard, given its posting lists and document ``lengths``."""

    def __init__(self, postings: PostingLists, lengths: np.ndarray, bm25: Bm25) -> None:
        self._lists = postings
        self._damping = bm25.damping(lengths)
        self._block_max = bm25.highest_impact(postings.max_count, postings.min_spacing)
        self._list_max = np.maximum.reduceat(self._block_max, postings.first_block[:-1])

    def top(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
        previous_scores: np.ndarray = _NO_SCORES,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top documents and scores, omitting any known to rank below ``k`` others.

        Within the shard, ties go to the earlier document, so a later one must score strictly
        higher. ``previous_scores`` come from other shards, whose document ids may be higher, so a
        tie with one of them is enough to qualify.
        """
        upper_bounds = weights * self._list_max[list_ids]
        bound_order = np.argsort(upper_bounds)
        list_ids = list_ids[bound_order]
        weights = weights[bound_order]
        cumulative_bounds = np.cumsum(upper_bounds[bound_order])
        docs = scores = np.empty(0, np.int64)
        start = 0
        threshold = max(_kth_highest(previous_scores, k) - 1, 0)
        # Small windows are only needed to establish an initial threshold.
        window_size = len(self._damping) if threshold else _FIRST_WINDOW
        while start < len(self._damping) and threshold < cumulative_bounds[-1]:
            window_size = min(window_size, max(_WINDOW_CELLS // len(list_ids), 1))
            window = range(start, min(start + window_size, len(self._damping)))
            split = np.searchsorted(cumulative_bounds, threshold, "right")
            candidates, partial_scores = self._candidates(
                list_ids[split:], weights[split:], window
            )
            # Partial scores are lower bounds, so they can already raise the threshold.
            threshold = max(
                threshold,
                _kth_highest(np.hstack([previous_scores, scores, partial_scores]), k)
                - 1,
            )
            hits = self._survivors(
                list_ids[:split], weights[:split], candidates, partial_scores, threshold
            )
            docs, scores = np.hstack([(docs, scores), hits])
            top_indices = np.lexsort((docs, -scores))[:k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            threshold = max(
                _kth_highest(scores, k),
                _kth_highest(np.append(previous_scores, scores), k) - 1,
            )
            start = window.stop
            window_size = window_size * _WINDOW_GROWTH
        return docs, scores

    def _candidates(
        self, essential: np.ndarray, weights: np.ndarray, window: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window's documents found in an essential list, with their partial scores."""
        start_blocks = self._lists.seek(essential, window.start)
        end_blocks = self._lists.seek(essential, window.stop - 1) + 1
        end_blocks = np.minimum(end_blocks, self._lists.first_block[essential + 1])
        list_indices, blocks = expand_ranges(start_blocks, end_blocks - start_blocks)
        block_indices, docs, term_freqs = self._lists.decompress(blocks)
        in_window = (docs >= window.start) & (docs < window.stop)
        term_scores = weights[list_indices[block_indices]] * Bm25.impact(
            term_freqs, self._damping[docs]
        )
        scores = np.zeros(len(window), np.int64)
        np.add.at(scores, docs[in_window] - window.start, term_scores[in_window])
        return np.flatnonzero(scores) + window.start, scores[scores > 0]

    def _survivors(
        self,
        non_essential: np.ndarray,
        weights: np.ndarray,
        docs: np.ndarray,
        partial_scores: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose full score exceeds ``threshold``, with those scores.

        Each candidate's upper bound starts as its partial score plus its block maxima in the
        non-essential lists. Starting with the highest-scoring list, each block maximum is replaced
        by the exact contribution for the candidates that are still above the threshold.
        """
        blocks = self._lists.seek(non_essential[:, None], docs)
        in_list = blocks < self._lists.first_block[non_essential + 1, None]
        block_maxima = (
            self._block_max.take(blocks, mode="clip") * in_list * weights[:, None]
        )
        upper_bounds = partial_scores + block_maxima.sum(axis=0)
        active = np.flatnonzero(upper_bounds > threshold)
        for row in reversed(range(len(non_essential))):
            to_score = active[block_maxima[row, active] > 0]
            if not len(to_score):
                continue
            _, block_docs, term_freqs = self._lists.decompress(
                np.unique(blocks[row, to_score])
            )
            pos = np.searchsorted(block_docs, docs[to_score])
            impacts = Bm25.impact(term_freqs[pos], self._damping[block_docs[pos]]) * (
                block_docs[pos] == docs[to_score]
            )
            upper_bounds[to_score] += (
                weights[row] * impacts - block_maxima[row, to_score]
            )
            active = active[upper_bounds[active] > threshold]
        return docs[active], upper_bounds[active]


def _kth_highest(scores: np.ndarray, k: int) -> int:
    return np.partition(scores, -k)[-k] if len(scores) >= k else 0
