from __future__ import annotations

import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from stocklens.llm import inverted_index, lexical_search
from stocklens.llm.inverted_index import PostingLists, build_index, index_shard
from stocklens.llm.lexical_search import (
    Bm25,
    MaxScore,
    ShardSearcher,
    search_documents,
    search_index,
)
from stocklens.operators import joins
from stocklens.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df

QUERY_SCHEMA = "item_id long, text string"
TEXT_STRATEGY = st.text("abcAé   -", max_size=30)


def count_terms(text):
    lowered = (text or "").encode().lower().decode()
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


class BruteForceSearcher:
    """Reference BM25 implementation that scores every document for each query."""

    def __init__(self, docs, k1=8, b=75):
        self.docs = [
            (i, terms)
            for i, text in docs
            if i is not None and (terms := count_terms(text))
        ]
        self.holders = Counter(term for _, terms in self.docs for term in terms)
        self.bm25 = Bm25(
            len(self.docs), sum(terms.total() for _, terms in self.docs), k1, b
        )

    def weights(self, query):
        n = len(self.docs)
        return {
            term: query_tf
            * math.floor(1000 * math.log((2 * n + 2) / (2 * self.holders[term] + 1)))
            for term, query_tf in count_terms(query).items()
            if term in self.holders
        }

    def top(self, query, k):
        weights, scored, (n, total_length, k1, b) = (
            self.weights(query),
            [],
            vars(self.bm25).values(),
        )
        for doc_id, tf in self.docs:
            length_norm = 100 - b + b * tf.total() * n // total_length
            term_scores = (
                weights[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in tf
                if t in weights
            )
            scored.append((-sum(term_scores), doc_id))
        return [(doc_id, -score) for score, doc_id in sorted(scored)[:k] if score]


class SingleShardSearcher:
    def __init__(self, texts, **bm25_params):
        self.plain = BruteForceSearcher(enumerate(texts), **bm25_params)
        index = index_shard(0, pa.table({"doc_id": range(len(texts)), "text": texts}))
        self.listing = index[:1].to_pylist()[0]
        self.terms = index["term"].to_pylist()[1:]
        self.lists = PostingLists(index[1:])
        self.searcher = MaxScore(
            self.lists, np.array(self.listing["lengths"]), self.plain.bm25
        )

    def top(self, query, k):
        weighted_terms = [
            (self.terms.index(term), weight)
            for term, weight in self.plain.weights(query).items()
        ]
        docs, scores = self.searcher.top(*np.array(weighted_terms).T, k)
        return [
            (self.listing["doc_ids"][doc], score) for doc, score in zip(docs, scores)
        ]


def make_task_input(shard, docs, weights, group=0):
    """Build one shard's search task input for a single query with the given term weights."""
    rows = index_shard(
        shard, pa.table(list(zip(*docs)), ["doc_id", "text"])
    ).to_pylist()
    query_fields = {"group": group, "askers": [{"query": group, "repeats": 1}]}
    selected_rows = (row for row in rows if row["doc_ids"] or row["term"] in weights)
    return pa.Table.from_pylist(
        [
            row | query_fields | {"weight": weights.get(row["term"], 0)}
            for row in selected_rows
        ]
    )


def get_top_k_hits(hits, k):
    pairs = [
        (hit["doc_id"], hit["score"]) for table in hits for hit in table.to_pylist()
    ]
    return sorted(pairs, key=lambda pair: (-pair[1], pair[0]))[:k]


def make_zipf_texts(rng, n_texts):
    """Generate random texts whose word frequencies follow Zipf's law."""
    words = [f"w{n}" for n in range(5000)]
    weights = np.cumsum(1 / np.arange(1, 5001)).tolist()
    return [
        " ".join(rng.choices(words, cum_weights=weights, k=rng.randint(5, 80)))
        for _ in range(n_texts)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEXT_STRATEGY, max_size=40),
    TEXT_STRATEGY,
    st.integers(1, 4),
    st.integers(0, 20),
    st.integers(0, 99),
)
def test_pruning_preserves_ranking(texts, query, k, k1, b):
    with patch.object(inverted_index, "BLOCK_POSTINGS", 2), patch.object(
        lexical_search, "_FIRST_WINDOW", 1
    ):
        shard = SingleShardSearcher([*texts, "a"], k1=k1, b=b)
        assert shard.top(f"a {query}", k) == shard.plain.top(f"a {query}", k)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.sampled_from(["a", "b", "a b"]) | TEXT_STRATEGY
        ),
        max_size=30,
    ),
    TEXT_STRATEGY,
    st.integers(1, 4),
)
def test_cross_shard_pruning_preserves_ranking_and_tie_breaks(sharded_texts, query, k):
    docs = [(doc_id, f"z {text}") for doc_id, (_, text) in enumerate(sharded_texts)]
    reference = BruteForceSearcher(docs)
    query = f"a {query}"
    searcher = ShardSearcher(reference.bm25, k)
    hits = []
    for shard in sorted({shard for shard, _ in sharded_texts}):
        shard_docs = [
            doc
            for doc, (doc_shard, _) in zip(docs, sharded_texts)
            if doc_shard == shard
        ]
        hits.append(
            searcher.hits(make_task_input(shard, shard_docs, reference.weights(query)))
        )
    assert get_top_k_hits(hits, k) == reference.top(query, k)


def test_lower_doc_id_in_later_shard_wins_tie():
    shards = [[(8, "a"), (9, "b")], [(1, "a"), (2, "b")]]
    reference = BruteForceSearcher(sum(shards, []))
    searcher = ShardSearcher(reference.bm25, 1)
    hits = [
        searcher.hits(make_task_input(n, docs, reference.weights("a")))
        for n, docs in enumerate(shards)
    ]
    assert [doc_id for doc_id, _ in get_top_k_hits(hits, 1)] == [1]


def test_later_shards_prune_hits_below_top_k_threshold():
    docs = list(enumerate(make_zipf_texts(random.Random(4), 3000)))
    query = "w0 w1 w5 w20 w90"
    reference = BruteForceSearcher(docs)
    searcher = ShardSearcher(reference.bm25, 10)
    hits = [
        searcher.hits(make_task_input(n, docs[n::30], reference.weights(query)))
        for n in range(30)
    ]
    assert get_top_k_hits(hits, 10) == reference.top(query, 10)
    assert sum(map(len, hits)) < 30 * 10 / 4


def test_postings_round_trip_and_impacts_are_bounded_by_block_maxima():
    texts = [
        *make_zipf_texts(random.Random(1), 300),
        *["w0"] * 17_000,
        "w4999 " * 20_000,
    ]
    shard = SingleShardSearcher(texts)
    postings, bm25 = shard.lists, shard.plain.bm25
    block_ids, docs, counts = postings.decompress(np.arange(postings.first_block[-1]))
    actual = zip(np.array(shard.terms)[postings.list_of[block_ids]], docs, counts)
    assert sorted(actual) == sorted(
        (t, i, n) for i, terms in shard.plain.docs for t, n in terms.items()
    )
    impacts = bm25.impact(
        counts, bm25.damping(np.array(shard.listing["lengths"]))[docs]
    )
    assert (
        impacts
        <= bm25.highest_impact(postings.max_count, postings.min_spacing)[block_ids]
    ).all()


def test_block_max_pruning_skips_most_blocks_of_common_terms():
    shard = SingleShardSearcher(make_zipf_texts(random.Random(2), 20_000))
    query = "w0 w1 w2 w3 w90 w400"
    n_blocks = np.diff(shard.lists.first_block)[
        [shard.terms.index(t) for t in query.split()]
    ].sum()
    with patch.object(
        shard.lists, "decompress", wraps=shard.lists.decompress
    ) as decompress_spy:
        assert shard.top(query, 10) == shard.plain.top(query, 10)
    assert (
        sum(len(call.args[0]) for call in decompress_spy.call_args_list) < n_blocks / 3
    )


@pytest.mark.parametrize(
    "broadcast_bytes, group_bytes", [(0, 200_000), (joins.MAX_BROADCAST_BYTES, 1 << 20)]
)
def test_rankings_match_brute_force(huge, monkeypatch, broadcast_bytes, group_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    long_text = prose(rng, 200_000)
    texts = [
        *make_zipf_texts(rng, 1500),
        *["W7, w8!"] * 700,
        *EDGE_CASE_TEXTS,
        f"{long_text} needle",
        "É",
    ]
    docs = list(zip(rng.sample(range(-9000, 9000), len(texts)), texts))
    docs += [docs[0], docs[0], (None, "needle")]
    query_texts = [
        *make_zipf_texts(rng, 20),
        *EDGE_CASE_TEXTS,
        "w7 w8 w7",
        "needle",
        "é",
        texts[0],
        long_text[:400_000],
    ]
    items = [*enumerate(query_texts), (None, "w1"), (0, "w2")]
    docs_df = create_df(
        huge, "doc_id long, text string, term long, shard long", docs
    ).repartition(4)
    index_df = materialize(build_index(docs_df, shard_bytes=1))
    queries_df = create_df(
        huge, f"{QUERY_SCHEMA}, query long, score long", items + items[:3]
    )
    reference = BruteForceSearcher(docs)
    expected = [
        (i, rank, *hit)
        for i, text in items
        for rank, hit in enumerate(reference.top(text, 5), 1)
    ]
    result_df = search_index(index_df, queries_df, 5, group_bytes=group_bytes)
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_term_in_every_document_scores_zero(spark):
    docs_df = create_documents_df(spark, ["all"] * 600 + ["all but"])
    result_df = search_documents(
        docs_df, create_df(spark, QUERY_SCHEMA, [(1, "all"), (2, "all but")])
    )
    assert [row[:3] for row in result_df.collect()] == [(2, 1, 600)]


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), ([None, "?"], [(1, "a")]), (["a"], [])]
)
def test_empty_tables(spark, texts, items):
    assert (
        search_documents(
            create_documents_df(spark, texts), create_df(spark, QUERY_SCHEMA, items)
        ).collect()
        == []
    )


def test_incremental_index_rankings_match_full_build(spark, tmp_path):
    rng = random.Random(12)
    path = str(tmp_path / "index")
    docs_df = create_documents_df(
        spark, [prose(rng, rng.randint(1, 80)) for _ in range(300)]
    )
    queries_df = create_df(spark, QUERY_SCHEMA, [(n, prose(rng, 12)) for n in range(8)])
    for batch_filter in ("doc_id < 40", "doc_id BETWEEN 40 AND 250", "doc_id > 250"):
        build_index(docs_df.filter(batch_filter)).write.mode("append").parquet(path)
    actual = search_index(spark.read.parquet(path), queries_df).collect()
    assert actual and sorted(actual) == sorted(
        search_documents(docs_df, queries_df).collect()
    )


def test_rejects_duplicate_shard(spark):
    index_df = materialize(
        build_index(create_documents_df(spark, ["one text", "another text"]))
    )
    queries_df = create_df(spark, QUERY_SCHEMA, [(1, "text")])
    with pytest.raises(PythonException, match="stored more than once"):
        search_index(index_df.unionByName(index_df), queries_df)
