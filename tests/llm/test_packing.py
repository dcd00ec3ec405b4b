from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from stocklens.llm.packing import (
    find_optimal_boundaries,
    pack_by_length,
    pack_documents,
)
from stocklens.llm.tokens import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import create_df


def count_padded_tokens(histogram, bounds):
    return sum(
        n * min(b for b in bounds if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 6),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    bounds = find_optimal_boundaries(histogram, n_buckets)
    assert len(bounds) <= n_buckets
    assert count_padded_tokens(histogram, bounds) == min(
        count_padded_tokens(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_tie_resolves_to_lower_boundary():
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def test_batches_contain_each_token_once_and_respect_token_budget(spark, huge):
    rng = random.Random(7)
    rows = [(i, 17 if i % 3 else rng.randint(1, 300), 0) for i in range(600)]
    rows += [
        (0, 5, 0),
        (0, 5, 0),
        (None, 70, 0),
        (901, None, 0),
        (902, 0, 0),
        (903, -4, 0),
    ]
    options = {"max_length": 64, "n_buckets": 4, "batch_tokens": 256}
    schema = "doc_id long, n_tokens long, bucket long"
    packed = pack_by_length(create_df(huge, schema, rows), **options).collect()
    reordered = pack_by_length(
        create_df(spark, schema, rows[::-1]), **options
    ).collect()
    assert Counter(packed) == Counter(reordered)
    assert Counter(row[:3] for row in packed) == Counter(
        (i, start, min(64, n - start))
        for i, n, _ in rows
        for start in range(0, n or 0, 64)
    )
    bounds = find_optimal_boundaries(Counter(row.n_tokens for row in packed), 4)
    batches = defaultdict(list)
    for row in packed:
        assert (
            row.padded_length
            == bounds[row.bucket]
            == min(b for b in bounds if b >= row.n_tokens)
        )
        batches[row.batch_id, row.padded_length].append(row.batch_row)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(
        sorted(batch_rows) == list(range(len(batch_rows)))
        for batch_rows in batches.values()
    )
    assert all(
        len(batch_rows) * width <= 256 for (_, width), batch_rows in batches.items()
    )
    assert (
        sum(
            len(batch_rows) < 256 // width for (_, width), batch_rows in batches.items()
        )
        <= 4
    )


def test_packs_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, " the" * 300_000]
    packed_df = pack_documents(create_documents_df(spark, texts), Tokenizer(spark))
    token_counts = dict(packed_df.groupBy("doc_id").sum("n_tokens").collect())
    assert len(token_counts) == len(texts)
    assert (token_counts[0], token_counts[1], token_counts[len(texts) - 1]) == (
        1,
        1,
        300_001,
    )


def test_empty_table(spark):
    assert (
        pack_documents(create_documents_df(spark, []), Tokenizer(spark)).collect() == []
    )
