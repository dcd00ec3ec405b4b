from __future__ import annotations

import random
from itertools import accumulate, combinations_with_replacement, pairwise

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stocklens.llm.sharding import (
    Boundary,
    assign_shards,
    find_minimax_boundaries,
    write_shards,
)
from tests.support import create_df


def split_into_shards(sizes, n_shards, budget):
    """Return the group sizes in each shard and the number of boundaries returned per fetch."""
    boundaries = [
        Boundary(i, total, i) for i, total in enumerate([0, *accumulate(sizes)])
    ]
    fetched = []

    def fetch(ranks):
        fetched.append(
            [boundaries[rank] for rank in ranks if 0 <= rank < len(boundaries)]
        )
        return fetched[-1]

    starts = [
        start.n_groups
        for start in find_minimax_boundaries(boundaries[-1], n_shards, fetch, budget)
    ]
    return [sizes[a:b] for a, b in pairwise([*starts, len(sizes)])], list(
        map(len, fetched)
    )


def count_required_shards(sizes, capacity):
    n_shards, load = 1, 0
    for size in sizes:
        n_shards, load = (
            (n_shards + 1, size) if load + size > capacity else (n_shards, load + size)
        )
    return n_shards


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 2, 5, 9, 80]), min_size=1, max_size=14),
    st.integers(1, 5),
)
def test_boundaries_minimize_max_shard_size(sizes, n_shards):
    shards, _ = split_into_shards(sizes, n_shards, budget=1)
    assert len(shards) == min(n_shards, len(sizes)) and all(shards)
    assert max(map(sum, shards)) == min(
        max(sum(sizes[a:b]) for a, b in pairwise([0, *split_points, len(sizes)]))
        for split_points in combinations_with_replacement(
            range(len(sizes)), n_shards - 1
        )
    )


def test_boundary_search_is_exact_without_fetching_most_groups():
    rng = random.Random(8)
    sizes = [int(rng.lognormvariate(7, 1.2)) for _ in range(500_000)]
    shards, fetch_sizes = split_into_shards(sizes, 40, budget=20_000)
    assert count_required_shards(sizes, max(map(sum, shards)) - 1) > 40 == len(shards)
    assert (
        max(fetch_sizes) <= 21_000
        and sum(fetch_sizes) < 50_000
        and len(fetch_sizes) < 10
    )


def test_oversized_group_does_not_skew_other_shards():
    shards, _ = split_into_shards([10] * 450 + [5000] + [10] * 450, 11, budget=100)
    assert sorted(map(sum, shards)) == [900] * 10 + [5000]


def test_sharding_colocates_groups_in_sort_order(huge, tmp_path):
    rng = random.Random(9)
    rows = [
        (i, "hot" if i % 3 == 0 else f"g{rng.randrange(90)}", i % 7, "x")
        for i in range(300)
    ]
    rows += [
        rows[1],
        (None, None, None, "x"),
        (301, None, -5, "x"),
        (302, "", 10**12, "x"),
    ]
    df = create_df(huge, "id long, key string, weight long, shard string", rows)
    sharded_df = assign_shards(df, 6, F.col("key"), F.col("weight"), F.col("id"))
    actual = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    expected = sorted(
        rows, key=lambda r: (r[1] is not None, r[1], -1 if r[0] is None else r[0])
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert len({(row.key, row.shard) for row in actual}) == len(
        {row.key for row in actual}
    )
    write_shards(sharded_df, 6, str(tmp_path / "shards"))
    for shard in range(6):
        (path,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        slots = pq.read_table(path)["slot"].to_pylist()
        assert slots == list(range(sum(row.shard == shard for row in actual)))


def test_empty_table(spark):
    key = F.col("id")
    assert assign_shards(spark.range(0), 3, key, key, key).collect() == []
