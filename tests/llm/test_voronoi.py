from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocklens.llm.voronoi import quantize, top_inner_products, build_voronoi_tiles
from stocklens.scratch import Workspace

SCHEMA = "vec_id long, vector array<long>"
RNG = np.random.default_rng(11)
CLUSTERED_VECTORS = np.eye(8, dtype=int)[
    RNG.integers(8, size=1200)
] * 2000 + RNG.integers(-3, 4, (1200, 8))
VECTOR_DATASETS = {
    "clustered": CLUSTERED_VECTORS,
    "uneven norms": RNG.integers(-9, 10, (500, 3)) * RNG.integers(0, 40, (500, 1)),
    "mostly ties": RNG.integers(-1, 2, (500, 2)) * (np.arange(500) % 3 > 0)[:, None],
}


def brute_force_top_k(queries, corpus, k):
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in corpus
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("shape", VECTOR_DATASETS)
def test_matches_brute_force_across_many_tiles(spark, shape):
    rows = list(enumerate(VECTOR_DATASETS[shape].tolist(), start=-20))
    queries, corpus = (
        spark.createDataFrame(data, SCHEMA) for data in (rows[::7], rows)
    )
    result = top_inner_products(
        queries, corpus, 5, queries_per_tile=16, rows_per_tile=100
    )
    assert sorted(result.collect()) == list(brute_force_top_k(rows[::7], rows, 5))


def test_tiling_prunes_clusters_far_from_queries(spark):
    df = spark.createDataFrame(
        enumerate(CLUSTERED_VECTORS.tolist()), "id long, vector array<long>"
    )
    with Workspace(spark) as workspace:
        tiles, _ = build_voronoi_tiles(
            workspace, df.filter("id < 40"), df, 5, 1, 10_000
        )
        candidate_counts = (
            tiles.filter("reach IS NULL").groupBy("group", "part").count()
        )
        assert (
            candidate_counts.agg(F.max("count")).first()[0] < len(CLUSTERED_VECTORS) / 5
        )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2**31 + 1, 1]), (2, [2**31 + 3]), (3, []), (4, [-1, 0, 7])]
    dropped_rows = [(4, [5, 5]), valid_rows[0], (None, [9]), (5, None), (6, [1, None])]
    df = spark.createDataFrame(valid_rows + dropped_rows, SCHEMA).selectExpr(
        "*", "0 id", "0 cell", "0 score"
    )
    assert sorted(top_inner_products(df, df, 5).collect()) == list(
        brute_force_top_k(valid_rows, valid_rows, 5)
    )


def test_scores_saturate_on_int64_overflow(spark):
    df = spark.createDataFrame(
        [(1, [1e30]), (2, [3e30])], "vec_id long, raw array<float>"
    )
    df = df.withColumn("vector", quantize(F.col("raw")))
    assert {row.score for row in top_inner_products(df, df, 1).collect()} == {2**63 - 1}


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.5, -0.001], [1.0, None], [float("nan")], [float("-inf")], None]
    df = spark.createDataFrame([(v,) for v in vectors], "raw array<float>")
    assert [row[0] for row in df.select(quantize(F.col("raw"))).collect()] == [
        [128, -1]
    ] + [None] * 4


def test_empty_tables(spark):
    df = spark.createDataFrame([(1, [1])], SCHEMA)
    assert top_inner_products(df.limit(0), df, 5).collect() == []
    assert top_inner_products(df, df.limit(0), 5).collect() == []
