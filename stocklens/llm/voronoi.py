"""Exact top-k inner-product search as a Voronoi k-nearest-neighbour join.

Based on Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).
Vectors are lifted to a sphere with one extra dimension, where a higher inner product corresponds
to a shorter distance (Neyshabur and Srebro, 2015). Distances are used only to prune candidates;
every score is an exact integer.

Pruning effectiveness depends on the data. Well-separated clusters need only within-cluster
comparisons, whereas uniformly distributed high-dimensional vectors require an all-pairs
comparison, which runs in tiles of bounded size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.arrays import expand_ranges
from stocklens.scratch import Workspace, materialize
from stocklens.sources.tables import empty_table
from stocklens.tuning import shuffle_partitions

NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Caps the size of the cell summaries. The routing table has at most MAX_PIVOTS squared rows.
MAX_PIVOTS = 1024

_TOLERANCE = 1e-6
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
_CHUNK_ROWS = 256


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or non-finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    queries_per_tile: int = 16_384,
    rows_per_tile: int = 65_536,
) -> DataFrame:
    """Return up to ``k`` highest-scoring corpus rows per query, as ``NEIGHBOURS_SCHEMA`` rows.

    Both inputs hold integer ids and integer vectors; other columns are ignored. A query never
    matches the row with its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the smallest vector. Short vectors
    are zero-padded, and scores saturate at the 64-bit limits. The result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    with Workspace(spark) as workspace:
        inputs = (
            workspace.table(_prepare_vectors(df, id_column, vector_column))
            for df in (queries, corpus)
        )
        tiles = build_voronoi_tiles(
            workspace, *inputs, k, queries_per_tile, rows_per_tile
        )
        if tiles is None:
            return empty_table(spark, NEIGHBOURS_SCHEMA)
        tiled_df, sphere = tiles
        tile_keys = ["group", "part", "block"]
        candidates = (
            tiled_df.repartition(shuffle_partitions(spark), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                lambda table: _search_tile(table, sphere, k),
                "query_id long, vec_id long, score long",
            )
        )
        score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        top_k = candidates.withColumn("rank", F.row_number().over(score_window)).filter(
            F.col("rank") <= k
        )
        return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


@dataclass(frozen=True)
class Sphere:
    """The space in which distances are measured, and its Voronoi pivots."""

    n_dimensions: int
    max_norm: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix = np.zeros((len(vectors), self.n_dimensions), np.int64)
        matrix[expand_ranges(np.zeros_like(lengths), lengths)] = pc.list_flatten(
            vectors
        ).to_numpy()
        return matrix

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = self.matrix(vectors).astype(float)
        if is_query:
            points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
            return np.column_stack([points, np.zeros(len(points))])
        points /= self.max_norm
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))]
        )

    def to_pivots(self, points: np.ndarray) -> np.ndarray:
        squared_norms = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)
        return np.sqrt(np.maximum(squared_norms - 2 * points @ self.pivots.T, 0))

    def with_cells(self, df: DataFrame, is_query: bool) -> DataFrame:
        """Add each row's nearest pivot as ``cell`` and its ``distance`` to that pivot."""

        def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
            cells = np.empty(len(vectors), np.int32)
            distances = np.empty(len(vectors))
            for start in range(0, len(vectors), _CHUNK_ROWS):
                chunk = slice(start, start + _CHUNK_ROWS)
                pivot_distances = self.to_pivots(self.lift(vectors[chunk], is_query))
                cells[chunk], distances[chunk] = pivot_distances.argmin(
                    axis=1
                ), pivot_distances.min(axis=1)
            return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])

        assignment = F.arrow_udf(find_nearest_pivot, "cell int, distance double")(
            "vector"
        )
        return df.withColumn("place", assignment).select("id", "vector", "place.*")


def build_voronoi_tiles(
    workspace: Workspace,
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    queries_per_tile: int,
    rows_per_tile: int,
) -> tuple[DataFrame, Sphere] | None:
    """Replicate queries and their candidate rows to tiles; return None if either input is empty.

    Nearby query cells form a ``group``. A cell with too many queries is split into ``part``s,
    and a group's corpus rows into ``block``s, bounding tile size regardless of skew or corpus size.
    """
    spark = corpus.sparkSession
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    (n_queries, query_dim, _), (n_rows, corpus_dim, max_squared_norm) = (
        df.agg(F.count("*"), F.max(F.size("vector")), F.max(squared_norm)).first()
        for df in (queries, corpus)
    )
    if not n_queries or not n_rows:
        return None
    sphere = Sphere(max(query_dim, corpus_dim), max(math.sqrt(max_squared_norm), 1))
    pivot_sample = corpus.orderBy(F.xxhash64("id")).limit(
        min(2 * math.isqrt(n_rows), MAX_PIVOTS)
    )
    sphere = replace(
        sphere, pivots=sphere.lift(pivot_sample.toArrow()["vector"], is_query=False)
    )
    queries = workspace.table(sphere.with_cells(queries, is_query=True))
    corpus = workspace.table(sphere.with_cells(corpus, is_query=False))

    query_cells, query_counts, query_radii = _summarize_cells(queries)
    corpus_cells, corpus_counts, corpus_radii = _summarize_cells(corpus)
    pivot_distances = sphere.to_pivots(sphere.pivots[query_cells])
    search_radii = _compute_search_radii(corpus, pivot_distances, query_radii, k)
    # A row closer to its pivot than this is outside the search radius of every query in the cell.
    min_distances = (
        pivot_distances[:, corpus_cells]
        - (query_radii + search_radii)[:, None]
        - _TOLERANCE
    )

    cell_groups = _group_cells(
        pivot_distances[:, query_cells], query_counts, queries_per_tile
    )
    groups = range(cell_groups.max() + 1)
    min_distances = np.array(
        [min_distances[cell_groups == group].min(axis=0) for group in groups]
    )
    is_candidate = min_distances <= corpus_radii
    n_parts = np.ceil(np.bincount(cell_groups, query_counts) / queries_per_tile).astype(
        int
    )
    min_blocks = math.ceil(spark.sparkContext.defaultParallelism / n_parts.sum())
    n_blocks = np.maximum(
        -(-(is_candidate @ corpus_counts) // rows_per_tile), min_blocks
    )

    def join_routing_table(
        df: DataFrame, group: np.ndarray, **columns: np.ndarray
    ) -> DataFrame:
        sizes = {"group": group, "n_parts": n_parts[group], "n_blocks": n_blocks[group]}
        return df.join(
            F.broadcast(spark.createDataFrame(pa.table(sizes | columns))), "cell"
        )

    def hash_to_bucket(count_column: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(count_column)), count_column)

    def explode_buckets(count_column: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))

    group, cell = np.nonzero(is_candidate)
    corpus = join_routing_table(
        corpus, group, cell=corpus_cells[cell], needed_from=min_distances[group, cell]
    )
    corpus = corpus.filter(F.col("distance") >= F.col("needed_from"))
    queries = join_routing_table(
        queries, cell_groups, cell=query_cells, reach=search_radii
    )
    common_columns = ["id", "vector", "cell", "distance", "group"]
    tiles = queries.select(
        *common_columns,
        hash_to_bucket("n_parts").alias("part"),
        explode_buckets("n_blocks").alias("block"),
        "reach",
    ).union(
        corpus.select(
            *common_columns,
            explode_buckets("n_parts"),
            hash_to_bucket("n_blocks"),
            F.lit(None),
        )
    )
    return tiles, sphere


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    df = df.select(
        F.col(id_column).cast("long"), F.col(vector_column).cast("array<long>")
    )
    df = df.toDF("id", "vector").dropna().filter(F.forall("vector", F.isnotnull))
    return df.groupBy("id").agg(F.min("vector").alias("vector"))


def _summarize_cells(df: DataFrame) -> list[np.ndarray]:
    """Return the ids, row counts and radii of the non-empty cells."""
    summary = df.groupBy("cell").agg(F.count("*"), F.max("distance")).toArrow()
    return [column.to_numpy() for column in summary.sort_by("cell").columns]


def _compute_search_radii(
    corpus: DataFrame, pivot_distances: np.ndarray, query_radii: np.ndarray, k: int
) -> np.ndarray:
    """Return a radius per query cell covering each query's k neighbours, excluding self-matches."""
    distance_window = Window.partitionBy("cell").orderBy("distance")
    nearest = corpus.withColumn("n", F.row_number().over(distance_window)).filter(
        F.col("n") <= k + 1
    )
    cells, distances = (
        c.to_numpy() for c in nearest.select("cell", "distance").toArrow().columns
    )
    if len(cells) <= k:
        return np.full(len(query_radii), np.inf)
    return (
        query_radii
        + [np.partition(row[cells] + distances, k)[k] for row in pivot_distances]
        + _TOLERANCE
    )


def _group_cells(
    pivot_distances: np.ndarray, query_counts: np.ndarray, limit: int
) -> np.ndarray:
    """Assign group ids by merging each cell with its nearest unassigned ones, up to ``limit`` queries."""
    cell_groups = np.full(len(query_counts), -1)
    while len(unassigned := np.flatnonzero(cell_groups < 0)):
        nearest = unassigned[
            np.argsort(pivot_distances[unassigned[0], unassigned], kind="stable")
        ]
        n_cells = max(
            np.searchsorted(np.cumsum(query_counts[nearest]), limit, "right"), 1
        )
        cell_groups[nearest[:n_cells]] = cell_groups.max() + 1
    return cell_groups


def _search_tile(tile: pa.Table, sphere: Sphere, k: int) -> pa.Table:
    """Return the top-k matches per query in one tile. Query rows have a non-null ``reach``."""
    is_query = pc.is_valid(tile["reach"])
    queries = tile.filter(is_query)
    corpus = tile.filter(pc.invert(is_query)).sort_by("cell")
    query_ids = queries["id"].to_numpy()
    search_radii = queries["reach"].to_numpy().copy()
    corpus_ids, cells, distances = (
        corpus[name].to_numpy() for name in ("id", "cell", "distance")
    )
    query_matrix = sphere.matrix(queries["vector"])
    corpus_matrix = sphere.matrix(corpus["vector"])
    points = sphere.lift(queries["vector"], is_query=True)
    squared_norms = (points**2).sum(axis=1)
    scale = np.maximum(np.linalg.norm(query_matrix, axis=1), 1) * sphere.max_norm

    best_scores = np.full((len(query_matrix), k), _LOWEST)
    best_ids = np.full((len(query_matrix), k), _LOWEST)
    boundaries = {
        *np.flatnonzero(np.diff(cells)) + 1,
        *range(0, len(corpus_ids), _CHUNK_ROWS),
        len(corpus_ids),
    }
    for start, end in pairwise(sorted(boundaries)):
        pivot_distances = np.sqrt(
            np.maximum(
                squared_norms + 1 - 2 * (points @ sphere.pivots[cells[start]]), 0
            )
        )
        active = np.flatnonzero(
            pivot_distances - distances[start:end].max() <= search_radii + _TOLERANCE
        )
        scores = _exact_inner_products(query_matrix[active], corpus_matrix[start:end])
        chunk_ids = corpus_ids[start:end]
        scores[query_ids[active, None] == chunk_ids] = _LOWEST
        kth_score = best_scores[active, -1:]
        kth_id = best_ids[active, -1:]
        improves_top_k = (
            (scores > kth_score) | (scores == kth_score) & (chunk_ids < kth_id)
        ).any(axis=1)
        active = active[improves_top_k]
        scores = scores[improves_top_k]
        merged_ids = np.hstack(
            [best_ids[active], np.broadcast_to(chunk_ids, scores.shape)]
        )
        merged_scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((merged_ids, ~merged_scores))[:, :k]
        best_scores[active] = np.take_along_axis(merged_scores, order, axis=1)
        best_ids[active] = np.take_along_axis(merged_ids, order, axis=1)
        active = active[best_scores[active, -1] > _LOWEST + 1]
        kth_distance = np.sqrt(
            np.maximum(
                squared_norms[active] + 1 - best_scores[active, -1] / scale[active] * 2,
                0,
            )
        )
        search_radii[active] = np.minimum(search_radii[active], kth_distance)

    query_idx, rank_idx = np.nonzero(best_scores > _LOWEST)
    columns = [
        query_ids[query_idx],
        best_ids[query_idx, rank_idx],
        best_scores[query_idx, rank_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in float64 if exact, else in arbitrary-precision integers."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return (left.astype(object) @ right.T).clip(_LOWEST + 1, _HIGHEST).astype(np.int64)
