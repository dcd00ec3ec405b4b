"""Build training batches from length buckets whose boundaries minimise padding."""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.tokens import Tokenizer
from stocklens.operators.running import RunningTotals
from stocklens.scratch import Workspace


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Count each document's tokens and assign batches with ``pack_by_length``.

    A null or empty text becomes one sequence containing only the end-of-text token. Long texts
    are split into as many sequences as needed, and empty input returns no rows.
    """
    lengths = documents.select(
        id_column, tokenizer.count(F.col(text_column)).alias("n_tokens")
    )
    return pack_by_length(lengths, id_column, **options)


def pack_by_length(
    documents: DataFrame,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
    max_length: int = 2048,
    n_buckets: int = 16,
    batch_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Plan padded batches that contain every token exactly once.

    Documents are split into sequences of at most ``max_length`` tokens. Each sequence is padded
    to the upper boundary of its bucket, and a bucket's sequences fill batches of at most
    ``batch_tokens`` padded tokens, in a random order that is deterministic for a given seed and
    input. Only a bucket's last batch can be partial.

    Returns one row per sequence: the id, ``token_start`` and ``n_tokens`` within the document,
    ``bucket``, ``padded_length``, ``batch_id`` and ``batch_row``. Indices are consecutive from 0.
    Other columns are ignored. A null or non-positive length produces no sequence. Rows with a
    null or duplicate id are all packed. Ties between boundaries resolve to the lower one.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError(
            "there must be a bucket, and a batch must hold the longest sequence"
        )
    length = F.col("length")
    with Workspace(documents.sparkSession) as workspace:
        lengths = documents.select(id_column, F.col(length_column).cast("long"))
        starts = F.explode(F.sequence(F.lit(0), length - 1, F.lit(max_length)))
        sequences = (
            workspace.table(lengths.toDF("id", "length"))
            .filter(length > 0)
            .withColumn("token_start", starts)
            .withColumn(
                "length", F.least(length - F.col("token_start"), F.lit(max_length))
            )
        )
        # Safe to collect: at most max_length rows, regardless of corpus size.
        histogram = dict(sequences.groupBy(length).count().collect())
        bounds = find_optimal_boundaries(histogram, n_buckets) or [max_length]
        bucketed = sequences.withColumns(
            {
                "bucket": F.size(F.filter(F.lit(bounds), lambda bound: bound < length)),
                "draw": F.xxhash64(F.lit(seed), "id", "token_start"),
            }
        )
        ranked = RunningTotals(
            bucketed, ["bucket"], ["draw", "id", "token_start", "length"]
        )

    batch_sizes = [batch_tokens // bound for bound in bounds]
    n_batches = [
        -(-sum(n for size, n in histogram.items() if low < size <= high) // batch_size)
        for (low, high), batch_size in zip(pairwise([0, *bounds]), batch_sizes)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    row_index = F.col("rank") - 1
    batch_size = lookup_by_bucket(batch_sizes)
    first_batch = lookup_by_bucket([0, *accumulate(n_batches)])
    return (
        ranked.with_sums({"rank": F.lit(1)})
        .rows()
        .select(
            F.col("id").alias(id_column),
            "token_start",
            length.alias("n_tokens"),
            "bucket",
            lookup_by_bucket(bounds).alias("padded_length"),
            (first_batch + F.call_function("div", row_index, batch_size)).alias(
                "batch_id"
            ),
            (row_index % batch_size).alias("batch_row"),
        )
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return the ascending bucket upper bounds that minimise the total padded tokens.

    If ``cum_counts[j]`` sequences have one of the ``j`` shortest lengths, adding a bucket gives
    ``cost[j] = min(prev_cost[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i]))`` over
    ``i < j``. Each ``i`` defines a linear function of the length, so the convex hull trick finds
    all minima in linear time.
    """
    lengths = sorted(histogram)
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost, splits = {0: 0}, []
    for _ in range(min(n_buckets, len(lengths))):
        cost, split = _add_bucket(cost, lengths, cum_counts)
        splits.append(split)
    bounds, j = [], len(lengths)
    for split in reversed(splits):
        bounds.append(lengths[j - 1])
        j = split[j]
    return bounds[::-1]


def _add_bucket(
    prev_cost: dict[int, int], lengths: list[int], cum_counts: list[int]
) -> tuple[dict[int, int], dict[int, int]]:
    def compute_cost(i: int, j: int) -> int:
        return prev_cost[i] + lengths[j - 1] * (cum_counts[j] - cum_counts[i])

    def is_dominated(a: int, b: int, c: int) -> bool:
        delta_b = prev_cost[b] - prev_cost[a]
        delta_c = prev_cost[c] - prev_cost[a]
        return delta_c * (cum_counts[b] - cum_counts[a]) <= delta_b * (
            cum_counts[c] - cum_counts[a]
        )

    cost, split, hull = {}, {}, deque()
    for j in range(min(prev_cost) + 1, len(cum_counts)):
        if j - 1 in prev_cost:
            while len(hull) > 1 and is_dominated(hull[-2], hull[-1], j - 1):
                hull.pop()
            hull.append(j - 1)
        while len(hull) > 1 and compute_cost(hull[1], j) < compute_cost(hull[0], j):
            hull.popleft()
        cost[j], split[j] = compute_cost(hull[0], j), hull[0]
    return cost, split
