"""Partition ordered rows into contiguous shards, minimising the size of the largest shard.

The minimum capacity is found by binary search, and each candidate is checked by filling shards
greedily. Both steps need only the cumulative size at the group boundaries next to each split
point. The full set of boundaries stays in Spark. The driver fetches a bounded number at a time,
around the estimated split points, until every split that affects the result lies between two
adjacent boundaries.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.columns import unwrap_rows, wrap_rows
from stocklens.operators.running import RunningTotals
from stocklens.scratch import Workspace

MAX_SHARDS = 50_000

# Approximate number of boundaries fetched per iteration, with a minimum of 8 per split point.
_FETCH_BUDGET = 100_000


class Boundary(NamedTuple):
    """Cumulative group count, size and row count at the end of a group."""

    n_groups: int
    size: int
    n_rows: int


def assign_shards(
    df: DataFrame, n_shards: int, group_key: Column, size: Column, tie_break: Column
) -> DataFrame:
    """Add ``shard`` and ``slot``, both consecutive from 0, replacing columns of those names.

    Rows are ordered by ``group_key`` and then ``tie_break``, nulls first. Rows with the same
    ``group_key`` always stay in one shard. No other contiguous partitioning has a smaller largest
    shard. A group that exceeds the capacity gets its own shard while the others stay balanced,
    and a shard is empty only if there are fewer groups than shards.

    A null or negative ``size`` counts as 0. Duplicate rows each get their own slot, and empty
    input returns no rows.
    """
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be between 1 and {MAX_SHARDS}")
    spark = df.sparkSession
    weight = F.greatest(size.cast("long"), F.lit(0))
    with Workspace(spark) as workspace:
        keyed = workspace.table(
            wrap_rows(df, key=group_key, tie=tie_break, weight=weight)
        )
        groups = keyed.groupBy("key").agg(
            F.sum("weight").alias("weight"), F.count("*").alias("n")
        )
        sum_columns = dict(
            zip(Boundary._fields, [F.lit(1), F.col("weight"), F.col("n")])
        )
        totals = RunningTotals(groups, [], ["key"]).with_sums(sum_columns).rows()
        boundaries = workspace.table(totals.select(*Boundary._fields))

        def fetch_boundaries(ranks: Iterable[int]) -> list[Boundary]:
            requested = spark.createDataFrame(
                pa.table({"n_groups": pa.array(ranks, pa.int64())})
            )
            matched = boundaries.join(F.broadcast(requested), "n_groups", "left_semi")
            return [Boundary(*row) for row in matched.collect()]

        last = boundaries.agg(
            *(F.coalesce(F.max(c), F.lit(0)) for c in Boundary._fields)
        ).first()
        starts = find_minimax_boundaries(Boundary(*last), n_shards, fetch_boundaries)
        ordered = (
            RunningTotals(keyed, [], ["key", "tie"])
            .with_sums({"rank": F.lit(1)})
            .rows()
        )

    shard_offsets = F.lit(np.array([start.n_rows for start in starts], np.int64))
    assigned = ordered.withColumn("shard", F.lit(0))
    # Binary search over the shards' starting row offsets, one projection per step.
    for bit in reversed(range(len(starts).bit_length())):
        candidate = F.col("shard") + (1 << bit)
        is_past_start = F.get(shard_offsets, candidate) < F.col("rank")
        assigned = assigned.withColumn(
            "shard", F.when(is_past_start, candidate).otherwise(F.col("shard"))
        )
    slot = F.col("rank") - 1 - shard_offsets[F.col("shard")]
    return unwrap_rows(assigned, shard=F.col("shard"), slot=slot)


def write_shards(assigned: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write one Parquet file per shard in slot order to ``output_dir``, which must not exist."""
    ordered = assigned.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def find_minimax_boundaries(
    last: Boundary,
    n_shards: int,
    fetch_boundaries: Callable[[Iterable[int]], list[Boundary]],
    budget: int = _FETCH_BUDGET,
) -> list[Boundary]:
    """Return each shard's starting boundary, using ``fetch_boundaries`` for lookups by rank."""
    known = sorted({Boundary(0, 0, 0), last})
    budget_per_split = max(budget // (2 * n_shards), 8)
    while True:
        sizes, ranks = [b.size for b in known], [b.n_groups for b in known]

        def compute_splits(capacity: int) -> list[tuple[int, bool]]:
            return _fill_greedily(ranks, sizes, capacity, n_shards)

        def is_feasible(capacity: int) -> bool:
            return compute_splits(capacity)[-1][0] == last.n_groups

        capacity = bisect_left(range(last.size), True, key=is_feasible)
        splits = compute_splits(capacity)
        estimated = {
            rank
            for rank, is_exact in splits + compute_splits(max(capacity - 1, 0))
            if not is_exact
        }
        if not estimated:
            return [
                known[bisect_left(ranks, rank)] for rank, _ in splits[:-1] or splits
            ]
        ranks_to_fetch = set()
        for rank in estimated:
            upper = bisect_right(ranks, rank)
            low, high = ranks[upper - 1], ranks[upper]
            ranks_to_fetch.update(
                range(low, high, -(-(high - low) // (budget_per_split // 2)))
            )
            ranks_to_fetch.update(
                range(rank - budget_per_split // 4, rank + budget_per_split // 4 + 1)
            )
        known = sorted(
            known + fetch_boundaries(sorted(ranks_to_fetch.difference(ranks)))
        )


def _fill_greedily(
    ranks: list[int], sizes: list[int], capacity: int, n_shards: int
) -> list[tuple[int, bool]]:
    """Return ``(cumulative group count, is_exact)`` at the start and after each shard.

    A shard takes all the groups that fit, but at least one, and leaves one for each later shard.
    Groups between known boundaries are assumed to be of equal size.
    """
    n_groups = ranks[-1]
    rank, size, splits = 0, 0, [(0, True)]
    while rank < n_groups and len(splits) <= n_shards:
        max_rank, is_exact = n_groups, True
        if (upper := bisect_right(sizes, size + capacity)) < len(sizes):
            max_rank = _interpolate(size + capacity, sizes, ranks, upper)
            is_exact = ranks[upper] - ranks[upper - 1] == 1
        if not is_exact:
            rank, size = max_rank, size + capacity
        else:
            rank = max(min(max_rank, n_groups - (n_shards - len(splits))), rank + 1)
            upper = bisect_left(ranks, rank)
            size = _interpolate(rank, ranks, sizes, upper)
            is_exact = ranks[upper] == rank
        splits.append((rank, is_exact))
    return splits


def _interpolate(x: int, xs: list[int], ys: list[int], upper: int) -> int:
    lower = upper - 1
    return ys[lower] + (x - xs[lower]) * (ys[upper] - ys[lower]) // (
        xs[upper] - xs[lower]
    )
