"""Join helpers for skewed data.

Adaptive query execution splits skewed partitions for some joins, but not for full outer joins
or when the other input comes directly from an aggregation on the join key. Those are the usual
cases here, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.scratch import checkpoint
from stocklens.tuning import rows_per_task, shuffle_partitions

# Caps the broadcast size. Any key beyond this limit has under 1/10,000 of the rows and is
# joined without salting.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 50_000
MAX_BROADCAST_BYTES = 32 << 20


class Skew(NamedTuple):
    """The hot keys of a join input with their ``n_salts``, and the column hashed for the salt."""

    hot_keys: DataFrame
    row_id: str


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def outer_merge(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key and disjoint non-key columns.

    Chained full joins reshuffle after every join. This needs one shuffle, or none if the inputs
    were just aggregated on the join keys.
    """
    union_df = union_by_name(dfs)
    return union_df.groupBy(*keys).agg(
        *(F.max(c).alias(c) for c in union_df.columns if c not in keys)
    )


def detect_skew(
    df: DataFrame, keys: Sequence[str], row_id: str, weight: str | None = None
) -> Skew:
    """Find the join keys whose row count exceeds the per-task target.

    Args:
        df: The join input, or an aggregate of it with row counts in the ``weight`` column.
        row_id: A non-null column of the join input that varies within a key.
    """
    n_rows = F.sum(weight) if weight else F.count("*")
    return Skew(_hot_keys(df.groupBy(*keys).agg(n_rows.alias("n_rows")), keys), row_id)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    skew: Skew,
    join_hint: str | None = None,
) -> DataFrame:
    """Compute ``df.join(table, keys, how)`` with salting, for an inner, left, right or full join.

    Each hot-key row in ``df`` gets one salt, and the few matching rows in ``table`` are replicated
    across all salts. Other keys are not replicated. ``join_hint`` is applied to ``table``.
    """
    df, table = _salt(df, table, keys, skew, "_left")
    table = table.hint(join_hint) if join_hint else table
    return _unsalt(df.join(table, [*keys, "_left_salt"], how), skew, "_left")


def skew_aware_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], row_id: str, how: str = "left"
) -> DataFrame:
    """Detect hot keys by counting the rows of ``df``, then run a ``salted_join``."""
    return salted_join(df, table, keys, how, detect_skew(df, keys, row_id))


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a materialised table's size as JSON is within ``MAX_BROADCAST_BYTES``."""
    n_bytes = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (n_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    weight: str | None = None,
) -> DataFrame:
    """Left or inner join with a materialised table, avoiding a shuffle of ``df`` where possible.

    Broadcasts the table if it ``fits_broadcast`` and otherwise falls back to ``salted_join``. If
    the table's ``weight`` column holds per-key row counts, skew detection need not scan ``df``.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), list(keys), how)
    skew = detect_skew(table if weight else df, keys, row_id, weight)
    return salted_join(df, table, keys, how, skew)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    row_ids: tuple[str, str],
) -> DataFrame:
    """Compute a many-to-many ``left.join(right, keys, how)``, salting both sides.

    Hot keys are identified by output row count, however small the input. Each hot key's output
    is partitioned into a grid of roughly square cells, which minimises replication of both sides.

    Args:
        row_ids: For each side, a non-null column that varies within a key.
    """
    sides = {"n_left": left, "n_right": right}
    counts = [
        df.groupBy(*keys).agg(F.count("*").alias(name)) for name, df in sides.items()
    ]
    n_left = F.col("n_left").cast("double")
    n_right = F.col("n_right")
    key_counts = outer_merge(counts, keys).fillna(1, ["n_left", "n_right"])
    hot_keys = checkpoint(
        _hot_keys(key_counts.withColumn("n_rows", n_left * n_right), keys)
    )
    if hot_keys.isEmpty():
        return left.join(right, list(keys), how)

    def build_skew(n_salts: Column, row_id: str) -> Skew:
        return Skew(
            hot_keys.withColumn("n_salts", n_salts).filter(F.col("n_salts") > 1), row_id
        )

    n_cells = F.col("n_salts")
    n_left_salts = F.least(F.ceil(F.sqrt(n_cells * n_left / n_right)), n_cells)
    left_skew = build_skew(n_left_salts, row_ids[0])
    right_skew = build_skew(F.ceil(n_cells / n_left_salts), row_ids[1])
    left, right = _salt(left, right, keys, left_skew, "_left")
    right, left = _salt(right, left, keys, right_skew, "_right")
    # A fixed partition count stops Spark from coalescing cells with small input but large output.
    join_keys = [*keys, "_left_salt", "_right_salt"]
    n_partitions = shuffle_partitions(left.sparkSession)
    joined_df = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys, how
    )
    return _unsalt(_unsalt(joined_df, left_skew, "_left"), right_skew, "_right")


def _hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    n_tasks = F.ceil(F.col("n_rows") / rows_per_task(key_counts.sparkSession))
    return (
        key_counts.filter(n_tasks > 1)
        .orderBy(F.desc("n_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .withColumn("n_salts", F.least(n_tasks, F.lit(MAX_SALTS)))
    )


def _salt(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], skew: Skew, prefix: str
) -> tuple[DataFrame, DataFrame]:
    hot_keys = F.broadcast(skew.hot_keys.select(*keys, "n_salts"))
    n_salts = F.coalesce("n_salts", F.lit(1))
    salted_df = df.join(hot_keys, list(keys), "left").select(
        *df.columns, F.pmod(F.xxhash64(skew.row_id), n_salts).alias(f"{prefix}_salt")
    )
    replicated_df = other_df.join(hot_keys, list(keys), "left").select(
        *other_df.columns,
        F.col("n_salts").alias(f"{prefix}_copies"),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias(f"{prefix}_salt"),
    )
    return salted_df, replicated_df


def _unsalt(joined_df: DataFrame, skew: Skew, prefix: str) -> DataFrame:
    # Drop unmatched replicas: the original row does have matches, under other salt values.
    is_unmatched_replica = (
        F.col(f"{prefix}_copies").isNotNull() & F.col(skew.row_id).isNull()
    )
    return joined_df.filter(~is_unmatched_replica).drop(
        f"{prefix}_salt", f"{prefix}_copies"
    )
