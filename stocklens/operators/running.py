"""Running totals over groups of any size.

A Spark window processes each group in a single task, and a global product ranking is one group.
This module range-partitions the rows into evenly sized slices, regardless of group boundaries.
Each slice evaluates its own window and then adds the carry-over from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.scratch import checkpoint

_SLICE_GROUP_KEYS = ["_slice", "_group"]


class RunningTotals:
    """Add running aggregates to ``df``; chain the ``with_`` calls and finish with ``rows()``.

    ``order_by`` must be unique within a group. Null partition keys form their own group.
    """

    def __init__(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[Column | str],
    ) -> None:
        group_key = F.struct(*partition_by) if partition_by else F.lit(0)
        partitioned = df.repartitionByRange(*partition_by, *order_by)
        # Range boundaries are sampled, so checkpoint to pin them before anything depends on them.
        self._rows = checkpoint(
            partitioned.withColumns(
                {"_slice": F.spark_partition_id(), "_group": group_key}
            )
        )
        self._n_slices = self._rows.rdd.getNumPartitions()
        self._in_order = Window.partitionBy(*_SLICE_GROUP_KEYS).orderBy(*order_by)

    def with_sums(
        self, values: Mapping[str, Column], totals: Mapping[str, str] | None = None
    ) -> RunningTotals:
        """Add a running sum of each value, up to and including the current row.

        ``totals`` adds group totals, mapping each output column name to a key of ``values``.
        """
        totals = totals or {}
        running_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {
            name: F.sum(value).over(running_window)
            + F.coalesce(f"_before_{name}", F.lit(0))
            for name, value in values.items()
        }
        for total_name, name in totals.items():
            columns[total_name] = F.coalesce(
                f"_all_{name}", F.sum(values[name]).over(full_window)
            )
        return self._extend(columns, F.sum, values)

    def with_earlier_max(self, name: str, value: Column) -> RunningTotals:
        """Add the maximum of ``value`` over the preceding rows; null on a group's first row."""
        preceding_window = self._in_order.rowsBetween(Window.unboundedPreceding, -1)
        preceding_max = F.greatest(
            F.max(value).over(preceding_window), F.col(f"_before_{name}")
        )
        return self._extend({name: preceding_max}, F.max, {name: value})

    def rows(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self._rows.drop(*_SLICE_GROUP_KEYS)

    def _extend(
        self,
        columns: dict[str, Column],
        agg_func: Callable[[Column], Column],
        values: Mapping[str, Column],
    ) -> RunningTotals:
        carry_columns = [
            f"_{scope}_{name}" for name in values for scope in ("before", "all")
        ]
        if self._n_slices > 1:
            partitioned = self._rows.repartitionById(self._n_slices, "_slice")
            df = partitioned.join(
                self._carry_over(agg_func, values), _SLICE_GROUP_KEYS, "left"
            )
        else:
            df = self._rows.withColumns(dict.fromkeys(carry_columns, F.lit(None)))
        self._rows = df.withColumns(columns).drop(*carry_columns)
        return self

    def _carry_over(
        self, agg_func: Callable[[Column], Column], values: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate over preceding slices and all slices for groups that cross a slice boundary.

        Only a slice's first and last groups can cross a boundary, so the result has at most two
        rows per slice and is safe to broadcast.
        """
        partial_aggs = self._rows.groupBy(*_SLICE_GROUP_KEYS).agg(
            *(agg_func(v).alias(n) for n, v in values.items())
        )
        group_window = Window.partitionBy("_group").orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        carry_over = partial_aggs.select(
            *_SLICE_GROUP_KEYS,
            F.count("*").over(full_window).alias("_n_slices"),
            *(
                agg_func(F.col(n)).over(preceding_window).alias(f"_before_{n}")
                for n in values
            ),
            *(agg_func(F.col(n)).over(full_window).alias(f"_all_{n}") for n in values),
        )
        return F.broadcast(carry_over.filter(F.col("_n_slices") > 1).drop("_n_slices"))
