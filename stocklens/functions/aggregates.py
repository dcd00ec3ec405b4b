"""Shared aggregate expressions. All use map-side aggregation, so they tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.dates import in_period
from stocklens.functions.numbers import at_least_zero
from stocklens.settings import Period


def sums(column_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over rows matching the condition, returning 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def net_units_in_period(period: Period) -> Column:
    """Sum the net quantity of sales lines invoiced within the period."""
    return sum_where(in_period(F.col("invoice_date"), period), F.col("quantity"))


def sold_and_returned_qty() -> list[Column]:
    """Aggregate sales lines into ``sold_qty`` and ``returned_qty``, both non-negative."""
    quantity = F.col("quantity")
    return [
        F.sum(at_least_zero(quantity)).alias("sold_qty"),
        F.sum(at_least_zero(-quantity)).alias("returned_qty"),
    ]


def first_value(column_name: str, order_by: str = "src_order") -> Column:
    """Return the column's first value ordered by ``order_by``, even if it is null."""
    return F.min_by(column_name, order_by).alias(column_name)


def first_non_null(column_name: str, order_by: str = "src_order") -> Column:
    """Return the column's first non-null value ordered by ``order_by``."""
    return F.min_by(
        column_name, F.when(F.col(column_name).isNotNull(), F.col(order_by))
    ).alias(column_name)
