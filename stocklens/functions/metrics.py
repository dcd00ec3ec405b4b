"""Purchasing metrics shared by the report, its variants and the alerts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.flags import is_true
from stocklens.functions.numbers import at_least_zero
from stocklens.settings import Settings


def window_total(month_cols: Iterable[Column]) -> Column:
    """Sum net units across the given month columns."""
    return reduce(add, month_cols)


def average_demand(total_demand: Column, settings: Settings) -> Column:
    """Return average monthly demand over the full window, including months without sales."""
    return total_demand / settings.window_months


def count_active_months(month_cols: Sequence[Column]) -> Column:
    """Count the months with positive net units."""
    return reduce(add, ((month_col > 0).cast("int") for month_col in month_cols))


def active_month_average(month_cols: Sequence[Column]) -> Column:
    """Return the average shown to buyers: the truncated mean of positive months, null if none."""
    positive_units = window_total(at_least_zero(month_col) for month_col in month_cols)
    return F.call_function(
        "div", positive_units, F.nullif(count_active_months(month_cols), F.lit(0))
    )


def rounded_cover(balance: Column, total_demand: Column, settings: Settings) -> Column:
    """Return months of stock cover, rounded half to even; null unless demand is positive.

    The order of the two divisions matters: ``12 * balance / total_demand`` rounds differently.
    """
    return F.when(
        total_demand > 0, F.rint(balance / average_demand(total_demand, settings))
    )


def months_of_cover(
    balance: Column, total_demand: Column, settings: Settings
) -> Column:
    """Return the stock cover shown in the report; null unless it rounds to at least one month."""
    cover = rounded_cover(balance, total_demand, settings)
    return F.when(cover > 0, cover.try_cast("long"))


def reorder_flag(cover: Column, settings: Settings) -> Column:
    """Flag cover below the reorder threshold. Stockouts have null cover and are not flagged."""
    return is_true(cover < settings.reorder_below)


def purchase_quantity(balance: Column, total_demand: Column) -> Column:
    """Return the units needed to replenish the balance to one window of demand."""
    return at_least_zero(total_demand - balance)
