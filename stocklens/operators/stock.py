"""Current stock, slow-moving stock and safety stock levels per product."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import first_value
from stocklens.functions.numbers import at_least_zero, exact_square
from stocklens.operators.sales import filter_period, product_demand
from stocklens.settings import Period


def deduplicate_stock(stock: DataFrame) -> DataFrame:
    """Return ``available_qty`` and ``is_inactive`` from the first row for each product."""
    return stock.groupBy("product_code").agg(
        first_value("available_qty"), first_value("is_inactive")
    )


def find_slow_moving_stock(
    stock: DataFrame, sales: DataFrame, window: Period
) -> DataFrame:
    """Find stock that did not sell in the window (dead) or exceeds the window's demand (excess)."""
    is_sale = (F.col("quantity") > 0) & (F.col("invoice_date") <= window.last_day)
    last_sale = F.max(F.when(is_sale, F.col("invoice_date"))).alias("last_sale_date")
    demand = product_demand(sales, window, last_sale)
    products = (
        deduplicate_stock(stock)
        .join(demand, "product_code", "left")
        .fillna({"total_qty": 0})
    )
    excess = F.col("available_qty") - at_least_zero(F.col("total_qty"))
    return products.filter(excess > 0).select(
        "product_code",
        "is_inactive",
        "available_qty",
        "total_qty",
        F.when(F.col("total_qty") > 0, "excess").otherwise("dead").alias("kind"),
        excess.alias("excess_qty"),
        "last_sale_date",
    )


def safety_stock_levels(
    sales: DataFrame, window: Period, lead_days: int = 60, service_factor: float = 1.65
) -> DataFrame:
    """Compute safety stock and reorder point from the variability of each product's daily demand.

    Days without sales count as 0. They do not affect the sum or the sum of squares, so no rows
    are generated for them.
    """
    daily = (
        filter_period(sales, window)
        .groupBy("product_code", "invoice_date")
        .agg(F.sum("quantity").alias("qty"))
    )
    sums = daily.groupBy("product_code").agg(
        F.sum("qty").alias("total"), F.sum(exact_square(F.col("qty"))).alias("squares")
    )
    days = window.days
    variance_numerator = F.col("squares") * days - exact_square(F.col("total"))
    mean = F.col("total") / days
    stddev = F.sqrt(variance_numerator.cast("double") / (days * (days - 1)))
    safety_stock = stddev * service_factor * math.sqrt(lead_days)
    return sums.filter(F.col("total") > 0).select(
        "product_code",
        mean.alias("daily_mean"),
        stddev.alias("daily_stddev"),
        safety_stock.alias("safety_stock"),
        (mean * lead_days + safety_stock).alias("reorder_point"),
    )
