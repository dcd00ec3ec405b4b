"""Stock lots: per-product summaries, purchase dates, expiry and stock reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import first_non_null
from stocklens.functions.dates import long_date
from stocklens.functions.evaluation import evaluate_once
from stocklens.functions.numbers import at_least_zero
from stocklens.operators.joins import grid_join, skew_aware_join
from stocklens.operators.running import RunningTotals
from stocklens.operators.sales import filter_period, product_demand
from stocklens.operators.stock import deduplicate_stock
from stocklens.settings import PRODUCT_KEY, Settings


def summarize_lots(
    lots: DataFrame, keys: Sequence[str] = PRODUCT_KEY, *extra_aggs: Column
) -> DataFrame:
    """Aggregate lots by product. The expiry is the first in file order, not the earliest."""
    return lots.groupBy(*keys).agg(
        first_non_null("brand"),
        first_non_null("expiry"),
        F.count("*").alias("lot_count"),
        F.sum("lot_qty").alias("lot_qty"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        *extra_aggs,
    )


def attach_purchase_dates(stock: DataFrame, lots: DataFrame) -> DataFrame:
    """Join each stock row to every distinct ``purchase_date`` of its lots, including null."""
    dates = lots.select(
        "product_code", F.col("last_purchase_date").alias("purchase_date")
    )
    dates = dates.distinct().withColumn("date_key", F.xxhash64("purchase_date"))
    return grid_join(stock, dates, PRODUCT_KEY, "left", ("src_order", "date_key")).drop(
        "date_key"
    )


def reconcile_stock_with_lots(stock: DataFrame, lots: DataFrame) -> DataFrame:
    """Compare each product's available stock with the sum of its lot quantities."""
    joined = deduplicate_stock(stock).join(summarize_lots(lots), "product_code", "full")
    difference = F.coalesce("available_qty", F.lit(0)) - F.coalesce("lot_qty", F.lit(0))
    outcome = (
        F.when(F.col("lot_count").isNull(), "no_lots")
        .when(F.col("available_qty").isNull(), "no_stock_row")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return joined.select(
        "product_code",
        "available_qty",
        "lot_qty",
        F.coalesce("lot_count", F.lit(0)).alias("lot_count"),
        difference.alias("difference"),
        outcome.alias("outcome"),
    )


def lot_expiry_aging(lots: DataFrame, as_of: date) -> DataFrame:
    """Count in-stock lots, products and units by brand and days-to-expiry bucket."""
    days_left = F.col("days_left")
    bucket = (
        F.when(days_left.isNull(), "unknown")
        .when(days_left < 0, "expired")
        .when(days_left <= 180, "within_180")
        .when(days_left <= 365, "within_365")
        .otherwise("later")
    )
    return (
        _stocked_lots(lots, as_of)
        .groupBy("brand", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n_lots"),
            F.count_distinct("product_code").alias("n_products"),
            F.sum("lot_qty").alias("lot_qty"),
        )
    )


def lot_expiry_risk(lots: DataFrame, sales: DataFrame, settings: Settings) -> DataFrame:
    """Estimate how many units of each lot will expire unsold.

    Assumes constant demand and first-expired, first-out (FEFO) allocation. The allocation looks
    sequential but has a closed form. A lot's surplus is the cumulative quantity up to and
    including that lot, minus the demand until it expires. Cumulative loss is the running maximum
    of the surplus, floored at zero, so each lot loses the amount by which it raises that maximum.
    """
    window = settings.window
    expiring_lots = _stocked_lots(lots, settings.as_of).filter(
        F.col("expiry_date").isNotNull()
    )
    demand = product_demand(filter_period(sales, window), window)
    unit_days = at_least_zero(F.col("total_qty")).cast("decimal(19,0)") * at_least_zero(
        F.col("days_left")
    )
    lot_demand = skew_aware_join(
        expiring_lots, demand, PRODUCT_KEY, "src_order"
    ).select(
        "src_order",
        "product_code",
        "expiry_date",
        "lot_qty",
        F.call_function("div", unit_days, F.lit(window.days)).alias(
            "demand_until_expiry"
        ),
    )
    surplus = F.col("units_so_far") - F.col("demand_until_expiry")
    at_risk_qty = at_least_zero(surplus - at_least_zero(F.col("earlier_overhang")))
    return (
        RunningTotals(lot_demand, PRODUCT_KEY, ["expiry_date", "src_order"])
        .with_sums({"units_so_far": F.col("lot_qty")})
        .with_earlier_max("earlier_overhang", surplus)
        .rows()
        .select(
            *lot_demand.columns,
            (F.col("lot_qty") - at_risk_qty).alias("sellable_qty"),
            at_risk_qty.alias("at_risk_qty"),
        )
    )


def _stocked_lots(lots: DataFrame, as_of: date) -> DataFrame:
    return (
        lots.filter(F.col("lot_qty") > 0)
        .withColumn("expiry_date", evaluate_once(long_date(F.col("expiry"))))
        .withColumn("days_left", F.datediff("expiry_date", F.lit(as_of)))
    )
