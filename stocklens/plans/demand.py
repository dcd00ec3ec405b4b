"""Aggregate sales into demand per product, brand and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions import metrics
from stocklens.operators import sales, sketches
from stocklens.plans.common import DEFAULTS, Tables
from stocklens.settings import Settings


def month_axis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join monthly sales totals to the report's month axis to reveal gaps."""
    lines = sales.filter_period(
        Tables(spark, data_dir, settings).sales, settings.history
    )
    totals = lines.groupBy("month").agg(
        F.count("*").alias("n_lines"), F.sum("quantity").alias("qty")
    )
    return sales.month_axis(spark, settings).join(totals, "month", "left").fillna(0)


def monthly_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate net units per product and calendar month, over all dates."""
    return sales.monthly_sales(Tables(spark, data_dir, settings).sales)


def sales_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot sales to one row per product with a column of units for each window month."""
    return sales.pivot_monthly_sales(
        Tables(spark, data_dir, settings).sales, settings.window
    )


def monthly_demand_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a zero-filled time series of monthly units over the history for every product."""
    return sales.monthly_demand_series(
        Tables(spark, data_dir, settings).sales, settings
    )


def window_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum each product's net units in the window."""
    return sales.product_demand(
        Tables(spark, data_dir, settings).sales, settings.window
    )


def average_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each product's units per window month, as used for stock cover and purchasing."""
    average = metrics.average_demand(F.col("total_qty"), settings).alias(
        "average_demand"
    )
    return window_total(spark, data_dir, settings).select("product_code", average)


def demand_averages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each product's window total, average demand and active-month average."""
    return sales.demand_averages(Tables(spark, data_dir, settings).sales, settings)


def active_month_average(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Average each product's units over the months with sales, as shown to buyers."""
    return demand_averages(spark, data_dir, settings).select(
        "product_code", "active_month_avg"
    )


def brand_sales_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly sales, returns and year-over-year growth per brand."""
    return sales.brand_sales_trend(
        Tables(spark, data_dir, settings).sales, settings.window
    )


def late_sales_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how late-arriving lines changed each month's total."""
    return sales.late_sales_restatement(Tables(spark, data_dir, settings).sales)


def approx_products_sold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct products and invoices per brand, by month and overall."""
    return sketches.approx_products_sold(
        Tables(spark, data_dir, settings).sales, settings.history
    )


def approx_line_quantity_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute line quantity percentiles per product, for choosing pack sizes."""
    lines = Tables(spark, data_dir, settings).sales
    return sketches.approx_line_quantity_quantiles(lines, settings.window)


def approx_top_sellers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products that account for roughly 2% or more of their brand's invoice lines."""
    return sketches.approx_top_sellers(
        Tables(spark, data_dir, settings).sales, settings.window
    )
