"""ABC classifications beyond the main report: by value, by brand and over time."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.aggregates import net_units_in_period
from stocklens.functions.dates import in_period
from stocklens.functions.metrics import window_total
from stocklens.functions.numbers import exact_square, parse_price
from stocklens.operators.catalog import branded_demand
from stocklens.operators.pareto import classify_share, cumulative_share, with_abc_class
from stocklens.operators.sales import (
    filter_valid_dates,
    filter_period,
    month_columns,
    monthly_sales,
    pivot_monthly_sales,
)
from stocklens.settings import Period, Settings


def abc_by_value(sales: DataFrame, settings: Settings) -> DataFrame:
    """Rank and classify products by sales value in the window. Unpriced lines count as zero."""
    product_values = (
        _with_price_cents(sales, settings.window)
        .groupBy("product_code")
        .agg(
            _value_in_cents(),
            F.count_if(F.col("price_cents").isNull()).alias("unpriced_lines"),
        )
    )
    return cumulative_share(product_values, "cents").select(
        "product_code",
        _sales_value(),
        "unpriced_lines",
        "position",
        "cumulative_share",
        classify_share(F.col("cumulative_share"), settings.abc_value).alias(
            "abc_value"
        ),
    )


def abc_within_brand(
    sales: DataFrame, stock: DataFrame, settings: Settings
) -> DataFrame:
    """Rank and classify sold products within each brand by units in the window."""
    products = branded_demand(sales, stock, settings.window).filter("has_sale")
    return cumulative_share(products, within=["brand"]).select(
        "product_code",
        "brand",
        "total_qty",
        "position",
        F.col("grand_total").alias("brand_total"),
        "cumulative_share",
        classify_share(F.col("cumulative_share"), settings.abc_brand).alias(
            "abc_brand"
        ),
    )


def abc_36_months(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's ABC class over both the full history and the reporting window."""
    units = (
        filter_valid_dates(sales)
        .groupBy("product_code")
        .agg(
            net_units_in_period(settings.history).alias("qty_36"),
            net_units_in_period(settings.window).alias("qty_12"),
        )
    )
    history_classes = with_abc_class(units, "class_36", "qty_36", settings.abc_qty)
    return with_abc_class(history_classes, "class_12", "qty_12", settings.abc_qty)


def brand_abc_curve(sales: DataFrame, settings: Settings) -> DataFrame:
    """Classify brands, as recorded on invoice lines, by units and by sales value in the window."""
    brands = (
        _with_price_cents(sales, settings.window)
        .groupBy("brand")
        .agg(
            F.count_distinct("product_code").alias("n_products"),
            F.sum("quantity").alias("total_qty"),
            _value_in_cents(),
        )
    )
    tiebreak = [F.asc_nulls_last("brand")]
    brands = with_abc_class(
        brands, "class_qty", "total_qty", settings.abc_brand, tiebreak
    )
    brands = with_abc_class(
        brands, "class_value", "cents", settings.abc_value, tiebreak
    )
    return brands.select(
        "brand", "n_products", "total_qty", _sales_value(), "class_qty", "class_value"
    )


def abc_history(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute the ABC ranking for every report month whose window lies within the history.

    Each product-month is exploded to the report months that include it, so sales are scanned once.
    """
    report_period = Period.ending(
        settings.as_of, settings.history_months - settings.window_months + 1
    )
    totals = (
        monthly_sales(filter_period(sales, settings.history))
        .repartition("product_code")
        .withColumn("age", F.explode(F.lit(list(range(settings.window_months)))))
        .withColumn("report_month", F.add_months("month", "age"))
        .filter(in_period(F.col("report_month"), report_period))
        .groupBy("report_month", "product_code")
        .agg(F.sum("qty").alias("total_qty"))
    )
    ranked = cumulative_share(totals, within=["report_month"]).select(
        *totals.columns,
        "position",
        classify_share(F.col("cumulative_share"), settings.abc_qty).alias("abc_qty"),
    )
    # Window partitions stay small: a product has at most one row per report month.
    product_window = Window.partitionBy("product_code").orderBy("report_month")
    is_consecutive = F.lag("report_month").over(product_window) == F.add_months(
        "report_month", -1
    )
    return ranked.withColumn(
        "previous_class", F.when(is_consecutive, F.lag("abc_qty").over(product_window))
    )


def abc_xyz_classes(sales: DataFrame, settings: Settings) -> DataFrame:
    """Assign ABC classes by volume and XYZ by coefficient of variation (X <= 0.5, Y <= 1, Z > 1).

    Thresholds are compared in integer arithmetic, so boundary values are classified exactly.
    The comparison falls back to doubles only when the squares overflow 38 digits.
    """
    months = [F.col(name) for name in month_columns(settings.window)]
    sums = pivot_monthly_sales(sales, settings.window).select(
        "product_code",
        window_total(months).alias("total_qty"),
        reduce(F.try_add, map(exact_square, months)).alias("squares"),
        window_total(F.pow(month, 2) for month in months).alias("rough_squares"),
    )
    total = F.col("total_qty")
    n_months = F.lit(settings.window_months)
    scaled_variance = F.try_multiply("squares", n_months) - exact_square(total)
    approx_scaled_variance = F.greatest(
        F.col("rough_squares") * n_months - F.pow(total, 2), F.lit(0)
    )

    def cv_at_most(threshold: float) -> Column:
        factor = F.lit(round(threshold**-2))
        exact_result = F.try_multiply(scaled_variance, factor) <= exact_square(total)
        return F.coalesce(
            exact_result, approx_scaled_variance * factor <= F.pow(total, 2)
        )

    xyz = F.when(cv_at_most(0.5), "X").when(cv_at_most(1), "Y").otherwise("Z")
    return with_abc_class(sums, "abc_qty", "total_qty", settings.abc_qty).select(
        "product_code",
        "total_qty",
        "abc_qty",
        F.when(
            total > 0,
            F.sqrt(F.coalesce(scaled_variance, approx_scaled_variance)) / total,
        ).alias("variation"),
        F.when(total > 0, xyz).alias("xyz"),
    )


def _with_price_cents(sales: DataFrame, window: Period) -> DataFrame:
    cents = (parse_price(F.col("unit_price")) * 100).cast("decimal(11,0)")
    return filter_period(sales, window).withColumn("price_cents", cents)


def _value_in_cents() -> Column:
    """Sum sales value in integer cents so that shares on a class threshold are computed exactly."""
    return F.coalesce(F.sum(F.col("quantity") * F.col("price_cents")), F.lit(0)).alias(
        "cents"
    )


def _sales_value() -> Column:
    return (
        (F.col("cents") * F.lit(Decimal("0.01")))
        .cast("decimal(38,2)")
        .alias("sales_value")
    )
