"""Approximate aggregates from bounded, mergeable sketches, each in one pass over the sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.text import has_text
from stocklens.operators.running import RunningTotals
from stocklens.operators.sales import filter_period, product_demand
from stocklens.settings import PRODUCT_KEY, Period, Settings

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The frequent-items count error is below 3.5 / TRACKED_PRODUCTS of the brand's line count.
TRACKED_PRODUCTS = 2048


def approx_products_sold(sales: DataFrame, history: Period) -> DataFrame:
    """Estimate distinct products and invoices per brand, by month and over ``all`` months.

    The overall counts merge the monthly sketches instead of rescanning the lines.
    """
    invoice = F.when(has_text(F.col("invoice_no")), F.col("invoice_no"))
    monthly = (
        filter_period(sales, history)
        .groupBy("brand", "month")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("product_code", HLL_BITS).alias("products"),
            F.hll_sketch_agg(invoice, HLL_BITS).alias("invoices"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    return (
        monthly.withColumn("period", F.explode(periods))
        .groupBy("brand", "period")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("n_products"),
            F.hll_sketch_estimate(F.hll_union_agg("invoices")).alias("n_invoices"),
        )
    )


def approx_line_quantity_quantiles(sales: DataFrame, window: Period) -> DataFrame:
    """Compute the median, 90th and 99th percentile of each product's positive line quantities.

    Quantities have low cardinality, so an exact histogram is as small as a sketch.
    """
    lines = filter_period(sales, window).filter(F.col("quantity") > 0)
    histogram = lines.groupBy("product_code", "quantity").count()
    cumulative = RunningTotals(histogram, PRODUCT_KEY, ["quantity"]).with_sums(
        {"lines_so_far": F.col("count")}, totals={"all_lines": "lines_so_far"}
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("lines_so_far") * 100 >= F.col("all_lines") * percent
        return F.min(F.when(reaches_percentile, F.col("quantity"))).alias(f"p{percent}")

    by_product = cumulative.rows().groupBy("product_code")
    return by_product.agg(
        F.sum("count").alias("n_lines"), *map(percentile, (50, 90, 99))
    )


def approx_top_sellers(
    sales: DataFrame, window: Period, min_share: float = 0.02
) -> DataFrame:
    """Find all products reaching ``min_share`` of their brand's lines; may include near misses."""
    cutoff = min_share - 3.5 / TRACKED_PRODUCTS
    if cutoff < 1 / TRACKED_PRODUCTS:
        raise ValueError(f"a share of {min_share} is below what the sketch can resolve")
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("product_code"),
        F.lit(int(1 / cutoff)),
        F.lit(TRACKED_PRODUCTS),
    )
    return (
        filter_period(sales, window)
        .groupBy("brand")
        .agg(F.count("*").alias("brand_lines"), frequent_items.alias("frequent"))
        .select("*", F.inline("frequent").alias("product_code", "estimated_lines"))
        .filter(F.col("estimated_lines") >= F.col("brand_lines") * cutoff)
        .select("brand", "product_code", "brand_lines", "estimated_lines")
    )


def approx_abc_cutoffs(sales: DataFrame, settings: Settings) -> DataFrame:
    """Find the window quantity at which the cumulative share of units reaches each ABC limit.

    Only distinct unit totals are ranked, not products. At most sqrt(2G) distinct positive
    integers can sum to G, so the ranking stays small regardless of the number of products.
    """
    limits = {*settings.abc_qty, *settings.abc_value, *settings.abc_brand}
    percents = F.lit(sorted(round(limit * 100) for limit in limits))
    histogram = (
        product_demand(filter_period(sales, settings.window), settings.window)
        .filter(F.col("total_qty") > 0)
        .groupBy("total_qty")
        .agg(F.sum("total_qty").alias("units"))
    )
    return (
        RunningTotals(histogram, [], [F.desc("total_qty")])
        .with_sums(
            {"units_so_far": F.col("units")}, totals={"grand_total": "units_so_far"}
        )
        .rows()
        .withColumn("limit_percent", F.explode(percents))
        .filter(
            F.col("units_so_far") / F.col("grand_total") >= F.col("limit_percent") / 100
        )
        .groupBy("limit_percent")
        .agg(
            F.max("total_qty").alias("cutoff_qty"),
            F.max("grand_total").alias("grand_total"),
        )
    )
