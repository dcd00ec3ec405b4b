"""Aggregate cleaned invoice lines into demand per product and month.

Every operator here starts with a hash aggregation of fixed-width sums, so invoice lines are
partially aggregated before the shuffle and high-volume products do not cause skew.
"""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.functions import metrics
from stocklens.functions.aggregates import (
    sold_and_returned_qty,
    sum_where,
    net_units_in_period,
)
from stocklens.functions.dates import (
    in_period,
    month_label,
    month_index,
    period_months_array,
)
from stocklens.functions.numbers import at_least_zero, ratio
from stocklens.settings import Period, Settings


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Return the lines with a valid invoice date. Only these count as sales."""
    return lines.filter(F.col("invoice_date").isNotNull())


def filter_period(lines: DataFrame, period: Period) -> DataFrame:
    """Filter sales to a period using a predicate that is pushed down to the scan.

    Staged lines use partition pruning on month. Raw lines are prefiltered on the year in
    ``date_text``, so dates from other years are never parsed.
    """
    if "date_text" not in lines.columns:
        return lines.filter(in_period(F.col("month"), period))
    years = range(period.first.year, period.last.year + 1)
    year_filter = reduce(
        or_, (F.col("date_text").endswith(f"/{year}") for year in years)
    )
    return lines.filter(year_filter & in_period(F.col("invoice_date"), period))


def month_column(month: date) -> str:
    """Return the name of the column that holds a month's units."""
    return f"m_{month:%Y_%m}"


def month_columns(period: Period) -> list[str]:
    """Return the period's month column names, oldest first."""
    return [month_column(month) for month in period.months]


def month_sums(period: Period) -> list[Column]:
    """Build one conditional sum per month, avoiding the extra shuffle of ``pivot``."""
    units = F.col("quantity")
    return [
        sum_where(F.col("month") == m, units).alias(month_column(m))
        for m in period.months
    ]


def month_axis(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return one row per history month with its ``label`` and whether the report displays it."""
    month = F.add_months(F.lit(settings.history.first), F.col("id").cast("int"))
    months = spark.range(0, settings.history_months, numPartitions=1).select(
        month.alias("month")
    )
    return months.withColumns(_axis_columns(settings))


def monthly_sales(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate net units, line count and any ``extra_aggs`` per product and month."""
    return (
        filter_valid_dates(lines)
        .groupBy("product_code", "month")
        .agg(F.sum("quantity").alias("qty"), F.count("*").alias("n_lines"), *extra_aggs)
    )


def pivot_monthly_sales(lines: DataFrame, window: Period) -> DataFrame:
    """Pivot units to one column per window month. Products sold only in other months get zeros."""
    return filter_valid_dates(lines).groupBy("product_code").agg(*month_sums(window))


def product_demand(lines: DataFrame, period: Period, *extra_aggs: Column) -> DataFrame:
    """Compute the period's ``total_qty`` and any ``extra_aggs`` for every product ever sold."""
    return (
        filter_valid_dates(lines)
        .groupBy("product_code")
        .agg(net_units_in_period(period).alias("total_qty"), *extra_aggs)
    )


def demand_averages(lines: DataFrame, settings: Settings) -> DataFrame:
    """Compute the window total, the average used for purchasing and the one shown to buyers."""
    months = [F.col(name) for name in month_columns(settings.window)]
    total = metrics.window_total(months)
    return pivot_monthly_sales(lines, settings.window).select(
        "product_code",
        total.alias("total_qty"),
        metrics.average_demand(total, settings).alias("average_demand"),
        metrics.count_active_months(months).alias("active_months"),
        metrics.active_month_average(months).alias("active_month_avg"),
    )


def demand_series(lines: DataFrame, period: Period, gap: int | None = 0) -> DataFrame:
    """Build a monthly ``units`` array per product ever sold, filling empty months with ``gap``."""
    monthly = [
        F.sum(F.when(F.col("month") == m, F.col("quantity"))) for m in period.months
    ]
    units = F.array(*(F.coalesce(month, F.lit(gap)) for month in monthly))
    return filter_valid_dates(lines).groupBy("product_code").agg(units.alias("units"))


def monthly_demand_series(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per product ever sold and history month, with 0 for months without sales."""
    exploded = demand_series(lines, settings.history).select(
        "product_code", F.posexplode("units").alias("offset", "qty")
    )
    return (
        exploded.withColumn(
            "month", F.add_months(F.lit(settings.history.first), "offset")
        )
        .withColumns(_axis_columns(settings))
        .select("product_code", "month", "label", "displayed", "qty")
    )


def brand_sales_trend(lines: DataFrame, window: Period) -> DataFrame:
    """Compute sales, returns and year-over-year growth per brand and window month."""
    extended_period = Period.ending(window.last, window.length + 12)
    monthly = (
        filter_period(lines, extended_period)
        .groupBy("brand", "month")
        .agg(*sold_and_returned_qty())
    )
    # The collected list is bounded: at most one entry per month of the extended period.
    entries = F.collect_list(F.struct("month", F.struct("sold_qty", "returned_qty")))
    by_month = monthly.groupBy("brand").agg(
        F.map_from_entries(entries).alias("by_month")
    )

    def get_units(field: str, months_back: int = 0) -> Column:
        return F.coalesce(
            F.col("by_month")[F.add_months("month", -months_back)][field], F.lit(0)
        )

    net = get_units("sold_qty") - get_units("returned_qty")
    prior = get_units("sold_qty", 12) - get_units("returned_qty", 12)
    return by_month.withColumn("month", F.explode(period_months_array(window))).select(
        "brand",
        "month",
        get_units("sold_qty").alias("sold_qty"),
        get_units("returned_qty").alias("returned_qty"),
        net.alias("net_qty"),
        prior.alias("prior_qty"),
        F.when(prior > 0, (net - prior) / prior).alias("growth"),
    )


def late_sales_restatement(lines: DataFrame) -> DataFrame:
    """Compute the cumulative share of each month's final units by arrival lag in months."""
    lag = at_least_zero(month_index(F.col("received_at")) - month_index(F.col("month")))
    arrivals = (
        filter_valid_dates(lines)
        .groupBy("month", lag.alias("lag_months"))
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("qty"))
    )
    # Window partitions stay small: one row per month of lag.
    month_window = Window.partitionBy("month")
    cumulative_qty = F.sum("qty").over(month_window.orderBy("lag_months"))
    return arrivals.withColumns(
        {
            "known_qty": cumulative_qty,
            "known_share": ratio(cumulative_qty, F.sum("qty").over(month_window)),
        }
    )


def _axis_columns(settings: Settings) -> dict[str, Column]:
    month = F.col("month")
    return {"label": month_label(month), "displayed": in_period(month, settings.window)}
