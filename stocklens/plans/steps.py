"""Intermediate steps of the report pipeline, for tracing a value back to its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.metrics import window_total
from stocklens.operators import pareto, replenishment
from stocklens.operators.catalog import product_catalog
from stocklens.operators.replenishment import ROW_KEY
from stocklens.operators.sales import month_columns, product_demand
from stocklens.plans.common import DEFAULTS, Tables
from stocklens.scratch import checkpoint
from stocklens.settings import Settings


def brand_from_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per invoiced product and brand, each with the product's full window total."""
    df = replenishment.pivot_sales_with_brands(
        Tables(spark, data_dir, settings).sales, settings.window
    )
    total = window_total(map(F.col, month_columns(settings.window)))
    return df.select(
        "product_code", "sales_brand", "has_sale", total.alias("total_qty")
    )


def brand_from_stock(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per catalog product and stock brand, the fallback when invoices have none."""
    tables = Tables(spark, data_dir, settings)
    return replenishment.attach_stock_brands(_catalog(tables), tables.stock).drop(
        "source"
    )


def attach_lots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the catalog with each product's lot count, expiry and latest purchase."""
    tables = Tables(spark, data_dir, settings)
    return replenishment.attach_lots(_catalog(tables), tables.lots).drop("source")


def attach_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join product demand with catalog names; quantities are null for products never sold."""
    tables = Tables(spark, data_dir, settings)
    demand = product_demand(tables.sales, settings.window)
    return replenishment.attach_names(demand, _catalog(tables))


def stock_with_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join stock with product names and window sales, keeping stock-only and sales-only rows."""
    stock = Tables(spark, data_dir, settings).stock
    joined_df = replenishment.join_stock_with_sales(
        stock, attach_names(spark, data_dir, settings)
    )
    has_stock = F.col("stock_src_order").isNotNull()
    has_sales = F.col("total_qty").isNotNull()
    found_in = (
        F.when(~has_sales, "stock_only")
        .when(~has_stock, "sales_only")
        .otherwise("both")
    )
    return (
        joined_df.filter(has_stock | has_sales)
        .select(
            "product_code",
            "stock_src_order",
            "product_name",
            found_in.alias("found_in"),
            "available_qty",
            "is_inactive",
            "total_qty",
        )
        .fillna({"available_qty": 0, "is_inactive": False, "total_qty": 0})
    )


def attach_open_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join product demand with open order lines, keeping unmatched rows from both sides."""
    tables = Tables(spark, data_dir, settings)
    demand = checkpoint(product_demand(tables.sales, settings.window))
    return replenishment.attach_open_orders(demand, tables.open_orders)


def fill_defaults(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the joined rows with nulls replaced by defaults, without derived metrics."""
    filled_cols = [
        "available_qty",
        "is_inactive",
        "in_transit",
        *month_columns(settings.window),
    ]
    return _rows(
        spark, data_dir, settings, "brand", "po_number", "lot_count", *filled_cols
    )


def stock_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the available, incoming and total quantities for each report row."""
    return _rows(
        spark, data_dir, settings, "available_qty", "incoming_qty", "total_balance"
    )


def months_of_cover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the months of stock cover for each report row."""
    return _rows(
        spark, data_dir, settings, "total_balance", "total_qty", "cover_months"
    )


def reorder_flag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the months of cover and the resulting reorder flag for each report row."""
    return _rows(spark, data_dir, settings, "cover_months", "reorder")


def purchase_quantity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase quantity each report row needs to cover one window of demand."""
    return _rows(
        spark, data_dir, settings, "total_balance", "total_qty", "purchase_qty"
    )


def replenishment_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join all sources and derive stock position, cover, reorder flag and purchase quantity."""
    stock_cols = [
        "brand",
        "lot_count",
        "is_inactive",
        "available_qty",
        "incoming_qty",
        "total_balance",
    ]
    reorder_cols = ["total_qty", "cover_months", "reorder", "purchase_qty"]
    return _rows(spark, data_dir, settings, *stock_cols, *reorder_cols)


def grand_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the denominator of the ABC shares; a product counts once per report row."""
    return pareto.grand_total(_rows(spark, data_dir, settings, "total_qty"))


def sort_by_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank report rows by descending sales volume."""
    df = _rows(spark, data_dir, settings, "total_qty")
    return pareto.rank_by_measure(df, tiebreak=ROW_KEY).select(*df.columns, "position")


def cumulative_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the running total of units sold in rank order and its share of the grand total."""
    return pareto.cumulative_share(
        _rows(spark, data_dir, settings, "total_qty"), tiebreak=ROW_KEY
    )


def classify_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign the three ABC classifications to each report row by cumulative share."""
    ranked = pareto.abc_curve(
        _rows(spark, data_dir, settings, "total_qty"), settings, ROW_KEY
    )
    return ranked.select(
        *ROW_KEY, "cumulative_share", "abc_qty", "abc_value", "abc_brand"
    )


def _catalog(tables: Tables) -> DataFrame:
    return product_catalog(tables.lots, tables.stock)


def _rows(
    spark: SparkSession, data_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    df = replenishment.replenishment_table(
        Tables(spark, data_dir, settings).sources, settings
    )
    return df.select(*ROW_KEY, *columns)
