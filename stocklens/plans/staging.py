"""Staging plans that clean and cast the raw data, by table or by individual column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import cleaning
from stocklens.operators.joins import union_by_name
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import Settings
from stocklens.sources.tables import SOURCE_TABLES


def clean_sales_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage typed invoice lines by month; quarantine and count lines with no product code."""
    tables = Tables(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    outputs.set_aside(
        "uncoded_sales_lines",
        cleaning.filter_missing_codes(tables.raw("invoice_lines")),
    )
    lines = tables.sales.select(
        "src_order", "product_code", "brand", "quantity", "invoice_date", "month"
    )
    # Rebalance to write a few evenly sized files per month and split oversized partitions.
    return outputs.save("sales_lines", lines.hint("rebalance", "month"), "month")


def clean_lots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the typed lots; quarantine and count rows with no product code."""
    tables = Tables(spark, data_dir, settings)
    Outputs(spark, output_dir).set_aside(
        "uncoded_lots", cleaning.filter_missing_codes(tables.raw("stock_lots"))
    )
    return tables.lots.select(
        "src_order", "product_code", "brand", "expiry", "lot_qty", "last_purchase_date"
    )


def stock_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the available quantity and inactive flag for each stock row."""
    stock = Tables(spark, data_dir, settings).stock
    return stock.select("src_order", "product_code", "available_qty", "is_inactive")


def open_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the open purchase order lines with their in-transit flag."""
    orders = Tables(spark, data_dir, settings).open_orders
    return orders.select(
        "src_order", "product_code", "status", "po_number", "in_transit"
    )


def in_transit_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw and parsed in-transit values for order lines with a product code, open or not."""
    orders = Tables(spark, data_dir, settings).coded.orders
    return cleaning.flag_in_transit_orders(
        _with_raw_value(orders, "in_transit")
    ).select("src_order", "product_code", "status", "raw_value", "in_transit")


def normalize_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each source's distinct raw product codes to normalized join keys, with row counts."""
    tables = Tables(spark, data_dir, settings)
    code_counts = union_by_name(
        tables.raw(table)
        .groupBy(F.lit(source).alias("source"), "product_code")
        .agg(F.count("*").alias("n_rows"))
        for source, table in SOURCE_TABLES.items()
    )
    return cleaning.normalize_keys(_with_raw_value(code_counts, "product_code")).select(
        "source", "raw_value", "product_code", "n_rows"
    )


def clean_quantities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw sales, stock and lot quantity with its parsed integer value."""
    tables = Tables(spark, data_dir, settings)
    qty_columns = {"sales": "quantity", "stock": "available_qty", "lots": "lot_qty"}
    raw_df = union_by_name(
        tables.raw(SOURCE_TABLES[source]).select(
            F.lit(source).alias("source"), "src_order", F.col(column).alias("qty")
        )
        for source, column in qty_columns.items()
    )
    cleaned = cleaning.clean_quantities(
        _with_raw_value(raw_df, "qty"), "qty", settings.decimal_comma
    )
    return cleaned.select("source", "src_order", "raw_value", "qty")


def clean_invoice_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each raw invoice date with its cleaned date and month."""
    lines = Tables(spark, data_dir, settings).raw("invoice_lines")
    cleaned = cleaning.clean_invoice_dates(
        _with_raw_value(lines, "invoice_date"), settings.as_of
    )
    return cleaned.select("src_order", "raw_value", "invoice_date", "month")


def clean_purchase_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each lot's raw and cleaned purchase date."""
    lots = _with_raw_value(
        Tables(spark, data_dir, settings).raw("stock_lots"), "last_purchase_date"
    )
    cleaned = cleaning.clean_purchase_dates(lots, settings.long_purchase_years)
    return cleaned.select("src_order", "raw_value", "last_purchase_date")


def _with_raw_value(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn("raw_value", F.col(column))
