"""Parse raw export strings into typed rows. Each step passes other columns through unchanged."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.dates import parse_purchase_date
from stocklens.functions.flags import is_in_transit, is_inactive, is_open
from stocklens.functions.numbers import quantity
from stocklens.functions.text import has_text, normal_code, strip_to_null
from stocklens.operators.date_lookup import with_long_date
from stocklens.settings import Settings


def normalize_keys(rows: DataFrame) -> DataFrame:
    """Drop rows without a product code, normalise the code, and trim the brand if present."""
    key_columns = {"product_code": normal_code(F.col("product_code"))}
    if "brand" in rows.columns:
        key_columns["brand"] = strip_to_null(F.col("brand"))
    return rows.filter(has_text(F.col("product_code"))).withColumns(key_columns)


def filter_missing_codes(rows: DataFrame) -> DataFrame:
    """Return the raw rows without a product code, which ``normalize_keys`` drops."""
    return rows.filter(~has_text(F.col("product_code")))


def clean_quantities(
    rows: DataFrame, column: str, decimal_comma: bool = False
) -> DataFrame:
    """Parse a string column as whole units, truncating each value; invalid values become 0."""
    return rows.withColumn(column, quantity(F.col(column), decimal_comma))


def clean_invoice_dates(lines: DataFrame, as_of: date) -> DataFrame:
    """Parse ``invoice_date`` and add its ``month``; both are null for invalid dates.

    The raw string is kept as ``date_text``, since only filters on it can be pushed to the scan.
    """
    renamed_df = lines.withColumnRenamed("invoice_date", "date_text")
    parsed_df = with_long_date(renamed_df, "invoice_date", "date_text", as_of)
    return parsed_df.withColumn("month", F.trunc("invoice_date", "month"))


def clean_purchase_dates(lots: DataFrame, long_years: bool = False) -> DataFrame:
    """Parse ``last_purchase_date``, expecting two-digit years unless ``long_years`` is set."""
    purchase_date = parse_purchase_date(F.col("last_purchase_date"), long_years)
    return lots.withColumn("last_purchase_date", purchase_date)


def clean_sales_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Clean invoice lines. Undated lines do not count as sales but are kept for brand lookups."""
    parsed_df = clean_invoice_dates(normalize_keys(lines), settings.as_of)
    return clean_quantities(parsed_df, "quantity", settings.decimal_comma)


def clean_lots(lots: DataFrame, settings: Settings) -> DataFrame:
    """Clean lot keys, quantities and purchase dates. The free-text expiry is left unchanged."""
    parsed_df = clean_quantities(
        normalize_keys(lots), "lot_qty", settings.decimal_comma
    )
    return clean_purchase_dates(parsed_df, settings.long_purchase_years)


def clean_stock(stock: DataFrame, settings: Settings) -> DataFrame:
    """Clean a current or archived stock export without deduplicating product codes."""
    parsed_df = clean_quantities(
        normalize_keys(stock), "available_qty", settings.decimal_comma
    )
    return parsed_df.withColumn("is_inactive", is_inactive(F.col("is_inactive")))


def flag_in_transit_orders(orders: DataFrame) -> DataFrame:
    """Convert the free-text ``in_transit`` column of order lines to a boolean."""
    return orders.withColumn("in_transit", is_in_transit(F.col("in_transit")))


def open_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return one cleaned row for each order line still awaiting delivery."""
    lines = flag_in_transit_orders(
        normalize_keys(orders.filter(is_open(F.col("status"))))
    )
    if "pending_qty" not in lines.columns:
        return lines
    return clean_quantities(lines, "pending_qty", settings.decimal_comma)
