"""Load raw export lines into the tables that downstream jobs read."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import sums
from stocklens.functions.dates import in_period
from stocklens.functions.numbers import at_least_zero, widen_to_decimal
from stocklens.functions.text import normal_code, strip_to_null
from stocklens.operators.audit import (
    COUNTS,
    HEADER_KEY,
    check_lines,
    check_report_readiness,
    source_audit,
)
from stocklens.operators.cleaning import clean_lots, open_orders, clean_stock
from stocklens.operators.joins import detect_skew, salted_join, union_by_name
from stocklens.settings import Settings, month_start
from stocklens.sources.delimited import PARSED_COLUMNS, is_usable
from stocklens.sources.digest import ScanSpec, Exports
from stocklens.sources.tables import Sources


class LoadedExports(NamedTuple):
    """Cleaned report inputs, each with a ``folder`` column, and the audit of their source files."""

    sources: Sources
    audit: DataFrame


def conform_columns(exports: Exports, settings: Settings) -> DataFrame:
    """Read the lines with a product code from all usable files into one common schema."""
    columns = [
        "folder",
        "source",
        F.col("src_order").alias("line_no"),
        normal_code(F.col("product_code")).alias("product_code"),
        "product_name",
        strip_to_null(F.col("brand")).alias("brand"),
        "po_number",
        F.when(F.col("source") != "orders", F.coalesce("units", F.lit(0))).alias("qty"),
    ]
    validate = partial(check_lines, settings=settings)
    return exports.read(
        ScanSpec(columns, prepare=validate, where=is_usable() & F.col("coded"))
    )


def load_for_report(exports: Exports, settings: Settings) -> LoadedExports:
    """Parse the exports once for both the audit and the report.

    Sales, by far the largest export, are aggregated during the scan and never stored at line
    level. The result is therefore only valid for a report with the same settings.
    """
    source = F.col("source")
    validate = partial(check_lines, settings=settings)
    sales = exports.read(_sales_scan_spec(settings), ["sales"])
    line_scan_spec = ScanSpec(
        [*PARSED_COLUMNS, *COUNTS], prepare=validate, partition_by=["source"]
    )
    non_sales = exports.read(line_scan_spec, ["stock", "orders", "lots"])

    def get_usable_lines(name: str) -> DataFrame:
        return non_sales.filter((source == name) & is_usable())

    sales_with_code = sales.filter(F.col("product_code").isNotNull())
    sources = Sources(
        sales=sales_with_code.withColumn("invoice_date", F.col("month")),
        stock=clean_stock(get_usable_lines("stock"), settings),
        orders=open_orders(get_usable_lines("orders"), settings),
        lots=clean_lots(get_usable_lines("lots"), settings),
    )
    counts = union_by_name(df.select(*HEADER_KEY, *COUNTS) for df in (sales, non_sales))
    return LoadedExports(sources, source_audit(counts, exports.folders))


def validate_folders(loaded: LoadedExports) -> DataFrame:
    """Run ``audit.check_report_readiness`` and reject folders whose quantities overflow 64 bits."""
    sales_qty = widen_to_decimal(F.col("quantity"))
    stock_qty = widen_to_decimal(F.col("available_qty"))
    quantities = union_by_name(
        [
            loaded.sources.sales.select("folder", "product_code", "quantity"),
            loaded.sources.stock.select("folder", "product_code", "available_qty"),
        ]
    )
    net_sales_qty = F.coalesce(F.sum(sales_qty), F.lit(0))
    max_magnitude = F.greatest(
        F.sum(at_least_zero(sales_qty)),
        F.sum(at_least_zero(-sales_qty)),
        net_sales_qty - F.min(stock_qty),
        F.max(stock_qty) + 1 + at_least_zero(-net_sales_qty),
    )
    overflows = F.bool_or(sales_qty.isNull() & stock_qty.isNull()) | (
        max_magnitude > 2**63 - 1
    )
    products = quantities.groupBy("folder", "product_code").agg(
        overflows.alias("overflows")
    )
    overflow_folders = products.filter("overflows").drop("product_code").distinct()
    reason = F.coalesce("reason", F.when(F.col("overflows"), "quantities_too_large"))
    readiness = check_report_readiness(loaded.audit).join(
        overflow_folders, "folder", "left"
    )
    return readiness.withColumns(
        {"reason": reason, "can_report": reason.isNull()}
    ).drop("overflows")


def filter_valid_sources(sources: Sources, readiness: DataFrame) -> Sources:
    """Keep only the rows from folders that passed ``validate_folders``."""
    valid_folders = readiness.filter("can_report")

    def filter_to_valid_folders(df: DataFrame) -> DataFrame:
        salt_column = "src_order" if "src_order" in df.columns else "product_code"
        skew = detect_skew(valid_folders, ["folder"], salt_column, weight="n_rows")
        return salted_join(
            df, valid_folders.select("folder"), ["folder"], "inner", skew
        )

    return Sources(*map(filter_to_valid_folders, sources))


def _sales_scan_spec(settings: Settings) -> ScanSpec:
    """Build the scan that sums units and audit counts by product, brand and month.

    Unusable lines get a null product code. Outside the report window it only matters whether a
    product sold, so those months collapse into one with zero units. A sum that overflows 64 bits
    is null.
    """
    day = F.col("day")
    is_valid = is_usable() & F.col("coded")
    window = settings.window
    month = F.when(in_period(day, window), F.trunc(day, "month"))
    units = F.coalesce(F.when(in_period(day, window), F.col("units")), F.lit(0))
    keys = [
        *HEADER_KEY,
        F.when(is_valid, normal_code(F.col("product_code"))).alias("product_code"),
        F.when(is_valid, strip_to_null(F.col("brand"))).alias("brand"),
        month.when(day.isNotNull(), month_start(window.first, -1)).alias("month"),
    ]
    aggs = [F.try_sum(units).alias("quantity"), *sums(COUNTS)]
    return ScanSpec(keys, aggs, partial(check_lines, settings=settings))
