"""Plans that build and save the inventory report and its purchasing variants."""

from __future__ import annotations

import logging
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import buying, layout, report, snapshots
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import Settings
from stocklens.sinks.report_runs import ReportRuns, run_stamp
from stocklens.sinks.sheet import write_sheet
from stocklens.sources.tables import Sources

log = logging.getLogger(__name__)

RUN_OVERVIEW_COLUMNS = (
    "run_stamp",
    "position",
    "product_code",
    "product_name",
    "brand",
    "po_number",
    "total_qty",
    "total_balance",
    "cover_months",
    "reorder",
    "purchase_qty",
    "abc_qty",
)


def inventory_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly sales, stock position, months of cover, suggested orders and ABC classes.

    Logs the reason and returns an empty report if sales, stock or either's brands are missing.
    """
    sources = Tables(spark, data_dir, settings).sources
    if _fails_validation(sources):
        return layout.create_empty_report(spark, settings.window)
    return report.inventory_report(sources, settings)


def report_layout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the buyers' spreadsheet with Portuguese headers and labels, and return its rows."""
    sources = Tables(spark, data_dir, settings).sources
    if _fails_validation(sources):
        return layout.format_report(layout.create_empty_report(spark, settings.window))
    formatted_df = layout.format_report(report.inventory_report(sources, settings))
    write_sheet(
        formatted_df, settings.window, Outputs(spark, output_dir).folder, run_stamp()
    )
    return formatted_df


def write_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    run_time: time = time(),
) -> DataFrame:
    """Save the report under its date and ``run_time``, and return an overview of all saved runs.

    Reusing a run stamp overwrites only that run; other runs are preserved.
    """
    sources = Tables(spark, data_dir, settings).sources
    if _fails_validation(sources):
        empty_df = layout.create_empty_report(spark, settings.window)
        return empty_df.withColumn("run_stamp", F.lit("")).select(*RUN_OVERVIEW_COLUMNS)
    runs = ReportRuns(spark, Outputs(spark, output_dir).folder)
    stamp = run_stamp(datetime.combine(settings.as_of, run_time))
    runs.write_report(report.inventory_report(sources, settings), stamp)
    return runs.read_all().select(*RUN_OVERVIEW_COLUMNS)


def product_grain_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the report with exactly one row per product to avoid double counting."""
    return buying.product_grain_report(
        Tables(spark, data_dir, settings).sources, settings
    )


def purchase_plan_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up suggested orders by brand and ABC class, with subtotals and a grand total."""
    return buying.purchase_plan_rollup(product_grain_report(spark, data_dir, settings))


def incoming_quantity_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute suggested orders using actual in-transit quantities."""
    tables = Tables(spark, data_dir, settings)
    return buying.incoming_quantity_plan(
        tables.sales, tables.stock, tables.open_orders, settings
    )


def purchase_schedule(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project twelve months of orders, receipts, demand and unmet demand per product with sales."""
    tables = Tables(spark, data_dir, settings)
    return buying.purchase_schedule(
        tables.sales, tables.stock, tables.open_orders, settings
    )


def stockout_buy_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the purchase list, including out-of-stock products that have sales."""
    tables = Tables(spark, data_dir, settings)
    return buying.stockout_buy_list(
        tables.sales, tables.stock, tables.open_orders, settings
    )


def open_order_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each open order line into the quantity still needed and the surplus to cancel."""
    tables = Tables(spark, data_dir, settings)
    return buying.open_order_review(
        tables.sales, tables.stock, tables.open_orders, settings.window
    )


def report_run_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return products whose reorder flag or ABC class changed since last month's run."""
    tables = Tables(spark, data_dir, settings)
    return snapshots.report_run_changes(
        tables.sales, tables.stock, tables.snapshots, settings
    )


def _fails_validation(sources: Sources) -> bool:
    reason = report.refusal(sources)
    if reason:
        log.error("not enough data for a report: %s", reason)
    return reason is not None
