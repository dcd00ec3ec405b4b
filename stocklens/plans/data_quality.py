"""Data quality issues in the source tables and their impact on the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import buying, quality
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import Settings
from stocklens.sources.tables import read_sources


def rejected_values(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every code, quantity and date that the report drops, zeroes or truncates."""
    findings = quality.find_rejected_values(read_sources(spark, data_dir), settings)
    return Outputs(spark, output_dir).save("quarantine", findings, "table_name")


def flag_value_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile the raw values of the status, transit and inactive flags and how each is parsed."""
    raw = read_sources(spark, data_dir)
    return quality.profile_flag_values(raw.orders, raw.stock)


def decimal_comma_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the demand lost by not parsing quantities in Brazilian number format."""
    lines = Tables(spark, data_dir, settings).raw("invoice_lines")
    return quality.decimal_comma_sales(lines, settings)


def report_fanout_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find products duplicated by join fan-out in the report, with the cause and excess units."""
    tables = Tables(spark, data_dir, settings)
    return buying.report_fanout_audit(
        tables.sales, tables.stock, tables.open_orders, settings.window
    )


def repeated_sales_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate lines within an invoice, which may overstate demand."""
    return quality.repeated_sales_lines(Tables(spark, data_dir, settings).sales)


def recover_uncoded_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute missing product codes by matching sales lines to the catalog by name."""
    tables = Tables(spark, data_dir, settings)
    lines = tables.raw("invoice_lines")
    return quality.recover_uncoded_sales(lines, tables.stock, tables.lots, settings)


def sales_quantity_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outlier invoice quantities that inflate a product's purchase recommendation."""
    return quality.sales_quantity_outliers(Tables(spark, data_dir, settings).sales)
