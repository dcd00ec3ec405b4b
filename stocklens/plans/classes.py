"""ABC (Pareto) classification of products and brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import abc_views, pareto, sketches
from stocklens.operators.sales import product_demand
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import Settings


def abc_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all sold products by units in the window, with cumulative share and ABC class."""
    demand = product_demand(Tables(spark, data_dir, settings).sales, settings.window)
    return pareto.abc_curve(demand, settings).withColumnRenamed(
        "running_total", "running_qty"
    )


def abc_by_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify products by actual sales value rather than by units."""
    return abc_views.abc_by_value(Tables(spark, data_dir, settings).sales, settings)


def abc_within_brand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify products within each brand."""
    tables = Tables(spark, data_dir, settings)
    return abc_views.abc_within_brand(tables.sales, tables.stock, settings)


def abc_36_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify products over the history and the window to compare long-term and recent demand."""
    return abc_views.abc_36_months(Tables(spark, data_dir, settings).sales, settings)


def brand_abc_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify brands by units and by sales value."""
    return abc_views.brand_abc_curve(Tables(spark, data_dir, settings).sales, settings)


def abc_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each product's class for every past monthly run, partitioned by report month."""
    history = abc_views.abc_history(Tables(spark, data_dir, settings).sales, settings)
    by_month = history.hint("rebalance", "report_month")
    return Outputs(spark, output_dir).save("abc_history", by_month, "report_month")


def abc_xyz_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify by volume (ABC) and variability (XYZ) to show where average demand is reliable."""
    return abc_views.abc_xyz_classes(Tables(spark, data_dir, settings).sales, settings)


def approx_abc_cutoffs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ABC unit thresholds, for classifying a product without the full ranking."""
    return sketches.approx_abc_cutoffs(
        Tables(spark, data_dir, settings).sales, settings
    )
