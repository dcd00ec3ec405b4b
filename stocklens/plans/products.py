"""Product catalog plans: names, brands and entity resolution of product codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import catalog, identity, merges
from stocklens.operators.joins import union_by_name
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.scratch import Workspace
from stocklens.settings import Settings


def catalog_union(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the distinct code/name pairs of all four sources, each with its first position."""
    return catalog.union_catalog_sources(Tables(spark, data_dir, settings).coded)


def product_catalog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one name per product from the lots, falling back to the stock export."""
    tables = Tables(spark, data_dir, settings)
    return catalog.product_catalog(tables.lots, tables.stock)


def sales_brands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's distinct brands across all invoices, regardless of date."""
    return catalog.distinct_brands(Tables(spark, data_dir, settings).coded.sales)


def stock_brands(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's distinct brands in the stock export."""
    return catalog.distinct_brands(Tables(spark, data_dir, settings).stock)


def brand_lookups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the sales and stock brand lookups into one table."""
    sources = Tables(spark, data_dir, settings).coded
    return catalog.brand_lookups(sources.sales, sources.stock)


def product_master(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Save one master record per product, coalesced by source priority, with conflict counts."""
    master = catalog.product_master(Tables(spark, data_dir, settings).coded)
    return Outputs(spark, output_dir).save("product_master", master)


def source_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize products and sales by the sources they appear in, to expose orphan codes."""
    return catalog.source_coverage(
        Tables(spark, data_dir, settings).all_rows, settings.window
    )


def similar_product_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match stock product names to find possible duplicate pairs."""
    return identity.similar_product_names(Tables(spark, data_dir, settings).stock)


def product_identity_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group product codes linked by shared names to show their combined demand."""
    sources = Tables(spark, data_dir, settings).all_rows
    return identity.product_identity_groups(sources, settings.window)


def apply_code_merges(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge product codes that buyers marked as duplicates, preserving their demand history.

    Saves ``surviving_codes``, ``restated_monthly_sales`` (invoiced and counter sales) and
    ``held_reviews`` (groups with conflicting reviews). Raises before saving if any monthly
    total would change. Returns every code with the total demand of its merged product.
    """
    tables = Tables(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    sources = tables.coded._replace(
        sales=union_by_name([tables.sales, tables.counter_sales])
    )
    with Workspace(spark) as workspace:
        history = workspace.table(merges.build_code_history(sources, settings))
        decisions = merges.decide_merges(workspace, history, tables.raw("code_reviews"))
        restated = workspace.table(merges.restate_sales(history, decisions.codes))
        if mismatch := merges.find_changed_months(history, restated).first():
            raise RuntimeError(
                f"merging would change the sales of {mismatch.month:%Y-%m}"
            )
        codes = outputs.save("surviving_codes", decisions.codes)
        restated = outputs.save("restated_monthly_sales", restated)
        outputs.set_aside("held_reviews", decisions.held_reviews)
    return merges.with_merged_demand(codes, restated, settings)
