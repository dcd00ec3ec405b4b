"""Product name and brand lookups, built from sources whose keys are already normalised."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import (
    first_non_null,
    first_value,
    net_units_in_period,
)
from stocklens.functions.text import strip_to_null
from stocklens.operators.joins import outer_merge, union_by_name
from stocklens.settings import PRODUCT_KEY, Period
from stocklens.sources.tables import Sources

# Source precedence for product names and brands, highest first.
SOURCE_PRIORITY = ("lots", "sales", "stock", "orders")


def distinct_brands(df: DataFrame, keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Return distinct non-null brands per product, for the sales and stock brand lookups."""
    return df.select(*keys, "brand").distinct().filter(F.col("brand").isNotNull())


def brand_lookups(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Union the sales and stock brand lookups, tagging each row with its ``source``."""
    return union_by_name(
        distinct_brands(df).select(
            F.lit(source).alias("source"), "product_code", "brand"
        )
        for source, df in (("sales", sales), ("stock", stock))
    )


def union_catalog_sources(
    sources: Sources,
    columns: Sequence[str] = ("product_name",),
    priority: Sequence[str] = SOURCE_PRIORITY,
) -> DataFrame:
    """Union each source's distinct product attributes, with their earliest ``src_order``."""

    def extract_attributes(rank: int, source: str) -> DataFrame:
        df = getattr(sources, source)
        return (
            df.groupBy("product_code", *(c for c in columns if c in df.columns))
            .agg(F.min("src_order").alias("first_src_order"))
            .select(F.lit(source).alias("source"), F.lit(rank).alias("priority"), "*")
        )

    return union_by_name(
        extract_attributes(rank, source)
        for rank, source in enumerate(priority, start=1)
    )


def product_catalog(
    lots: DataFrame, stock: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return each product's first lot name, even if null, or first stock name if it has no lots."""
    names = union_by_name(
        df.select(
            *keys,
            "product_name",
            F.lit(source).alias("source"),
            F.struct(F.lit(SOURCE_PRIORITY.index(source)), "src_order").alias("rank"),
        )
        for source, df in (("lots", lots), ("stock", stock))
    )
    return names.groupBy(*keys).agg(
        first_value("product_name", "rank"), first_value("source", "rank")
    )


def product_master(
    sources: Sources, priority: Sequence[str] = SOURCE_PRIORITY
) -> DataFrame:
    """Return each product's top-priority name and brand, their sources and distinct counts."""
    attributes = union_catalog_sources(
        sources, ["product_name", "brand"], priority
    ).select(
        "product_code",
        F.struct("priority", "first_src_order", "source").alias("rank"),
        strip_to_null(F.col("product_name")).alias("name"),
        "brand",
    )
    ranked_values = (
        attributes.unpivot(
            ["product_code", "rank"], ["name", "brand"], "field", "value"
        )
        .groupBy("product_code", "field", "value")
        .agg(F.min("rank").alias("rank"))
    )

    def resolve_field(field: str, output_column: str) -> list[Column]:
        is_candidate = (F.col("field") == field) & F.col("value").isNotNull()
        top_ranked = F.min(F.when(is_candidate, F.struct("rank", "value")))
        return [
            top_ranked["value"].alias(output_column),
            top_ranked["rank"]["source"].alias(f"{field}_source"),
            F.count_if(is_candidate).alias(f"n_{field}s"),
        ]

    name, name_source, n_names = resolve_field("name", "product_name")
    brand, brand_source, n_brands = resolve_field("brand", "brand")
    return ranked_values.groupBy("product_code").agg(
        name, name_source, brand, brand_source, n_names, n_brands
    )


def branded_demand(sales: DataFrame, stock: DataFrame, period: Period) -> DataFrame:
    """Return ``brand``, period ``total_qty`` and ``has_sale`` per product in sales or stock.

    Uses the first non-null brand on any invoice line, falling back to the first in stock. Lines
    are pre-aggregated by brand, as aggregating a string column directly would sort all of them.
    """
    sales_by_brand = sales.groupBy("product_code", "brand").agg(
        F.min("src_order").alias("src_order"),
        net_units_in_period(period).alias("total_qty"),
        F.count("invoice_date").alias("n_sales"),
    )
    ranked_df = union_by_name(
        df.withColumn("rank", F.struct(F.lit(rank), "src_order"))
        for rank, df in enumerate(
            [sales_by_brand, stock.select("product_code", "brand", "src_order")]
        )
    )
    return ranked_df.groupBy("product_code").agg(
        first_non_null("brand", "rank"),
        F.coalesce(F.sum("total_qty"), F.lit(0)).alias("total_qty"),
        (F.count_if(F.col("n_sales") > 0) > 0).alias("has_sale"),
    )


def source_coverage(sources: Sources, period: Period) -> DataFrame:
    """Count products and sum their units for the period, grouped by which sources contain them."""

    def flag_presence(source: str, *extra_aggs: Column) -> DataFrame:
        df = getattr(sources, source)
        return df.groupBy("product_code").agg(
            F.lit(True).alias(f"in_{source}"), *extra_aggs
        )

    sales_totals = flag_presence(
        "sales", net_units_in_period(period).alias("total_qty")
    )
    products = outer_merge(
        [
            sales_totals,
            flag_presence("stock"),
            flag_presence("orders"),
            flag_presence("lots"),
        ],
        PRODUCT_KEY,
    )
    return (
        products.fillna(False)
        .fillna(0)
        .groupBy(*(f"in_{source}" for source in Sources._fields))
        .agg(F.count("*").alias("n_products"), F.sum("total_qty").alias("total_qty"))
    )
