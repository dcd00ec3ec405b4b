"""Join the four sources and compute purchase recommendations.

The output grain is deliberately not one row per product. A product fans out to every combination
of its stock rows, open order lines, invoice brands and stock brands, each with its full sales.
``buying.product_grain_report`` is the variant without this fan-out.

The individual joins below show one step each. ``build_product_blocks`` does them all at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions import metrics
from stocklens.functions.aggregates import sums
from stocklens.functions.flags import is_true
from stocklens.operators.catalog import distinct_brands
from stocklens.operators.joins import grid_join, skew_aware_join, union_by_name
from stocklens.operators.lots import summarize_lots
from stocklens.operators.sales import month_columns, month_sums
from stocklens.scratch import checkpoint
from stocklens.settings import PRODUCT_KEY, Period, Settings
from stocklens.sources.tables import Sources
from stocklens.tuning import rows_per_task

# Unique key of a report row, in the order used to break ties between rows with equal sales.
ROW_KEY = (
    "product_code",
    "stock_src_order",
    "order_src_order",
    "sales_brand",
    "stock_brand",
)
# Array columns whose Cartesian product gives a product's rows, in the same order as ``ROW_KEY``.
FANOUT_COLUMNS = ("stock_row", "order_line", "sales_brand", "stock_brand")
_LOT_FIELDS = ("lot_count", "expiry", "last_purchase_date")


def pivot_sales_with_brands(
    sales: DataFrame, window: Period, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Return each invoiced product's month columns and ``has_sale``, once per ``sales_brand``.

    Equivalent to joining the sales pivot to the sales brand lookup, but scans the largest
    table only once. A product with very many brands is distributed across several tasks.
    """
    per_brand = sales.groupBy(*keys, F.col("brand").alias("sales_brand")).agg(
        F.count("invoice_date").alias("n_sales"), *month_sums(window)
    )
    per_brand = checkpoint(per_brand)
    totals = per_brand.groupBy(*keys).agg(
        (F.sum("n_sales") > 0).alias("has_sale"), *sums(month_columns(window))
    )
    brands = per_brand.select(*keys, "sales_brand").dropna(subset="sales_brand")
    return skew_aware_join(brands, totals, keys, "sales_brand", how="right")


def attach_stock_brands(
    products: DataFrame, stock: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Left join each product to its distinct ``stock_brand`` values; null if it has none."""
    brands = distinct_brands(stock, keys).withColumnRenamed("brand", "stock_brand")
    return products.join(brands, list(keys), "left")


def attach_lots(
    catalog: DataFrame, lots: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Add the lot summary to the catalog, which already lists every product that has lots."""
    summary = summarize_lots(lots, keys).select(*keys, *_LOT_FIELDS)
    return catalog.join(summary, list(keys), "left")


def attach_names(
    products: DataFrame, catalog: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Full outer join invoiced products to the catalog, keeping unmatched rows from both sides."""
    return products.join(catalog.drop("source"), list(keys), "full")


def join_stock_with_sales(
    stock: DataFrame, products: DataFrame, keys: Sequence[str] = PRODUCT_KEY
) -> DataFrame:
    """Join each product to all its stock rows, keeping unsold stock and unstocked products."""
    stock_rows = stock.select(
        *keys,
        F.col("src_order").alias("stock_src_order"),
        "available_qty",
        "is_inactive",
    )
    return skew_aware_join(stock_rows, products, keys, "stock_src_order", how="full")


def attach_open_orders(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each product to all its open order lines, keeping products found only in orders."""
    order_lines = orders.select(
        *PRODUCT_KEY,
        F.col("src_order").alias("order_src_order"),
        "po_number",
        "in_transit",
    )
    joined = skew_aware_join(
        order_lines, products, PRODUCT_KEY, "order_src_order", how="full"
    )
    return joined.select(*products.columns, *order_lines.drop(*PRODUCT_KEY).columns)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Fill the nulls introduced by the outer joins. Lot fields and the order number stay null."""
    filled = df.fillna({"available_qty": 0, "is_inactive": False, "in_transit": False})
    return filled.withColumn("brand", F.coalesce("sales_brand", "stock_brand"))


def with_stock_position(df: DataFrame, incoming_qty: Column) -> DataFrame:
    """Add ``incoming_qty`` and ``total_balance``, the sum of available and incoming stock."""
    return df.withColumns(
        {
            "incoming_qty": incoming_qty,
            "total_balance": F.col("available_qty") + incoming_qty,
        }
    )


def with_buy_advice(df: DataFrame, settings: Settings) -> DataFrame:
    """Add ``cover_months``, ``reorder`` and ``purchase_qty``, including for inactive products."""
    balance = F.col("total_balance")
    total_qty = F.col("total_qty")
    cover_months = metrics.months_of_cover(balance, total_qty, settings)
    return df.withColumns(
        {
            "cover_months": cover_months,
            "reorder": metrics.reorder_flag(cover_months, settings),
            "purchase_qty": metrics.purchase_quantity(balance, total_qty),
        }
    )


def replenishment_table(
    sources: Sources, settings: Settings, within: Sequence[str] = ()
) -> DataFrame:
    """Join the sources and add the window total, stock position and purchase recommendations."""
    return explode_blocks_with_advice(
        build_product_blocks(sources, settings.window, within), settings
    )


def build_product_blocks(
    sources: Sources, window: Period, within: Sequence[str] = ()
) -> DataFrame:
    """Combine the sources into blocks (unexploded report rows) per ``within`` group and product.

    A block holds the product-level columns and a sorted array for each of the ``FANOUT_COLUMNS``,
    and represents ``n_rows`` consecutive report rows. Most products form a single block. Hot keys,
    with too many rows for one task, skip the array aggregation and use grid joins to produce one
    block per row.
    """
    keys = [*within, *PRODUCT_KEY]
    facts = checkpoint(_build_report_facts(sources, window, keys))
    product_aggs = [
        F.min("naming")["product_name"].alias("product_name"),
        (is_true(F.sum("n_sales") > 0) | (F.count("stock_row") > 0)).alias("traded"),
        (F.count("order_line") > 0).alias("ordered"),
        *(F.max(name).alias(name) for name in _LOT_FIELDS),
        *sums(month_columns(window)),
    ]
    max_fanout = reduce(
        mul, (F.greatest(F.count(name), F.lit(1.0)) for name in FANOUT_COLUMNS)
    )
    size_estimates = facts.groupBy(*keys).agg(max_fanout.alias("n_rows"))
    hot_keys = size_estimates.filter(
        F.col("n_rows") > rows_per_task(facts.sparkSession)
    ).select(*keys)

    def aggregate_blocks(df: DataFrame) -> DataFrame:
        array_aggs = (
            F.sort_array(F.collect_set(name)).alias(name) for name in FANOUT_COLUMNS
        )
        return df.groupBy(*keys).agg(*product_aggs, *array_aggs)

    if hot_keys.isEmpty():
        blocks = aggregate_blocks(facts)
    else:
        hot_keys = checkpoint(hot_keys)
        hot_blocks = _build_single_row_blocks(
            checkpoint(facts.join(hot_keys, keys, "left_semi")), product_aggs, keys
        )
        blocks = aggregate_blocks(facts.join(hot_keys, keys, "left_anti")).unionByName(
            hot_blocks
        )

    # Drop products with only undated invoice lines. Those with only orders or lots get a null name.
    is_reportable = F.col("traded") | F.col("ordered") | F.col("lot_count").isNotNull()
    months = {name: F.coalesce(name, F.lit(0)) for name in month_columns(window)}
    return blocks.filter(is_reportable).withColumns(
        {
            **months,
            "product_name": F.when(F.col("traded"), F.col("product_name")),
            "total_qty": metrics.window_total(months.values()),
            "n_rows": reduce(mul, map(_fanout_size, FANOUT_COLUMNS)),
        }
    )


def explode_blocks_with_advice(blocks: DataFrame, settings: Settings) -> DataFrame:
    """Explode blocks into report rows and add the stock position and purchase recommendations.

    ``row_in_block`` is the row's 0-based index within its block. An order line in transit counts
    as one incoming unit, as the order export has no quantity.
    """
    df = blocks.withColumns(
        {f"n_{name}": _fanout_size(name) for name in FANOUT_COLUMNS}
    )
    row_index = F.lit(0)
    for name in FANOUT_COLUMNS:
        exploded = F.posexplode_outer(name).alias(f"at_{name}", name)
        df = df.select(F.col("*"), exploded).drop(df[name])
        row_index = row_index * F.col(f"n_{name}") + F.coalesce(f"at_{name}", F.lit(0))
    df = df.select("*", "stock_row.*", "order_line.*", row_index.alias("row_in_block"))
    incoming_qty = F.col("in_transit").cast("long")
    return with_buy_advice(
        with_stock_position(fill_defaults(df), incoming_qty), settings
    )


def _build_report_facts(
    sources: Sources, window: Period, keys: Sequence[str]
) -> DataFrame:
    """Union the report inputs, scanning each source once. Sales and lots are pre-aggregated."""

    def build_name_struct(priority: int) -> Column:
        return F.struct(F.lit(priority).alias("priority"), "src_order", "product_name")

    def build_line_struct(prefix: str, *columns: str) -> Column:
        return F.struct(F.col("src_order").alias(f"{prefix}_src_order"), *columns)

    sales = sources.sales.groupBy(*keys, F.col("brand").alias("sales_brand")).agg(
        F.count("invoice_date").alias("n_sales"), *month_sums(window)
    )
    stock = sources.stock.select(
        *keys,
        build_line_struct("stock", "available_qty", "is_inactive").alias("stock_row"),
        F.col("brand").alias("stock_brand"),
        build_name_struct(2).alias("naming"),
    )
    order_line = build_line_struct("order", "po_number", "in_transit").alias(
        "order_line"
    )
    lots = summarize_lots(
        sources.lots, keys, F.min(build_name_struct(1)).alias("naming")
    )
    lots = lots.select(*keys, "naming", *_LOT_FIELDS)
    return union_by_name([sales, stock, sources.orders.select(*keys, order_line), lots])


def _build_single_row_blocks(
    facts: DataFrame, product_aggs: Sequence[Column], keys: Sequence[str]
) -> DataFrame:
    """Build one block per report row, partitioning each join according to its output size."""
    df = facts.groupBy(*keys).agg(*product_aggs).withColumn("row_key", F.lit(0))
    for name in FANOUT_COLUMNS:
        distinct_values = facts.select(*keys, name).dropna(subset=name).distinct()
        df = grid_join(checkpoint(df), distinct_values, keys, "left", ("row_key", name))
        df = df.withColumn("row_key", F.xxhash64("row_key", name))
    return df.drop("row_key").withColumns(
        {name: F.array(name) for name in FANOUT_COLUMNS}
    )


def _fanout_size(factor: str) -> Column:
    return F.greatest(F.size(factor), F.lit(1)).cast("long")
