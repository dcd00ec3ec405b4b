"""Product-level purchase recommendations and related views for buyers."""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import sum_where, sums, net_units_in_period
from stocklens.functions.metrics import purchase_quantity, rounded_cover
from stocklens.functions.numbers import at_least_zero
from stocklens.operators.catalog import branded_demand
from stocklens.operators.joins import skew_aware_join, outer_merge
from stocklens.operators.pareto import with_abc_class
from stocklens.operators.replenishment import with_buy_advice, with_stock_position
from stocklens.operators.running import RunningTotals
from stocklens.operators.sales import (
    filter_period,
    month_columns,
    month_sums,
    product_demand,
)
from stocklens.operators.stock import deduplicate_stock
from stocklens.settings import PRODUCT_KEY, Period, Settings
from stocklens.sources.tables import Sources


def product_grain_report(sources: Sources, settings: Settings) -> DataFrame:
    """Return purchase recommendations and ABC classes with exactly one row per product."""
    products = _merge_product_facts(
        branded_demand(sources.sales, sources.stock, settings.window),
        deduplicate_stock(sources.stock).withColumn("in_stock", F.lit(True)),
        _open_order_counts(sources.orders),
        sources.lots.groupBy("product_code").agg(F.lit(True).alias("in_lots")),
    )
    in_report = (
        F.col("has_sale")
        | F.col("in_stock")
        | F.col("in_lots")
        | (F.col("open_lines") > 0)
    )
    positions = with_stock_position(products.filter(in_report), F.col("transit_lines"))
    recommendations = with_buy_advice(positions, settings).select(
        "product_code",
        "brand",
        "is_inactive",
        "available_qty",
        "open_lines",
        "incoming_qty",
        "total_balance",
        "total_qty",
        "cover_months",
        "reorder",
        "purchase_qty",
    )
    return with_abc_class(recommendations, "abc_qty", "total_qty", settings.abc_qty)


def purchase_plan_rollup(products: DataFrame) -> DataFrame:
    """Roll up a ``product_grain_report`` by brand and ABC class, by brand, and overall."""
    level = (
        F.when(F.grouping("brand") == 1, "total")
        .when(F.grouping("abc_qty") == 1, "brand")
        .otherwise("class")
    )
    totals = products.rollup("brand", "abc_qty").agg(
        level.alias("level"),
        F.count("*").alias("n_products"),
        F.count_if("reorder").alias("n_reorder"),
        *sums(["total_qty", "total_balance", "purchase_qty"]),
        sum_where(F.col("reorder"), F.col("purchase_qty")).alias("reorder_qty"),
    )
    columns = ["level", *(name for name in totals.columns if name != "level")]
    return totals.filter(F.col("n_products") > 0).select(*columns)


def incoming_quantity_plan(
    sales: DataFrame, stock: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Recommend purchases using in-transit pending quantities instead of one unit per line."""
    demand = product_demand(sales, settings.window)
    products = _merge_product_facts(
        demand, deduplicate_stock(stock), _pending_units(orders)
    )
    return with_buy_advice(
        with_stock_position(products, F.col("transit_qty")), settings
    ).select(
        "product_code",
        "available_qty",
        "on_order_qty",
        "incoming_qty",
        "total_balance",
        "total_qty",
        "cover_months",
        "reorder",
        "purchase_qty",
    )


def purchase_schedule(
    sales: DataFrame, stock: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """Simulate the reorder rule over the next twelve months using last year's demand.

    New orders have a two-month lead time. For open orders, in-transit units arrive in the first
    month and the rest in the second. Unmet demand is lost rather than backordered.
    """
    last_year = Period.ending(settings.as_of, 12)
    total_qty = F.col("total_qty")
    demand = product_demand(sales, settings.window, *month_sums(last_year))
    products = _merge_product_facts(
        demand, deduplicate_stock(stock), _pending_units(orders)
    )
    output_columns = (
        "order_qty",
        "received_qty",
        "demand_qty",
        "unmet_qty",
        "closing_qty",
    )

    def build_state(*values: Column) -> Column:
        return F.struct(
            *(
                v.cast("long").alias(n)
                for v, n in zip(values, (*output_columns, "due_next"))
            )
        )

    def simulate_month(states: Column, sold_last_year: Column) -> Column:
        prev = F.element_at(states, -1)
        demand_qty = at_least_zero(sold_last_year)
        on_hand = prev.closing_qty + prev.due_next
        balance = on_hand + prev.order_qty
        needs_reorder = (
            rounded_cover(balance, total_qty, settings) < settings.reorder_below
        )
        order_qty = F.when(
            needs_reorder, purchase_quantity(balance, total_qty)
        ).otherwise(0)
        unmet_qty = at_least_zero(demand_qty - on_hand)
        closing_qty = at_least_zero(on_hand - demand_qty)
        state = build_state(
            order_qty, prev.due_next, demand_qty, unmet_qty, closing_qty, prev.order_qty
        )
        return F.concat(states, F.array(state))

    zero, transit_qty = F.lit(0), F.col("transit_qty")
    opening_qty = at_least_zero(F.col("available_qty"))
    initial_state = build_state(
        F.col("on_order_qty") - transit_qty, zero, zero, zero, opening_qty, transit_qty
    )
    schedule = F.aggregate(
        F.array(*month_columns(last_year)), F.array(initial_state), simulate_month
    )
    planned_month = F.add_months(F.lit(last_year.last), F.col("pos")).alias("month")
    return (
        products.filter(total_qty > 0)
        .select("product_code", F.posexplode(schedule))
        .filter(F.col("pos") > 0)
        .select(
            "product_code", planned_month, *(f"col.{name}" for name in output_columns)
        )
    )


def stockout_buy_list(
    sales: DataFrame, stock: DataFrame, orders: DataFrame, settings: Settings
) -> DataFrame:
    """List selling products with low cover, including zero cover, which the reorder flag misses."""
    demand = product_demand(filter_period(sales, settings.window), settings.window)
    products = _merge_product_facts(
        demand, deduplicate_stock(stock), _open_order_counts(orders)
    )
    balance = F.col("total_balance")
    total_qty = F.col("total_qty")
    cover = rounded_cover(balance, total_qty, settings)
    reason = (
        F.when(balance <= 0, "out_of_stock")
        .when(cover == 0, "nearly_out")
        .otherwise("low_cover")
    )
    return (
        with_stock_position(products, F.col("transit_lines"))
        .filter(cover < settings.reorder_below)
        .select(
            "product_code",
            "is_inactive",
            "total_balance",
            "total_qty",
            reason.alias("reason"),
            purchase_quantity(balance, total_qty).alias("purchase_qty"),
        )
    )


def open_order_review(
    sales: DataFrame, stock: DataFrame, orders: DataFrame, period: Period
) -> DataFrame:
    """Split each open order line into needed and surplus units, allocating in source order."""
    products = _merge_product_facts(
        product_demand(filter_period(sales, period), period), deduplicate_stock(stock)
    )
    required_qty = purchase_quantity(F.col("available_qty"), F.col("total_qty"))
    requirements = products.filter(~F.col("is_inactive")).select(
        "product_code", required_qty.alias("need")
    )
    pending_qty = F.col("pending_qty")
    lines = orders.select(
        "src_order",
        "product_code",
        "po_number",
        at_least_zero(pending_qty).alias("pending_qty"),
    )
    unmet_qty = F.col("need") - (F.col("pending_so_far") - pending_qty)
    needed_qty = F.least(pending_qty, at_least_zero(unmet_qty))
    return (
        RunningTotals(
            skew_aware_join(lines, requirements, PRODUCT_KEY, "src_order"),
            PRODUCT_KEY,
            ["src_order"],
        )
        .with_sums({"pending_so_far": pending_qty})
        .rows()
        .select(
            *lines.columns,
            needed_qty.alias("needed_qty"),
            (pending_qty - needed_qty).alias("surplus_qty"),
        )
    )


def report_fanout_audit(
    sales: DataFrame, stock: DataFrame, orders: DataFrame, period: Period
) -> DataFrame:
    """Find products with join fan-out and their overcounted units, without building the report."""
    sales_stats = (
        sales.groupBy("product_code", "brand")
        .agg(
            net_units_in_period(period).alias("qty"),
            F.count("invoice_date").alias("n_sales"),
        )
        .groupBy("product_code")
        .agg(
            F.count("brand").alias("sales_brands"),
            F.sum("qty").alias("total_qty"),
            F.sum("n_sales").alias("n_sales"),
        )
    )
    stock_stats = stock.groupBy("product_code").agg(
        F.count("*").alias("stock_rows"),
        F.count_distinct("brand").alias("stock_brands"),
    )
    fanout_columns = ["stock_rows", "open_lines", "sales_brands", "stock_brands"]
    report_rows = reduce(mul, (F.greatest(name, F.lit(1)) for name in fanout_columns))
    in_report = F.greatest("n_sales", "stock_rows", "open_lines") > 0
    return (
        _merge_product_facts(sales_stats, stock_stats, _open_order_counts(orders))
        .filter(in_report & (report_rows > 1))
        .select(
            "product_code",
            *fanout_columns,
            report_rows.alias("report_rows"),
            "total_qty",
            (F.col("total_qty") * (report_rows - 1)).alias("extra_qty"),
        )
    )


def _merge_product_facts(*fact_dfs: DataFrame) -> DataFrame:
    """Merge fact tables on the product key, filling null numbers with 0 and flags with false."""
    return outer_merge(fact_dfs, PRODUCT_KEY).fillna(0).fillna(False)


def _open_order_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("product_code").agg(
        F.count("*").alias("open_lines"),
        F.count_if("in_transit").alias("transit_lines"),
    )


def _pending_units(orders: DataFrame) -> DataFrame:
    pending_qty = at_least_zero(F.col("pending_qty"))
    return orders.groupBy("product_code").agg(
        F.sum(pending_qty).alias("on_order_qty"),
        sum_where(F.col("in_transit"), pending_qty).alias("transit_qty"),
    )
