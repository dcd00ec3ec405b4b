"""Merge duplicate product codes based on buyers' reviews.

Reviews marked "same" link codes transitively into groups (connected components). A group is merged
into one product unless a review within it says "different", in which case it is held until the
buyers resolve the conflict. Groups are never collected into a single task, so they can be any size.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import sums
from stocklens.functions.numbers import widen_to_decimal
from stocklens.functions.text import normal_code
from stocklens.operators.graph import connected_components
from stocklens.operators.joins import skew_aware_join, union_by_name
from stocklens.operators.sales import demand_averages
from stocklens.scratch import Workspace
from stocklens.settings import Settings
from stocklens.sources.tables import Sources

_PAIR_KEYS = ["code_a", "code_b"]
_MONTHLY_SUMS = ["qty", "n_lines"]


class MergeDecisions(NamedTuple):
    """Every code with its ``surviving_code`` and ``state``, and the reviews of held groups."""

    codes: DataFrame
    held_reviews: DataFrame


def build_code_history(sources: Sources, settings: Settings) -> DataFrame:
    """Aggregate ``qty``, ``n_lines`` and ``last_sale`` by code and month, in one scan per source.

    Non-sales rows have a null month. Sales after the report month are excluded from ``last_sale``,
    so that a mistyped year cannot make a retired code look active.
    """
    invoice_date = F.col("invoice_date")
    sales = sources.sales.select("product_code", "month", "invoice_date", "quantity")
    non_sales = (
        df.select("product_code")
        for df in (sources.stock, sources.orders, sources.lots)
    )
    return (
        union_by_name([sales, *non_sales])
        .groupBy("product_code", "month")
        .agg(
            F.sum("quantity").alias("qty"),
            F.count("*").alias("n_lines"),
            F.max(F.when(invoice_date <= settings.window.last_day, invoice_date)).alias(
                "last_sale"
            ),
        )
    )


def decide_merges(
    workspace: Workspace, history: DataFrame, reviews: DataFrame
) -> MergeDecisions:
    """Apply the review log to the output of ``build_code_history``, using workspace tables.

    A code's state is ``merged``, ``held`` or, if no review links it, ``single``. The surviving code
    of a merged group is the most recently sold, with ties going to the smallest code. Held and
    single codes map to themselves.
    """
    codes = workspace.table(
        history.groupBy("product_code").agg(F.max("last_sale").alias("last_sale"))
    )
    latest_reviews = _get_latest_reviews(workspace, reviews, codes)
    components = connected_components(
        latest_reviews.filter("same_product").select(*_PAIR_KEYS)
    )
    roots = components.select("root", "root").distinct()
    members = components.union(roots).toDF("product_code", "group_code")
    members = workspace.table(members.join(codes, "product_code"))
    group_reviews = _filter_intra_group_reviews(workspace, latest_reviews, members)
    conflicts = (
        group_reviews.filter(~F.col("same_product")).select("group_code").distinct()
    )

    recency_key = F.coalesce(-F.unix_date("last_sale"), F.lit(2**31 - 1))
    survivor = F.min(F.struct(recency_key, "product_code"))["product_code"].alias(
        "survivor"
    )
    survivors = (
        members.groupBy("group_code")
        .agg(survivor)
        .join(conflicts, "group_code", "left_anti")
    )
    code_mapping = skew_aware_join(members, survivors, ["group_code"], "product_code")
    state = (
        F.when(F.col("survivor").isNotNull(), "merged")
        .when(F.col("group_code").isNotNull(), "held")
        .otherwise("single")
    )
    outcomes = codes.join(code_mapping, "product_code", "left").select(
        "product_code",
        F.coalesce("survivor", "product_code").alias("surviving_code"),
        state.alias("state"),
    )
    held_reviews = skew_aware_join(
        group_reviews, conflicts, ["group_code"], "src_order", how="inner"
    )
    return MergeDecisions(workspace.table(outcomes), held_reviews)


def restate_sales(history: DataFrame, codes: DataFrame) -> DataFrame:
    """Re-aggregate monthly ``qty`` and ``n_lines`` by surviving code."""
    sales = history.filter(F.col("month").isNotNull()).join(codes, "product_code")
    product_code = F.col("surviving_code").alias("product_code")
    return sales.groupBy(product_code, "month").agg(*sums(_MONTHLY_SUMS))


def find_changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months whose total units or line counts differ between two monthly sales tables."""

    def apply_sign(sales: DataFrame, sign: int) -> DataFrame:
        signed_columns = (
            (sign * widen_to_decimal(F.col(name))).alias(name) for name in _MONTHLY_SUMS
        )
        return sales.filter(F.col("month").isNotNull()).select("month", *signed_columns)

    deltas = (
        apply_sign(after, 1)
        .union(apply_sign(before, -1))
        .groupBy("month")
        .agg(*sums(_MONTHLY_SUMS))
    )
    return deltas.filter("qty != 0 OR n_lines != 0")


def with_merged_demand(
    codes: DataFrame, restated_sales: DataFrame, settings: Settings
) -> DataFrame:
    """Add the merged product's ``total_qty`` and ``active_month_avg`` to each of its codes."""
    sales = restated_sales.withColumns(
        {"invoice_date": F.col("month"), "quantity": F.col("qty")}
    )
    demand = demand_averages(sales, settings).withColumnRenamed(
        "product_code", "surviving_code"
    )
    return (
        skew_aware_join(codes, demand, ["surviving_code"], "product_code")
        .select(*codes.columns, "total_qty", "active_month_avg")
        .fillna({"total_qty": 0})
    )


def _get_latest_reviews(
    workspace: Workspace, reviews: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the latest decided review for each pair of known codes, smaller code first."""
    code_a, code_b = (normal_code(F.col(name)) for name in _PAIR_KEYS)
    latest = F.max(F.struct("reviewed_on", "src_order", "same_product")).alias("latest")
    latest_reviews = workspace.table(
        reviews.filter(F.col("same_product").isNotNull() & (code_a != code_b))
        .groupBy(
            F.least(code_a, code_b).alias("code_a"),
            F.greatest(code_a, code_b).alias("code_b"),
        )
        .agg(latest)
        .select(*_PAIR_KEYS, "latest.*")
    )
    for key in _PAIR_KEYS:
        known_codes = codes.select(F.col("product_code").alias(key))
        latest_reviews = workspace.table(
            skew_aware_join(
                latest_reviews, known_codes, [key], "src_order", how="inner"
            )
        )
    return latest_reviews


def _filter_intra_group_reviews(
    workspace: Workspace, reviews: DataFrame, members: DataFrame
) -> DataFrame:
    """Keep the reviews whose two codes share a ``group_code``."""
    for key, group_column in zip(_PAIR_KEYS, ("group_code", "other_group")):
        groups = members.select("product_code", "group_code").toDF(key, group_column)
        reviews = workspace.table(
            skew_aware_join(reviews, groups, [key], "src_order", how="inner")
        )
    group_reviews = reviews.filter(F.col("group_code") == F.col("other_group"))
    return group_reviews.select(
        "group_code", *_PAIR_KEYS, "same_product", "reviewed_on", "src_order"
    )
