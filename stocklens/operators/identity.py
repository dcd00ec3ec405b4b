"""Entity resolution: match names to find codes that may refer to the same product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import first_value, net_units_in_period
from stocklens.functions.text import normal_name
from stocklens.operators.graph import connected_components
from stocklens.operators.joins import grid_join, skew_aware_join, union_by_name
from stocklens.operators.similarity import find_similar_texts
from stocklens.scratch import checkpoint
from stocklens.settings import Period
from stocklens.sources.tables import Sources


def stock_names(stock: DataFrame) -> DataFrame:
    """Return ``brand`` and normalised ``name`` from each product's first stock row, if named."""
    return (
        stock.groupBy("product_code")
        .agg(first_value("product_name"), first_value("brand"))
        .select(
            "product_code", normal_name(F.col("product_name")).alias("name"), "brand"
        )
        .filter(F.col("name").isNotNull())
    )


def similar_product_names(stock: DataFrame) -> DataFrame:
    """Return all pairs of stock products whose names have an edit distance of at most two.

    Names are deduplicated before the similarity search. Product codes are joined back only at
    the end, using salted joins that produce only result rows.
    """
    products = checkpoint(stock_names(stock).drop("brand"))
    names = checkpoint(
        products.groupBy("name").agg(
            F.min("product_code").alias("id"), F.count("*").alias("n")
        )
    )
    fuzzy_matches = find_similar_texts(names.select("id", F.col("name").alias("text")))
    exact_matches = names.filter(F.col("n") > 1).select("name", "name", F.lit(0))
    pairs = fuzzy_matches.select("text_a", "text_b", "distance").union(exact_matches)
    for side, row_id in (("a", "text_b"), ("b", "code_a")):
        code_column = f"code_{side}"
        text_column = f"text_{side}"
        code_lookup = products.toDF(code_column, text_column)
        pairs = grid_join(
            checkpoint(pairs),
            code_lookup,
            [text_column],
            "inner",
            (row_id, code_column),
        )
    return pairs.filter(
        (F.col("distance") > 0) | (F.col("code_a") < F.col("code_b"))
    ).select(
        F.least("code_a", "code_b").alias("code_a"),
        F.greatest("code_a", "code_b").alias("code_b"),
        "distance",
    )


def build_shared_value_edges(df: DataFrame, column: str) -> DataFrame:
    """Link each ``product_code`` to ``first_code``, the smallest with the same ``column`` value.

    This connects products that share a value with one edge each instead of one per pair.
    """
    product_values = df.filter(F.col(column).isNotNull()).select(column, "product_code")
    shared_values = (
        product_values.groupBy(column)
        .agg(
            F.min("product_code").alias("first_code"),
            F.max("product_code").alias("last_code"),
        )
        .filter(F.col("first_code") != F.col("last_code"))
    )
    edges = skew_aware_join(
        product_values, shared_values, [column], "product_code", how="inner"
    )
    return edges.filter(F.col("product_code") != F.col("first_code")).select(
        "first_code", "product_code"
    )


def product_identity_groups(sources: Sources, period: Period) -> DataFrame:
    """Group codes transitively by shared name, with each group's size and units for the period."""
    product_columns = ["product_code", "product_name"]
    sales_totals = sources.sales.groupBy(*product_columns).agg(
        net_units_in_period(period).alias("qty")
    )
    other_names = union_by_name([sources.stock, sources.orders, sources.lots]).select(
        *product_columns
    )
    names = checkpoint(
        union_by_name([sales_totals, other_names.distinct()])
        .groupBy("product_code", normal_name(F.col("product_name")).alias("name"))
        .agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("qty"))
    )
    roots = connected_components(build_shared_value_edges(names, "name")).toDF(
        "product_code", "root"
    )
    members = checkpoint(
        union_by_name([names, roots])
        .groupBy("product_code")
        .agg(F.max("root").alias("root"), F.sum("qty").alias("qty"))
        .select(
            "product_code",
            F.coalesce("root", "product_code").alias("group_code"),
            "qty",
        )
    )
    groups = members.groupBy("group_code").agg(
        F.count("*").alias("group_size"), F.sum("qty").alias("group_qty")
    )
    return skew_aware_join(members, groups, ["group_code"], "product_code").select(
        "product_code", "group_code", "group_size", "group_qty"
    )
