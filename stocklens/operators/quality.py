"""Data quality checks that surface dropped or misread values so they can be fixed at the source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.dates import long_date, parse_purchase_date
from stocklens.functions.flags import is_in_transit, is_inactive, is_open
from stocklens.functions.numbers import has_fraction, parse_quantity, quantity
from stocklens.functions.text import has_text, normal_name
from stocklens.operators.cleaning import (
    clean_invoice_dates,
    normalize_keys,
    filter_missing_codes,
)
from stocklens.operators.joins import (
    detect_skew,
    skew_aware_join,
    salted_join,
    union_by_name,
)
from stocklens.operators.running import RunningTotals
from stocklens.operators.sales import filter_valid_dates, filter_period
from stocklens.scratch import checkpoint
from stocklens.settings import PRODUCT_KEY, Settings
from stocklens.sources.tables import SOURCE_TABLES, Sources

# Sales lines that match on all of these columns are duplicates; see ``with_dedup_key``.
DEDUP_KEY = ("invoice_no", "product_code", "invoice_date", "quantity", "price_key")


def find_rejected_values(raw_sources: Sources, settings: Settings) -> DataFrame:
    """Return one row for each code, quantity or date that is blank, invalid or truncated."""

    def check_blank(value: Column) -> Column:
        return F.when(~has_text(value), "blank")

    def check_quantity(value: Column) -> Column:
        is_invalid = parse_quantity(value, settings.decimal_comma).isNull()
        is_truncated = has_fraction(value, settings.decimal_comma)
        return (
            check_blank(value)
            .when(is_invalid, "invalid")
            .when(is_truncated, "truncated")
        )

    def check_invoice_date(value: Column) -> Column:
        return check_blank(value).when(long_date(value).isNull(), "invalid")

    def check_purchase_date(value: Column) -> Column:
        is_invalid = parse_purchase_date(value, settings.long_purchase_years).isNull()
        return check_blank(value).when(is_invalid, "invalid")

    checks = {
        "sales": {"quantity": check_quantity, "invoice_date": check_invoice_date},
        "stock": {"available_qty": check_quantity},
        "orders": {},
        "lots": {"lot_qty": check_quantity, "last_purchase_date": check_purchase_date},
    }

    def run_checks(source: str) -> DataFrame:
        results = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                check(F.col(name)).alias("problem"),
            )
            for name, check in {"product_code": check_blank, **checks[source]}.items()
        ]
        table_name = F.lit(SOURCE_TABLES[source]).alias("table_name")
        checked = getattr(raw_sources, source).select(
            table_name, "src_order", F.inline(F.array(*results))
        )
        return checked.filter(F.col("problem").isNotNull())

    return union_by_name(run_checks(source) for source in checks)


def profile_flag_values(raw_orders: DataFrame, raw_stock: DataFrame) -> DataFrame:
    """List each distinct raw value of the three flags with its frequency and parsed boolean."""

    def profile_column(
        df: DataFrame, name: str, parse_flag: Callable[[Column], Column]
    ) -> DataFrame:
        n_profiled = df.select(F.count("*")).scalar()
        counts = df.groupBy(name).count()
        return counts.select(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            F.col("count").alias("n_rows"),
            (F.col("count") / n_profiled).alias("share"),
            parse_flag(F.col(name)).alias("reads_true"),
        )

    return union_by_name(
        [
            profile_column(raw_orders, "status", is_open),
            profile_column(
                raw_orders.filter(is_open(F.col("status"))), "in_transit", is_in_transit
            ),
            profile_column(raw_stock, "is_inactive", is_inactive),
        ]
    )


def decimal_comma_sales(raw_sales: DataFrame, settings: Settings) -> DataFrame:
    """Compare each product's report-window units under standard and Brazilian number formats."""
    lines = clean_invoice_dates(normalize_keys(raw_sales), settings.as_of)
    parsed = filter_period(lines, settings.window).select(
        "product_code",
        quantity(F.col("quantity")).alias("standard"),
        quantity(F.col("quantity"), decimal_comma=True).alias("local"),
    )
    return parsed.groupBy("product_code").agg(
        F.sum("standard").alias("standard_qty"),
        F.sum("local").alias("local_qty"),
        F.count_if(F.col("standard") != F.col("local")).alias("changed_lines"),
    )


def with_dedup_key(sales: DataFrame) -> DataFrame:
    """Keep sales with a valid date and add ``price_key``, a null-safe key for the price string."""
    price_key = F.coalesce(F.concat(F.lit("="), "unit_price"), F.lit(""))
    return filter_valid_dates(sales).withColumn("price_key", price_key)


def repeated_sales_lines(sales: DataFrame) -> DataFrame:
    """Return sales that duplicate an earlier line of the same invoice, with that line's position."""
    lines = with_dedup_key(sales).filter(has_text(F.col("invoice_no")))
    duplicate_keys = checkpoint(
        lines.groupBy(*DEDUP_KEY)
        .agg(
            F.min("src_order").alias("original_src_order"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
    )
    skew = detect_skew(duplicate_keys, DEDUP_KEY, "src_order", weight="n_copies")
    return (
        salted_join(lines, duplicate_keys, DEDUP_KEY, "inner", skew)
        .filter(F.col("src_order") != F.col("original_src_order"))
        .select("src_order", "original_src_order", *DEDUP_KEY)
        .drop("price_key")
    )


def recover_uncoded_sales(
    raw_sales: DataFrame, stock: DataFrame, lots: DataFrame, settings: Settings
) -> DataFrame:
    """Impute missing product codes where exactly one stock or lot product has the same name."""
    name = normal_name(F.col("product_name"))
    candidates = (
        union_by_name(
            df.select(name.alias("name"), "product_code") for df in (stock, lots)
        )
        .distinct()
        .groupBy("name")
        .agg(
            F.count("*").alias("n_candidates"),
            F.min("product_code").alias("product_code"),
        )
    )
    # Replace null names with a join key that matches no product, so they are also salted if skewed.
    lines = filter_missing_codes(raw_sales).select(
        "src_order",
        quantity(F.col("quantity"), settings.decimal_comma).alias("quantity"),
        F.coalesce(name, F.lit("")).alias("name"),
    )
    n_matches = F.coalesce("n_candidates", F.lit(0))
    outcome = (
        F.when(n_matches == 0, "unknown")
        .when(n_matches == 1, "recovered")
        .otherwise("ambiguous")
    )
    return skew_aware_join(checkpoint(lines), candidates, ["name"], "src_order").select(
        "src_order",
        "quantity",
        n_matches.alias("n_candidates"),
        F.when(n_matches == 1, F.col("product_code")).alias("product_code"),
        outcome.alias("outcome"),
    )


def sales_quantity_outliers(
    sales: DataFrame, factor: int = 10, min_lines: int = 10
) -> DataFrame:
    """Return sales whose quantity exceeds ``factor`` times the product's exact median.

    The median is computed from a histogram of quantities to avoid sorting individual sales lines.
    """
    lines = filter_valid_dates(sales).filter(F.col("quantity") > 0)
    histogram = lines.groupBy("product_code", "quantity").count()
    cumulative = RunningTotals(histogram, PRODUCT_KEY, ["quantity"]).with_sums(
        {"lines_so_far": F.col("count")}, totals={"n_lines": "lines_so_far"}
    )
    medians = (
        cumulative.rows()
        .filter(
            (F.col("n_lines") >= min_lines)
            & (F.col("lines_so_far") * 2 >= F.col("n_lines"))
        )
        .groupBy("product_code")
        .agg(F.min("quantity").alias("median_qty"), F.max("n_lines").alias("n_lines"))
    )
    # The median is at least 1, so quantities up to ``factor`` can be filtered out before the join.
    is_candidate = F.col("quantity") > factor
    skew = detect_skew(
        cumulative.rows().filter(is_candidate), PRODUCT_KEY, "src_order", weight="count"
    )
    return (
        salted_join(
            filter_valid_dates(sales).filter(is_candidate),
            medians,
            PRODUCT_KEY,
            "inner",
            skew,
        )
        .filter(F.col("quantity") > F.try_multiply("median_qty", F.lit(factor)))
        .select(
            "src_order",
            "product_code",
            "invoice_date",
            "quantity",
            "median_qty",
            "n_lines",
        )
    )
