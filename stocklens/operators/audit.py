"""Data quality checks on export lines: load status, validation errors and report readiness."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.aggregates import sum_where, sums
from stocklens.functions.dates import parse_purchase_date
from stocklens.functions.evaluation import ColumnSteps, apply_column_steps
from stocklens.functions.numbers import parse_quantity
from stocklens.functions.text import has_text
from stocklens.operators.date_lookup import with_long_date
from stocklens.operators.joins import union_by_name
from stocklens.settings import Settings
from stocklens.sources.delimited import is_usable, is_well_formed
from stocklens.sources.digest import ScanSpec, Exports
from stocklens.sources.layouts import ALL_SOURCES

# Grouping key for lines parsed with the same header.
HEADER_KEY = ("folder", "source", "missing_columns")

_LINE_COUNTS = ("n_unreadable", "n_rows", "n_malformed")
_ERROR_COUNTS = ("n_null_keys", "n_bad_numbers", "n_bad_dates")
_HEADER_COUNTS = ("n_headed", "n_brandless", "n_statusless")
COUNTS = (*_LINE_COUNTS, *_ERROR_COUNTS, *_HEADER_COUNTS, "n_sales", "n_branded")
AUDIT_COLUMNS = (
    "folder",
    "source",
    "state",
    "missing_columns",
    *_LINE_COUNTS[1:],
    *_ERROR_COUNTS,
)


def check_lines(lines: DataFrame, settings: Settings) -> DataFrame:
    """Add parsed ``units`` and ``day`` columns and a 0/1 indicator for each of ``COUNTS``.

    Values are validated only on usable lines. ``n_sales`` flags sales lines with a product code
    and a valid date; ``n_branded`` flags any line with a product code and a brand.
    """
    dated_df = with_long_date(lines, "day", "invoice_date", settings.as_of)
    return apply_column_steps(
        dated_df,
        _validation_steps(settings.decimal_comma, settings.long_purchase_years),
    )


@cache
def _validation_steps(decimal_comma: bool, long_purchase_years: bool) -> ColumnSteps:
    purchase_date = parse_purchase_date(
        F.col("last_purchase_date"), long_purchase_years
    )
    parsed_columns = {
        "units": parse_quantity(
            F.coalesce("quantity", "available_qty", "lot_qty"), decimal_comma
        ),
        "day": F.coalesce("day", purchase_date),
        "coded": has_text(F.col("product_code")),
    }
    source = F.col("source")
    has_code = F.col("coded")
    has_date = F.col("day").isNotNull()
    expects_date = (source == "sales") | (F.col("date_from") != "none")
    usable = is_usable()
    checks = {
        "n_unreadable": F.col("line_state") == "unreadable",
        "n_rows": is_well_formed(),
        "n_malformed": F.col("line_state") == "malformed",
        "n_null_keys": usable & ~has_code,
        "n_bad_numbers": usable & (source != "orders") & F.col("units").isNull(),
        "n_bad_dates": usable & expects_date & ~has_date,
        "n_sales": usable & has_code & (source == "sales") & has_date,
        "n_branded": usable & has_code & has_text(F.col("brand")),
        "n_headed": F.col("has_header"),
        "n_brandless": usable & (source != "orders") & (F.col("brand_from") == "none"),
        "n_statusless": usable
        & (source == "stock")
        & (F.col("inactive_from") == "none"),
    }
    return parsed_columns, {name: check.cast("long") for name, check in checks.items()}


def audit_exports(exports: Exports, settings: Settings) -> DataFrame:
    """Build the ``source_audit`` for export files, aggregating line counts during the scan."""
    scan_spec = ScanSpec(
        HEADER_KEY, sums(COUNTS), partial(check_lines, settings=settings)
    )
    return source_audit(exports.read(scan_spec), exports.folders)


def source_audit(checked_df: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the ``state`` and ``COUNTS`` for each source in each of the ``folders``.

    ``checked_df`` is the output of ``check_lines``, either row-level or pre-aggregated.
    """
    expected_df = folders.select(
        "folder", F.explode(F.lit(list(ALL_SOURCES))).alias("source")
    )
    return _aggregate_file_states(
        union_by_name([checked_df, expected_df]), COUNTS
    ).fillna(0)


def check_report_readiness(audit: DataFrame) -> DataFrame:
    """Summarise a ``source_audit`` by folder: ``can_report``, failure ``reason`` and ``n_rows``."""

    def has_zero_count(source: str, count: Column) -> Column:
        return sum_where(F.col("source") == source, count) == 0

    reason = (
        F.when(F.bool_or(F.col("state") == "missing_columns"), "missing_columns")
        .when(has_zero_count("sales", F.col("n_sales")), "no_sales")
        .when(
            has_zero_count("stock", F.col("n_rows") - F.col("n_null_keys")), "no_stock"
        )
        .when(has_zero_count("sales", F.col("n_branded")), "no_sales_brands")
        .when(has_zero_count("stock", F.col("n_branded")), "no_stock_brands")
    )
    return audit.groupBy("folder").agg(
        reason.isNull().alias("can_report"),
        reason.alias("reason"),
        F.sum("n_rows").alias("n_rows"),
    )


def build_run_warnings(audit: DataFrame) -> DataFrame:
    """Return missing-data warnings for folders that pass the report readiness check."""
    source = F.col("source")
    is_loaded = F.col("n_headed") > 0
    has_rows = F.col("n_rows") > 0
    # The conditions are mutually exclusive, so each source has at most one warning.
    warning = (
        F.when(source.isin("orders", "lots") & ~is_loaded, "not_loaded")
        .when((source == "lots") & ~has_rows, "no_rows")
        .when((source == "lots") & (F.col("n_brandless") > 0), "no_brand_column")
        .when(F.col("n_statusless") > 0, "no_inactive_column")
    )
    ready_df = audit.join(
        check_report_readiness(audit).filter("can_report"), "folder", "left_semi"
    )
    return ready_df.select("folder", "source", warning.alias("warning")).dropna(
        subset="warning"
    )


def scan_problems(lines: DataFrame) -> DataFrame:
    """Return each malformed line with its raw text, plus one row per unreadable file."""
    return lines.filter(F.col("line_state").isin("malformed", "unreadable")).select(
        "folder",
        "source",
        F.col("src_order").alias("line_no"),
        F.col("line_state").alias("problem"),
        "text",
    )


def find_header_issues(checked_df: DataFrame) -> DataFrame:
    """Find files in ``check_lines`` output that were skipped or loaded without a brand column."""
    file_states = _aggregate_file_states(checked_df, [*_LINE_COUNTS, "n_brandless"])
    is_skipped = F.col("state") != "ok"
    return file_states.filter(is_skipped | (F.col("n_brandless") > 0)).select(
        "folder",
        "source",
        is_skipped.alias("skipped"),
        F.when(is_skipped, F.col("state"))
        .otherwise("no_brand_column")
        .alias("problem"),
        "missing_columns",
    )


def _aggregate_file_states(
    checked_df: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    # Pre-aggregate by header: aggregating a string column directly would sort every line.
    header_counts = checked_df.groupBy(*HEADER_KEY).agg(*sums(count_columns))
    missing_columns = F.max(F.when(F.col("n_rows") > 0, F.col("missing_columns")))
    has_unreadable = F.sum("n_unreadable") > 0
    state = (
        F.when(F.sum("n_rows").isNull(), "absent")
        .when(
            F.sum("n_rows") == 0,
            F.when(has_unreadable, "unreadable").otherwise("empty"),
        )
        .when(missing_columns.isNotNull(), "missing_columns")
        .when(has_unreadable, "partly_unreadable")
        .otherwise("ok")
    )
    return header_counts.groupBy("folder", "source").agg(
        state.alias("state"),
        missing_columns.alias("missing_columns"),
        *sums(count_columns),
    )
