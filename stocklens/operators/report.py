"""The inventory report: monthly sales, stock position, purchase recommendations and ABC classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.metrics import active_month_average
from stocklens.functions.numbers import ratio, widen_to_decimal
from stocklens.operators.layout import report_columns
from stocklens.operators.pareto import abc_classes, rank_by_measure
from stocklens.operators.replenishment import (
    FANOUT_COLUMNS,
    explode_blocks_with_advice,
    build_product_blocks,
)
from stocklens.operators.sales import filter_valid_dates, month_columns
from stocklens.settings import Settings
from stocklens.sources.tables import Sources


def refusal(sources: Sources) -> str | None:
    """Return the reason the cleaned sources cannot produce a report, or None if they can.

    Orders and lots may be empty. Each check stops at the first matching row.
    """
    has_brand = F.col("brand").isNotNull()
    # Fast path: two checks cover the common case. The four below only identify what is missing.
    if not any(
        df.filter(has_brand).isEmpty()
        for df in (filter_valid_dates(sources.sales), sources.stock)
    ):
        return None
    required_inputs = {
        "no_sales": filter_valid_dates(sources.sales),
        "no_stock": sources.stock,
        "no_sales_brands": sources.sales.filter(has_brand),
        "no_stock_brands": sources.stock.filter(has_brand),
    }
    return next(
        (reason for reason, df in required_inputs.items() if df.isEmpty()), None
    )


def inventory_report(
    sources: Sources, settings: Settings, within: Sequence[str] = ()
) -> DataFrame:
    """Build the report from cleaned sources, separately for each ``within`` group if given.

    ``position`` ranks rows by units sold in the report window. Blocks are ranked before they are
    exploded: a block's rows are consecutive and have equal units, so each row's position and
    running total can be derived from those of the block's last row.
    """
    blocks = build_product_blocks(sources, settings.window, within)
    tiebreak = ["product_code", *(F.get(name, 0) for name in FANOUT_COLUMNS)]
    ranked = rank_by_measure(
        blocks, "total_qty", tiebreak, within, weight=F.col("n_rows")
    )
    rows_after = F.col("n_rows") - 1 - F.col("row_in_block")
    running_total = (
        F.col("running_total") - widen_to_decimal(F.col("total_qty")) * rows_after
    )
    months = [F.col(name) for name in month_columns(settings.window)]
    metric_columns = {
        "position": F.col("position") - rows_after,
        "share": ratio(running_total, F.col("grand_total")),
        "active_month_avg": active_month_average(months),
    }
    return (
        explode_blocks_with_advice(ranked, settings)
        .withColumns(metric_columns)
        .withColumns(abc_classes(F.col("share"), settings))
        .select(*within, *report_columns(settings.window))
    )
