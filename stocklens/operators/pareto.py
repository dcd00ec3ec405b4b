"""Pareto (ABC) ranking of a DataFrame by any exact numeric measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.numbers import ratio, widen_to_decimal
from stocklens.operators.running import RunningTotals
from stocklens.settings import PRODUCT_KEY, AbcLimits, Settings

Tiebreak = Sequence[Column | str]


def grand_total(df: DataFrame, measure: str = "total_qty") -> DataFrame:
    """Return the row count and the measure's total, which is the denominator for shares."""
    total = F.coalesce(F.sum(widen_to_decimal(F.col(measure))), F.lit(0)).try_cast(
        "long"
    )
    return df.agg(F.count("*").alias("n_rows"), total.alias("grand_total"))


def rank_by_measure(
    df: DataFrame,
    measure: str = "total_qty",
    tiebreak: Tiebreak = PRODUCT_KEY,
    within: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Rank rows by an integer measure in descending order, partitioned by ``within``.

    Adds a 1-based ``position``, plus the inclusive ``running_total`` and the ``grand_total`` as
    38-digit decimals. ``tiebreak`` must be unique within a group. A row with a ``weight``
    represents that many identical rows and gets the position and running total of the last one.
    """
    weight = F.lit(1) if weight is None else weight
    sums = {
        "position": weight,
        "running_total": widen_to_decimal(F.col(measure)) * weight,
    }
    ranking = RunningTotals(df, within, [F.desc(measure), *tiebreak])
    return ranking.with_sums(sums, totals={"grand_total": "running_total"}).rows()


def cumulative_share(
    df: DataFrame,
    measure: str = "total_qty",
    tiebreak: Tiebreak = PRODUCT_KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply ``rank_by_measure`` and add ``cumulative_share``, which is null if the total is 0.

    Negative measures rank last, so the share can exceed 1 before ending at 1. Totals are cast to
    the measure's type and become null on overflow, which does not affect the share.
    """
    measure_type = df.schema[measure].dataType
    totals = {
        name: F.col(name).try_cast(measure_type)
        for name in ("running_total", "grand_total")
    }
    share = ratio(F.col("running_total"), F.col("grand_total"))
    ranked = rank_by_measure(df, measure, tiebreak, within)
    return ranked.withColumns({**totals, "cumulative_share": share})


def classify_share(share: Column, limits: AbcLimits) -> Column:
    """Map a cumulative share to class A, B or C.

    The share includes the current row, so a dominant seller can be B or C.
    """
    return (
        F.when(share <= limits.a, "A")
        .when(share <= limits.b, "B")
        .when(share.isNotNull(), "C")
    )


def abc_curve(
    df: DataFrame,
    settings: Settings,
    tiebreak: Tiebreak = PRODUCT_KEY,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``cumulative_share`` of units and the report's three ABC class columns."""
    classes = abc_classes(F.col("cumulative_share"), settings)
    return cumulative_share(df, "total_qty", tiebreak, within).withColumns(classes)


def abc_classes(share: Column, settings: Settings) -> dict[str, Column]:
    """Build the three ABC class columns, each applying its own limits to the same share of units."""
    return {
        "abc_qty": classify_share(share, settings.abc_qty),
        "abc_value": classify_share(share, settings.abc_value),
        "abc_brand": classify_share(share, settings.abc_brand),
    }


def with_abc_class(
    df: DataFrame,
    output_column: str,
    measure: str,
    limits: AbcLimits,
    tiebreak: Tiebreak = PRODUCT_KEY,
) -> DataFrame:
    """Add each row's ABC class by ``measure``, without the intermediate ranking columns."""
    abc_class = classify_share(F.col("cumulative_share"), limits)
    return cumulative_share(df, measure, tiebreak).select(
        *df.columns, abc_class.alias(output_column)
    )
