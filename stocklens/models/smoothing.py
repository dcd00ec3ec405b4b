"""Classical per-product forecasts, computed in the JVM over arrays of monthly units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.dates import month_index
from stocklens.functions.evaluation import evaluate_once
from stocklens.functions.numbers import at_least_zero
from stocklens.operators.sales import demand_series, filter_period
from stocklens.settings import Period

SMOOTHING_WEIGHTS = [tenths / 10 for tenths in range(1, 10)]
# Relative tolerance for treating squared errors as equal.
TIE_TOLERANCE = 1e-9
# Trend values below this magnitude are treated as floating-point noise.
TREND_TOLERANCE = 1e-6


def smoothed_demand_forecast(sales: DataFrame, history: Period) -> DataFrame:
    """Forecast with simple exponential smoothing, starting at each product's first demand.

    Selects the alpha with the lowest one-step-ahead squared error, breaking ties by smallest alpha.
    """
    start = F.array_position(F.transform("units", lambda units: units > 0), True)
    series = (
        demand_series(filter_period(sales, history), history)
        .withColumn("start", evaluate_once(start.cast("int")))
        .filter(F.col("start") > 0)
        .withColumn(
            "units",
            F.transform(F.slice("units", "start", history.length), at_least_zero),
        )
    )

    def smooth(alpha: Column) -> Column:
        def build_state(level: Column, error: Column) -> Column:
            return F.struct(
                alpha.alias("alpha"), level.alias("level"), error.alias("error")
            )

        def update_state(state: Column, units: Column) -> Column:
            residual = units - state.level
            return build_state(
                state.level + alpha * residual, state.error + residual * residual
            )

        return F.aggregate(
            "units",
            build_state(F.col("units")[0].cast("double"), F.lit(0.0)),
            update_state,
        )

    fitted = series.withColumn("fits", F.transform(F.lit(SMOOTHING_WEIGHTS), smooth))
    min_error = F.array_min("fits.error")
    best_fit = F.filter(
        "fits", lambda fit: fit.error <= min_error * (1 + TIE_TOLERANCE)
    )[0]
    return fitted.withColumn("best", best_fit).select(
        "product_code",
        F.size("units").alias("n_months"),
        "best.alpha",
        F.col("best.error").alias("squared_error"),
        F.col("best.level").alias("forecast_qty"),
    )


def intermittent_demand_forecast(
    sales: DataFrame,
    history: Period,
    alpha: float = 0.1,
    max_demand_share: float = 0.75,
) -> DataFrame:
    """Apply Croston's method to products that sell in at most ``max_demand_share`` of the months.

    Demand size and inter-demand interval are smoothed separately.
    """
    indexed_units = F.transform(
        "units",
        lambda units, index: F.struct(units.alias("units"), (index + 1).alias("month")),
    )
    demands = F.filter(indexed_units, lambda entry: entry.units > 0)

    def build_state(size: Column, interval: Column, month: Column) -> Column:
        return F.struct(size.alias("size"), interval.alias("gap"), month.alias("month"))

    def update_state(state: Column, demand: Column) -> Column:
        size = state["size"] + alpha * (demand.units - state["size"])
        return build_state(
            size,
            state.gap + alpha * (demand.month - state.month - state.gap),
            demand.month,
        )

    first_demand = F.col("demands")[0]
    initial_state = build_state(
        first_demand.units.cast("double"),
        first_demand.month.cast("double"),
        first_demand.month,
    )
    return (
        demand_series(filter_period(sales, history), history)
        .withColumn("demands", evaluate_once(demands))
        .filter(F.size("demands").between(1, history.length * max_demand_share))
        .withColumn(
            "fit",
            F.aggregate(
                F.slice("demands", 2, history.length), initial_state, update_state
            ),
        )
        .select(
            "product_code",
            F.size("demands").alias("demand_months"),
            F.col("fit.size").alias("demand_size"),
            F.col("fit.gap").alias("demand_interval"),
            (F.col("fit.size") / F.col("fit.gap")).alias("forecast_qty"),
        )
    )


def demand_trend(sales: DataFrame, history: Period) -> DataFrame:
    """Fit a least-squares trend to each product's monthly units and project twelve months ahead.

    All products share the same months, so the fit needs just two sums over the invoice lines.
    """
    n = history.length
    month = month_index(F.col("month")) - month_index(F.lit(history.first)) + 1
    twice_centred_month = 2 * month - (n + 1)
    sums = (
        filter_period(sales, history)
        .groupBy("product_code")
        .agg(
            F.sum("quantity").alias("total"),
            F.sum(F.col("quantity").cast("double") * twice_centred_month).alias(
                "moment"
            ),
        )
    )
    slope = F.col("moment") / (n * (n * n - 1) / 6)
    intercept = F.col("total") / n - slope * ((n + 1) / 2)
    projected_qty = sum(
        at_least_zero(intercept + slope * (n + step)) for step in range(1, 13)
    )
    metrics = {"slope": slope, "intercept": intercept, "next_12_qty": projected_qty}
    return sums.select(
        "product_code",
        *(
            F.when(F.abs(v) < TREND_TOLERANCE, 0.0).otherwise(v).alias(k)
            for k, v in metrics.items()
        ),
    )
