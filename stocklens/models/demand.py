"""Global demand forecasting model trained across all products.

A single product has too little history to train on, so products are pooled to learn weights for
the annual level, the latest month and seasonality. The fit minimises absolute error, which makes
it robust to outliers such as mistyped quantities.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import evaluate_once
from stocklens.functions.numbers import at_least_zero
from stocklens.models.linear import fit_linear_predictor
from stocklens.operators.sales import demand_series, filter_period
from stocklens.scratch import checkpoint, materialize
from stocklens.settings import Period

# Months of history used per forecast, and the number of past forecast origins used for training.
LOOKBACK_MONTHS = 24
TRAINING_ORIGINS = 4
IRLS_ITERATIONS = 3
MONTH_ANGLE = 2 * math.pi / 12
FEATURES = (
    "mean_level",
    "typical_level",
    "last_month",
    "seasonal_swing",
    "year_before",
)


def demand_forecast_model(sales: DataFrame, holdout: Period) -> DataFrame:
    """Forecast the ``holdout`` months using only earlier sales, and include baseline and actuals.

    Only products with a sale in the preceding twelve months are included.
    """
    horizon = holdout.length
    if horizon >= 12:
        raise ValueError("the forecast looks less than a year ahead")
    period = Period.ending(
        holdout.last, LOOKBACK_MONTHS + (TRAINING_ORIGINS + 1) * horizon
    )
    series = checkpoint(demand_series(filter_period(sales, period), period, gap=None))
    offsets = [origin * horizon for origin in range(TRAINING_ORIGINS + 1)]
    forecast = _fit_lad_regression(
        materialize(_build_examples(series, offsets[:-1], horizon).drop("product_code"))
    )
    return _build_examples(series, offsets[-1:], horizon).select(
        "product_code",
        F.add_months(F.lit(holdout.first), "ahead").alias("month"),
        "actual_qty",
        "baseline_qty",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_qty"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the total absolute error of the model and of the twelve-month average baseline."""
    actual = F.col("actual_qty")
    return forecasts.agg(
        F.count("*").alias("n_forecasts"),
        F.sum(F.abs(F.col("forecast_qty") - actual)).alias("model_error"),
        F.sum(F.abs(F.col("baseline_qty") - actual)).alias("baseline_error"),
    )


def _fit_lad_regression(examples: DataFrame) -> Column:
    """Fit a least absolute deviations regression with IRLS, initialised from the baseline."""
    forecast = F.col("baseline_qty")
    if examples.isEmpty():
        return forecast
    estimator = LinearRegression(
        labelCol="actual_qty", weightCol="weight", fitIntercept=False, solver="normal"
    )
    error_floor = 0.1 * (F.col("baseline_qty") + 1)
    for _ in range(IRLS_ITERATIONS):
        error = F.greatest(F.abs(F.col("actual_qty") - forecast), error_floor)
        forecast = fit_linear_predictor(
            estimator, examples.withColumn("weight", 1 / error), FEATURES
        )
    return forecast


def _build_examples(series: DataFrame, offsets: list[int], horizon: int) -> DataFrame:
    """Build one example per product, lookback start offset and month of the forecast horizon."""
    months_ahead = F.col("ahead")
    angle = months_ahead * MONTH_ANGLE
    # Concentration of past demand around the target calendar month, from -1 to 1.
    seasonality = F.col("cosine") * F.cos(angle) + F.col("sine") * F.sin(angle)
    prior_year_median = F.sort_array(
        F.slice("units", months_ahead + LOOKBACK_MONTHS - 12, 3)
    )[1]
    levels = {
        "mean_level": F.col("mean"),
        "typical_level": F.col("typical"),
        "seasonal_swing": F.col("typical") * seasonality * F.col("regularity"),
        "year_before": prior_year_median,
    }
    lookbacks = _add_lookback_features(
        _build_lookback_windows(series, offsets, horizon)
    )
    return lookbacks.withColumn("ahead", F.explode(F.lit(list(range(horizon))))).select(
        "product_code",
        "ahead",
        "baseline_qty",
        F.get("units", months_ahead + LOOKBACK_MONTHS).alias("actual_qty"),
        F.get("units", LOOKBACK_MONTHS - 1).alias("last_month"),
        # Products get discontinued, so scale by the fraction of the last three months with sales.
        *(
            (level * F.col("still_selling")).alias(name)
            for name, level in levels.items()
        ),
    )


def _build_lookback_windows(
    series: DataFrame, offsets: list[int], horizon: int
) -> DataFrame:
    """Slice lookback-plus-horizon windows, keeping those with a sale in the last lookback year."""
    return (
        series.withColumn("offset", F.explode(F.lit(offsets)))
        .withColumn(
            "units", F.slice("units", F.col("offset") + 1, LOOKBACK_MONTHS + horizon)
        )
        .withColumn(
            "last_year",
            evaluate_once(F.array_compact(F.slice("units", LOOKBACK_MONTHS - 11, 12))),
        )
        .filter(F.size("last_year") > 0)
        .select(
            "product_code",
            (at_least_zero(_array_sum(F.col("last_year"))) / 12).alias("baseline_qty"),
            F.transform("units", at_least_zero).alias("units"),
        )
    )


def _add_lookback_features(lookbacks: DataFrame) -> DataFrame:
    """Add level, regularity and annual seasonality features; square roots dampen demand spikes."""
    lookback_units = F.slice("units", 1, LOOKBACK_MONTHS)
    last_year = F.slice("units", LOOKBACK_MONTHS - 11, 12)
    interquartile_units = F.slice(F.sort_array(last_year), 4, 6)

    def fourier_coefficient(basis_fn: Callable[[Column], Column]) -> Column:
        terms = F.transform(
            "roots", lambda root, month: root * basis_fn(month * MONTH_ANGLE)
        )
        return _array_sum(terms) / F.greatest(_array_sum(F.col("roots")), F.lit(1.0))

    return lookbacks.withColumn(
        "roots", F.transform(lookback_units, F.sqrt)
    ).withColumns(
        {
            "mean": _array_sum(last_year) / 12,
            "typical": _array_sum(interquartile_units) / 6,
            "regularity": _positive_fraction(lookback_units),
            "still_selling": _positive_fraction(
                F.slice("units", LOOKBACK_MONTHS - 2, 3)
            ),
            "cosine": fourier_coefficient(F.cos),
            "sine": fourier_coefficient(F.sin),
        }
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _positive_fraction(values: Column) -> Column:
    return F.size(F.array_remove(values, 0)) / F.size(values)
