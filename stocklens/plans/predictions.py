"""Forecasting and ML plans. Predictive ML plans also save and log their holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.models import brands, clusters, demand, duplicates, smoothing, stockout
from stocklens.operators.identity import stock_names
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import Period, Settings, month_start

# Prediction horizon of the ML models in months, also used as the holdout period.
HORIZON = 3


def smoothed_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next month's demand per product using exponential smoothing."""
    sales = Tables(spark, data_dir, settings).sales
    return smoothing.smoothed_demand_forecast(sales, settings.history)


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast monthly demand for products with intermittent sales using Croston's method."""
    sales = Tables(spark, data_dir, settings).sales
    return smoothing.intermittent_demand_forecast(sales, settings.history)


def demand_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear trend to each product's sales history and project it twelve months ahead."""
    return smoothing.demand_trend(
        Tables(spark, data_dir, settings).sales, settings.history
    )


def demand_forecast_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a global demand model and test it on the latest months against a mean baseline."""
    sales = Tables(spark, data_dir, settings).sales
    outputs = Outputs(spark, output_dir)
    forecasts = demand.demand_forecast_model(
        sales, Period.ending(settings.as_of, HORIZON)
    )
    forecasts = outputs.save("demand_forecasts", forecasts)
    outputs.report_quality(
        "demand_forecast_errors", demand.compute_forecast_errors(forecasts)
    )
    return forecasts


def demand_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster products by seasonality so that similar products can share a purchasing calendar."""
    sales = Tables(spark, data_dir, settings).sales
    clustering = clusters.demand_profile_clusters(sales, settings.history)
    Outputs(spark, output_dir).save("cluster_profiles", clustering.profiles)
    return clustering.members


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict three-month stockout risk as of the latest month end with known outcomes."""
    tables = Tables(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    scoring_month = month_start(settings.previous_window.last, -HORIZON)
    risks = stockout.predict_stockout_risk(
        tables.snapshots, tables.sales, scoring_month, HORIZON
    )
    outputs.report_quality(
        "stockout_risk_quality", stockout.evaluate_risk_scores(risks)
    )
    return risks.drop("plain_score")


def brand_from_name_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict brands from product names to impute missing brands and flag suspect ones."""
    names = stock_names(Tables(spark, data_dir, settings).stock)
    outputs = Outputs(spark, output_dir)
    predictions = outputs.save("brand_predictions", brands.brand_from_name_model(names))
    outputs.report_quality("brand_accuracy", brands.brand_accuracy(predictions))
    return predictions


def duplicate_product_matching(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score candidate duplicates on name, brand, price and sales history, and propose merges."""
    sources = Tables(spark, data_dir, settings).all_rows
    outputs = Outputs(spark, output_dir)
    scored = duplicates.match_duplicate_products(sources, settings.history)
    outputs.report_quality(
        "duplicate_match_quality", duplicates.summarize_match_quality(scored)
    )
    return scored
