"""Stockout risk model trained on historical month-end snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.flags import is_true
from stocklens.functions.numbers import at_least_zero, ratio
from stocklens.models.linear import fit_linear_predictor
from stocklens.operators.running import RunningTotals
from stocklens.operators.snapshots import monthly_panel, nearby_months
from stocklens.scratch import checkpoint
from stocklens.settings import month_start

FEATURES = ("log_stock", "log_year", "log_quarter", "log_pressure", "past_stockouts")


def predict_stockout_risk(
    snapshots: DataFrame, sales: DataFrame, month: date, horizon: int = 3
) -> DataFrame:
    """Predict stockout ``risk`` within ``horizon`` months for products in stock at ``month`` end.

    The logistic regression trains only on labels known by then, so ``ran_out`` can be used for
    evaluation without leakage. ``plain_score`` (annual units divided by stock) is the baseline.
    """
    examples = checkpoint(
        _build_examples(snapshots, sales, horizon).filter(F.col("month") <= month)
    )
    risk = _fit_risk_model(
        examples.filter(F.col("month") <= month_start(month, -horizon))
    )
    return examples.filter(F.col("month") == month_start(month)).select(
        "product_code",
        F.col("stock").alias("available_qty"),
        "ran_out",
        risk.alias("risk"),
        "plain_score",
    )


def evaluate_risk_scores(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the mean score for ``risk`` and ``plain_score``."""
    scores = predictions.unpivot("ran_out", ["risk", "plain_score"], "score", "value")
    n_positive = F.col("n_out")
    n_negative = F.col("n_stayed")
    value = F.col("value")
    label_counts = scores.groupBy("score", "value").agg(
        F.count_if("ran_out").alias("n_out"),
        F.count_if(~F.col("ran_out")).alias("n_stayed"),
    )
    ranked = (
        RunningTotals(label_counts, ["score"], ["value"])
        .with_sums({"stayed_so_far": n_negative})
        .rows()
    )
    u_statistic = F.sum(n_positive * (F.col("stayed_so_far") - n_negative / 2))
    n_products = F.sum(n_positive + n_negative)
    return ranked.groupBy("score").agg(
        ratio(ratio(u_statistic, F.sum(n_positive)), F.sum(n_negative)).alias(
            "area_under_roc"
        ),
        (F.sum(value * (n_positive + n_negative)) / n_products).alias("mean_score"),
        (F.sum(n_positive) / n_products).alias("share_ran_out"),
    )


def _build_examples(snapshots: DataFrame, sales: DataFrame, horizon: int) -> DataFrame:
    """Build trailing features and a forward-looking ``ran_out`` label per in-stock month end."""
    stock = F.col("stock")
    prior_months = nearby_months(Window.unboundedPreceding, -1)
    past_stockout_rate = F.count_if(stock <= 0).over(prior_months) / (
        F.count(stock).over(prior_months) + 1
    )
    observations = monthly_panel(snapshots, sales).select(
        "product_code",
        "month",
        "stock",
        F.coalesce(F.sum("qty").over(nearby_months(-11, 0)), F.lit(0)).alias(
            "year_qty"
        ),
        F.sum("qty").over(nearby_months(-2, 0)).alias("quarter_qty"),
        past_stockout_rate.alias("past_stockouts"),
        is_true(F.min(stock).over(nearby_months(1, horizon)) <= 0).alias("ran_out"),
    )
    year_qty = at_least_zero(F.col("year_qty"))
    return observations.filter(stock > 0).withColumns(
        {
            "plain_score": F.col("year_qty") / stock,
            "log_stock": F.log(stock),
            "log_year": F.log1p(year_qty),
            "log_quarter": F.log1p(at_least_zero(F.col("quarter_qty"))),
            "log_pressure": F.log1p(year_qty / stock),
        }
    )


def _fit_risk_model(examples: DataFrame) -> Column:
    """Return the fitted risk expression, or a smoothed base rate if either class is missing."""
    n_examples, n_positive = examples.agg(F.count("*"), F.count_if("ran_out")).first()
    if n_positive in (0, n_examples):
        return F.lit((n_positive + 1) / (n_examples + 2))
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-4)
    training_data = examples.withColumn("label", F.col("ran_out").cast("double"))
    return 1 / (1 + F.exp(-fit_linear_predictor(estimator, training_data, FEATURES)))
