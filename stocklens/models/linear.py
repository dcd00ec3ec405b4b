"""Linear models fitted with MLlib and applied as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients so the same training data gives the same model on any cluster. The rounding
# step is well below the estimation error and well above floating-point summation-order noise.
_DECIMALS = 6


def fit_linear_predictor(
    estimator: Estimator, examples: DataFrame, features: Sequence[str]
) -> Column:
    """Fit a linear model and return its linear predictor over the feature columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples))
    weights = model.coefficients.toArray().round(_DECIMALS).tolist()
    terms = (F.col(name) * weight for name, weight in zip(features, weights))
    return sum(terms, F.lit(round(model.intercept, _DECIMALS)))
