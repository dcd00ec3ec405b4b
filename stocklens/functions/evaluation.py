"""Helpers that avoid rebuilding and re-evaluating column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered ``withColumns`` mappings; each step can reference columns added by earlier steps.
ColumnSteps = Sequence[dict[str, Column]]


def apply_column_steps(df: DataFrame, steps: ColumnSteps) -> DataFrame:
    """Add each step's columns to the DataFrame in order.

    Building an expression takes several JVM calls per function. Steps are not bound to a DataFrame
    or session, so large ones that a job applies repeatedly can be built once and cached.
    """
    for step in steps:
        df = df.withColumns(step)
    return df


def evaluate_once(expr: Column) -> Column:
    """Block predicate pushdown so downstream filters do not re-evaluate the expression.

    Spark pushes a filter below a projection by inlining the projected expression, so
    ``parsed.between(a, b)`` parses three times. It does not push filters below a generator.
    Use the result as a top-level expression in ``select`` or ``withColumn``.
    """
    return F.explode(F.array(expr))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested list or dict literal via JSON, since ``lit`` makes a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)
