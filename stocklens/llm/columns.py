"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_columns`` without name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unwrap_rows(df: DataFrame, **result_columns: Column) -> DataFrame:
    """Unnest the ``row`` struct and add ``result_columns``, replacing columns of the same name."""
    pending = {
        name.lower(): column.alias(name) for name, column in result_columns.items()
    }
    names = df.schema["row"].dataType.names
    row_columns = [
        pending.pop(name.lower(), F.col("row")[name].alias(name)) for name in names
    ]
    return df.select(*row_columns, *pending.values())


def get_integer_columns(df: DataFrame) -> list[Column]:
    """Return the int and bigint columns, used to salt rows with duplicate text."""
    return [
        F.struct("*")[name] for name, dtype in df.dtypes if dtype in ("int", "bigint")
    ]


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow input that grows with the corpus.

    This prevents it from being broadcast, regardless of its compressed size, and makes it the
    build side, so the texts on the other side are streamed without a sort.
    """
    return df.hint("shuffle_hash")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
