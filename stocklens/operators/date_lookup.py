"""Convert date strings in large tables with a broadcast lookup to avoid per-row parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.dates import long_date

# The lookup covers this range around the report date, with up to four formats per day.
DAYS_BACK, DAYS_AHEAD = 3650, 365
_DATE_FORMATS = ("%02d/%02d/%d", "%d/%02d/%d", "%02d/%d/%d", "%d/%d/%d")


def with_long_date(
    df: DataFrame, output_column: str, input_column: str, as_of: date
) -> DataFrame:
    """Add ``output_column``, equivalent to applying ``long_date`` to ``input_column``.

    Date parsing accounts for a third of the cost of a sales scan, although there are only a few
    thousand distinct dates. Values missing from the lookup fall back to parsing.
    """
    date_lookup = F.broadcast(_build_date_lookup(df.sparkSession, as_of))
    return (
        df.join(date_lookup, F.col(input_column) == F.col("_spelling"), "left")
        .withColumn(output_column, F.coalesce("_day", long_date(F.col(input_column))))
        .drop("_spelling", "_day")
    )


def _build_date_lookup(spark: SparkSession, as_of: date) -> DataFrame:
    offsets = spark.range(-DAYS_BACK, DAYS_AHEAD, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("_day")
    )
    parts = F.day("_day"), F.month("_day"), F.year("_day")
    date_strings = F.array_distinct(
        F.array(*(F.format_string(fmt, *parts) for fmt in _DATE_FORMATS))
    )
    return days.withColumn("_spelling", F.explode(date_strings))
