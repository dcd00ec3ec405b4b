"""Streaming sales aggregations, built from the same operators as their batch counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stocklens.functions.aggregates import sold_and_returned_qty
from stocklens.functions.text import has_text
from stocklens.operators.incremental import add_to_totals
from stocklens.operators.quality import DEDUP_KEY, with_dedup_key
from stocklens.operators.sales import monthly_sales
from stocklens.sinks.stored_table import StoredTable
from stocklens.streaming.runner import batch_label

DAILY_KEYS = ("invoice_date",)
DAILY_SCHEMA = "invoice_date date, n_lines long, sold_qty long, returned_qty long"


def aggregate_monthly_sales(sales_df: DataFrame) -> DataFrame:
    """Aggregate units per product and invoice month, with the latest arrival time."""
    return monthly_sales(sales_df, F.max("received_at").alias("last_received_at"))


def deduplicated_daily_sales(
    sales_df: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Maintain daily totals that count duplicate lines once, however far apart they arrive.

    A streaming ``dropDuplicates`` shuffles every row, so a heavily duplicated key would skew one
    task. An aggregation combines duplicates before the shuffle. Its state tracks the first and
    latest batch that contained each line, and a line is new exactly when those are the same.
    """
    fallback_key = F.when(~has_text(F.col("invoice_no")), F.col("src_order"))
    deduplicated_df = (
        with_dedup_key(sales_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*DEDUP_KEY, fallback_key.alias("unnumbered_line"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def add_new_lines(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_label(batch_label(batch_id)):
            # This batch was already applied, but it must still be computed to advance the state.
            batch_df.write.format("noop").mode("append").save()
            return
        new_lines_by_day = batch_df.filter("is_new").groupBy(*DAILY_KEYS)
        increments_df = new_lines_by_day.agg(
            F.count("*").alias("n_lines"), *sold_and_returned_qty()
        )
        table.upsert(
            add_to_totals(increments_df, table.read(), DAILY_KEYS),
            batch_label(batch_id),
        )

    return deduplicated_df.writeStream.outputMode("update").foreachBatch(add_new_lines)
