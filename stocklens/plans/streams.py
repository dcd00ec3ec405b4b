"""Structured Streaming jobs over the source tables.

Each call processes the available files and returns the stored result. A later call with the same
``output_dir`` resumes from the checkpoint and reads only new files. Progress is committed every
``files_per_batch`` files, so an interrupted backfill loses at most one micro-batch of work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators.cleaning import clean_lots, clean_sales_lines
from stocklens.operators.lots import summarize_lots
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.settings import PRODUCT_KEY, Settings
from stocklens.sources.tables import stream_table
from stocklens.streaming import alerts, ingest, totals
from stocklens.streaming.runner import run_available_now, build_upsert_writer

FILES_PER_BATCH = 1000


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stage each incoming branch sales file exactly once and quarantine invalid lines."""
    outputs = Outputs(spark, output_dir)
    path = outputs.path("branch_sales")
    files = stream_table(spark, data_dir, "export_files", files_per_batch)
    writer = ingest.ingest_exports(files, path, settings)
    run_available_now(spark, writer, outputs.path("branch_sales_progress"))
    large_file_writer = ingest.large_file_ingest(spark, path, settings)
    run_available_now(
        spark, large_file_writer, outputs.path("branch_sales_large_progress")
    )
    return ingest.read_staged_lines(spark, path)


def stream_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert monthly sales quantities per product as invoice lines arrive."""
    monthly = totals.aggregate_monthly_sales(
        _read_sales_stream(spark, data_dir, settings, files_per_batch)
    )
    return _run_upsert_stream(
        monthly, output_dir, "monthly_sales", ["product_code", "month"]
    )


def stream_distinct_daily_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update daily sales totals, deduplicating redelivered lines."""
    outputs = Outputs(spark, output_dir)
    daily_table = outputs.table("daily_sales", totals.DAILY_KEYS, totals.DAILY_SCHEMA)
    sales = _read_sales_stream(spark, data_dir, settings, files_per_batch)
    writer = totals.deduplicated_daily_sales(sales, daily_table.held())
    run_available_now(spark, writer, outputs.path("daily_sales_progress"))
    return daily_table.read()


def stream_lot_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the per-product lot summary as lot rows arrive in any order."""
    lots = clean_lots(
        stream_table(spark, data_dir, "stock_lots", files_per_batch), settings
    )
    return _run_upsert_stream(
        summarize_lots(lots), output_dir, "lot_summary", PRODUCT_KEY
    )


def stream_reorder_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on the sale that causes a product's low cover or stockout in the report month."""
    tables = Tables(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    month = f"{settings.as_of:%Y_%m}"
    balances = outputs.table(f"balances_{month}", PRODUCT_KEY)
    alert_table = outputs.table(
        f"alerts_{month}", alerts.ALERT_KEYS, alerts.ALERT_SCHEMA
    )
    if not balances.exists():
        balances.replace(
            alerts.get_opening_balances(tables.sales, tables.snapshots, settings)
        )
    sales = _read_sales_stream(spark, data_dir, settings, files_per_batch)
    lines_dir = outputs.path(f"watched_lines_{month}")
    writer = alerts.reorder_alerts(
        sales, balances.held(), alert_table.held(), lines_dir, settings
    )
    run_available_now(spark, writer, outputs.path(f"alerts_{month}_progress"))
    return alerts.get_active_alerts(alert_table)


def _read_sales_stream(
    spark: SparkSession, data_dir: str, settings: Settings, files_per_batch: int
) -> DataFrame:
    lines = stream_table(spark, data_dir, "invoice_lines", files_per_batch)
    return clean_sales_lines(lines, settings)


def _run_upsert_stream(
    stream_df: DataFrame, output_dir: str | None, name: str, keys: Sequence[str]
) -> DataFrame:
    spark = stream_df.sparkSession
    outputs = Outputs(spark, output_dir)
    table = outputs.table(name, keys, stream_df.schema.toDDL())
    run_available_now(
        spark,
        build_upsert_writer(stream_df, table.held()),
        outputs.path(f"{name}_progress"),
    )
    return table.read()
