"""Tests that streaming matches batch results across micro-batch sizes, failures and restarts."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stocklens.operators.cleaning import clean_lots, clean_sales_lines
from stocklens.plans import PLANS, files, sql
from stocklens.plans.common import Tables
from stocklens.settings import PRODUCT_KEY
from stocklens.sinks.stored_table import StoredTable
from stocklens.sources.tables import stream_table
from stocklens.streaming import alerts, ingest, totals
from stocklens.streaming.runner import run_available_now
from tests.support import SETTINGS, add_file, assert_matches_sql, write_tables


class FailAfterSecondUpsert(StoredTable):
    """Simulate a crash after the second upsert, before the batch is committed to the checkpoint."""

    n_upserts = 0

    def upsert(self, df, label=None):
        super().upsert(df, label)
        self.n_upserts += 1
        if self.n_upserts == 2:
            raise RuntimeError("stopped")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def test_files_are_processed_regardless_of_age(spark, tmp_path):
    lots_dir = tmp_path / "in" / "stock_lots.parquet"
    for part_index, mtime in enumerate([1_700_000_000, 1_600_000_000]):
        add_file(tmp_path / "in", "stock_lots", [{"product_code": "A"}])
        os.utime(lots_dir / f"part-{part_index}.parquet", (mtime, mtime))
        summary_df = PLANS["stream_lot_summary"](
            spark, str(lots_dir.parent), output_dir=str(tmp_path)
        )
    assert summary_df.first().lot_count == 2


def test_removes_duplicates_after_batch_replay(huge, awkward_dir, tmp_path):
    rows = read_table_rows(awkward_dir, "invoice_lines")
    for start in range(4):
        add_file(tmp_path, "invoice_lines", rows[start::4])
    lines_df = stream_table(huge, str(tmp_path), "invoice_lines", files_per_batch=1)
    path = str(tmp_path / "daily")
    table = FailAfterSecondUpsert(huge, path, totals.DAILY_KEYS, totals.DAILY_SCHEMA)
    job = totals.deduplicated_daily_sales(clean_sales_lines(lines_df, SETTINGS), table)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_available_now(huge, job, str(tmp_path / "progress"))
    run_available_now(huge, job, str(tmp_path / "progress"))
    assert_matches_sql(
        table.read(), sql.build_plan_sql("stream_distinct_daily_sales"), awkward_dir
    )


def test_alerts_are_independent_of_read_order_batching_and_restarts(
    spark, awkward_dir, tmp_path
):
    rows = read_table_rows(awkward_dir, "invoice_lines")
    rows.sort(key=lambda row: (row["received_at"], row["src_order"]))
    for batch_rows in (rows[:-200:2], rows[-200::2], rows[1::2]):
        add_file(tmp_path, "invoice_lines", batch_rows)
    tables = Tables(spark, awkward_dir, SETTINGS)
    balances_table = FailAfterSecondUpsert(
        spark, str(tmp_path / "balances"), PRODUCT_KEY
    )
    balances_table.replace(
        alerts.get_opening_balances(tables.sales, tables.snapshots, SETTINGS)
    )
    alerts_table = FailAfterSecondUpsert(
        spark, str(tmp_path / "alerts"), alerts.ALERT_KEYS
    )
    lines_df = stream_table(spark, str(tmp_path), "invoice_lines", files_per_batch=1)

    def run_stream():
        sales_df = clean_sales_lines(lines_df, SETTINGS)
        job = alerts.reorder_alerts(
            sales_df, balances_table, alerts_table, str(tmp_path / "lines"), SETTINGS
        )
        run_available_now(spark, job, str(tmp_path / "progress"))

    for _ in (alerts_table, balances_table):
        with pytest.raises(StreamingQueryException, match="stopped"):
            run_stream()
    run_stream()
    result_df = alerts.get_active_alerts(alerts_table)
    assert {row.alert for row in result_df.collect()} == set(alerts.ALERT_TYPES)
    assert_matches_sql(
        result_df, sql.build_plan_sql("stream_reorder_alerts"), awkward_dir
    )


def test_late_arriving_line_adds_updates_or_retracts_alert(spark, tmp_path):
    def make_sale(quantity, received_day, invoice_date="1/10/2024"):
        line = {
            "product_code": "A",
            "quantity": str(quantity),
            "invoice_date": invoice_date,
        }
        return {
            **line,
            "src_order": received_day,
            "received_at": datetime(2024, 10, received_day),
        }

    def ingest_and_collect_alerts(*lines):
        add_file(tmp_path / "in", "invoice_lines", lines)
        return PLANS["stream_reorder_alerts"](
            spark, data_dir, output_dir=str(tmp_path)
        ).collect()

    snapshot = {
        "product_code": "A",
        "available_qty": "10",
        "snapshot_date": date(2024, 9, 30),
    }
    data_dir = write_tables(tmp_path / "in", stock_snapshots=[snapshot])
    assert (
        ingest_and_collect_alerts(make_sale(120, 20, "1/1/2024"), make_sale(4, 9)) == []
    )
    assert ingest_and_collect_alerts(make_sale(7, 5)) == [
        ("A", "out_of_stock", 9, datetime(2024, 10, 9), -1)
    ]
    assert ingest_and_collect_alerts(make_sale(3, 4)) == [
        ("A", "out_of_stock", 5, datetime(2024, 10, 5), 0)
    ]
    assert ingest_and_collect_alerts(make_sale(-6, 2)) == []


def test_every_ingested_line_is_staged_or_quarantined_with_reason(
    spark, awkward_dir, tmp_path
):
    staged_df = PLANS["stream_export_ingest"](
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    quarantined_rows = ingest.read_quarantined_lines(
        spark, str(tmp_path / "branch_sales")
    ).collect()
    sales_audit = (
        files.source_audit(spark, awkward_dir).filter("source = 'sales'").collect()
    )
    n_dropped = sum(row.line_no is not None for row in quarantined_rows)
    assert staged_df.count() + n_dropped == sum(
        row.n_rows + row.n_malformed for row in sales_audit
    )
    assert {"malformed", "blank_code", "invalid_date"} <= {
        row.reason for row in quarantined_rows
    }
    unusable_folders = {
        row.folder for row in sales_audit if row.state not in ("ok", "absent")
    }
    assert unusable_folders and unusable_folders <= {
        row.folder for row in quarantined_rows
    }
