"""Tests that stored tables remain consistent across reruns and interrupted writes."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem
from stocklens.operators.incremental import CurrentStockTable, MonthlySalesTable
from stocklens.plans import classes, files, reports, sql, staging
from stocklens.plans.common import Tables
from stocklens.scratch import Workspace
from stocklens.settings import Settings
from stocklens.sinks import stored_table
from stocklens.sinks.report_runs import ReportRuns, SaveError
from stocklens.sinks.stored_table import StoredTable
from tests.support import (
    SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    create_df,
    stopping_once,
)

SEPTEMBER = "2024-09-15_08-00-00"
OCTOBER = "2024-10-15_08-00-00"


def create_key_value_df(spark, *rows):
    return create_df(spark, "key string, value long", rows)


def test_upserts_replace_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_LIVE_VERSIONS", 2)
    table = StoredTable(
        spark, str(tmp_path / "t [1]"), ["key"], "key string, value long"
    )
    assert not table.exists() and table.read().isEmpty()
    table.upsert(
        create_key_value_df(spark, ("a", 1), ("b", 1), (None, 1)), label="first"
    )
    table.upsert(create_key_value_df(spark, ("b", None), ("c", 2)))
    table.upsert(create_key_value_df(spark, (None, 3)))
    assert_same_rows(
        table.read().collect(), [("a", 1), ("b", None), ("c", 2), (None, 3)]
    )
    assert table.has_label("first") and not table.has_label("second")


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(create_key_value_df(spark, ("007", 1)), partition_by=["key"])
    with stopping_once(FileSystem, "publish"):
        table.replace(create_key_value_df(spark, ("b", 2)), label="second")
    assert table.read().collect() == [("007", 1)] and not table.has_label("second")
    table.replace(create_key_value_df(spark), partition_by=["key"])
    assert table.read().isEmpty()


def test_cached_table_history_avoids_directory_listing(spark, tmp_path, monkeypatch):
    StoredTable(spark, str(tmp_path), ["key"]).upsert(
        create_key_value_df(spark, ("a", 1)), label="first"
    )
    table = StoredTable(spark, str(tmp_path), ["key"]).held()
    monkeypatch.delattr(FileSystem, "names_in")
    table.upsert(create_key_value_df(spark, ("a", 2)), label="second")
    assert table.has_label("first") and table.has_label("second")
    assert table.read().collect() == [("a", 2)]


def test_workspace_deletes_tables_on_exit_unless_retained(spark):
    with Workspace(spark) as workspace:
        dfs = workspace.table(spark.range(1)), workspace.keep(
            workspace.table(spark.range(2))
        )
        paths = [df.inputFiles()[0] for df in dfs]
    assert [FileSystem(spark).exists(path) for path in paths] == [False, True]


def test_run_timestamp_uses_report_date(spark, awkward_dir):
    saved_df = reports.write_report(
        spark, awkward_dir, Settings(as_of=date(2025, 3, 1))
    )
    assert {row.run_stamp for row in saved_df.collect()} == {"2025-03-01_00-00-00"}


def test_rerun_overwrites_only_matching_run_timestamp(spark, tmp_path):
    runs = ReportRuns(spark, str(tmp_path))
    runs.write_report(create_df(spark, "m_2024_09 long", [(1,)]), SEPTEMBER)
    runs.write_report(create_df(spark, "m_2024_10 long", [(2,)]), OCTOBER)
    runs.write_report(create_df(spark, "m_2024_10 long", [(3,)]), OCTOBER)
    with pytest.raises(SaveError):
        runs.write_report(
            spark.range(1).select(F.expr("1 div id").alias("m_2024_10")), OCTOBER
        )
    saved_df = runs.read_all().select("run_stamp", "m_2024_09", "m_2024_10")
    assert_same_rows(saved_df.collect(), [(SEPTEMBER, 1, None), (OCTOBER, None, 3)])


def test_rejects_path_traversal_in_run_timestamp(spark, tmp_path):
    with pytest.raises(ValueError):
        ReportRuns(spark, str(tmp_path)).write_report(
            create_key_value_df(spark), "../elsewhere"
        )


def test_deliveries_merge_exactly_once_despite_reordering_and_failure(
    spark, awkward_dir, tmp_path
):
    sales_df = Tables(spark, awkward_dir, SETTINGS).sales
    is_second_delivery = F.day("received_at") > 15
    assert MonthlySalesTable(spark, str(tmp_path)).merge(
        sales_df.filter(is_second_delivery), 2
    )
    with stopping_once(FileSystem, "publish"):
        MonthlySalesTable(spark, str(tmp_path)).merge(
            sales_df.filter(~is_second_delivery), 1
        )
    table = MonthlySalesTable(spark, str(tmp_path))
    assert table.merge(sales_df.filter(~is_second_delivery), 1)
    assert not table.merge(sales_df.filter(is_second_delivery), 2)
    expected_sql = sql.compose_query(
        map(sql.fragment, ["table_rows", "typed_rows"]),
        """SELECT product_code, month, sum(qty)::BIGINT AS qty, count(*) AS n_lines,
                  max(if(day(received_at) > 15, 2, 1)) AS last_delivery
           FROM sales GROUP BY ALL""",
    )
    assert_matches_sql(table.read(), expected_sql, awkward_dir)


def test_stock_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    snapshots_df = Tables(spark, awkward_dir, SETTINGS).snapshots
    snapshot_date = F.col("snapshot_date")
    is_old = snapshot_date < date(2024, 1, 1)
    is_recent = snapshot_date > date(2024, 8, 1)
    table = CurrentStockTable(spark, str(tmp_path))
    for batch_filter in (~is_old & ~is_recent, is_recent, is_old, is_old):
        table.upsert(snapshots_df.filter(batch_filter))
    assert_matches_sql(
        table.read(), sql.build_plan_sql("stock_snapshot_upsert"), awkward_dir
    )


def test_backfill_retry_does_not_duplicate_months(spark, awkward_dir, tmp_path):
    with stopping_once(FileSystem, "publish"):
        classes.abc_history(spark, awkward_dir, output_dir=str(tmp_path))
    history_df = classes.abc_history(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(history_df, sql.build_plan_sql("abc_history"), awkward_dir)
    assert len({Path(path).parent.name for path in history_df.inputFiles()}) == 25


def test_staged_and_quarantined_counts_reconcile_with_input(
    spark, awkward_dir, tmp_path
):
    staged_df = staging.clean_sales_lines(spark, awkward_dir, output_dir=str(tmp_path))
    quarantined_df = StoredTable(spark, str(tmp_path / "uncoded_sales_lines")).read()
    n_lines = Tables(spark, awkward_dir, SETTINGS).raw("invoice_lines").count()
    assert 0 < quarantined_df.count() == n_lines - staged_df.count()


def test_file_logs_match_source_audit(spark, awkward_dir, tmp_path):
    audit = files.source_audit(spark, awkward_dir).collect()
    files.scan_export(spark, awkward_dir, output_dir=str(tmp_path))
    files.resolve_optional_columns(spark, awkward_dir, output_dir=str(tmp_path))

    scan_errors = StoredTable(spark, str(tmp_path / "scan_problems")).read().collect()
    sales_audit = [row for row in audit if row.source == "sales"]
    malformed_rows = [row for row in scan_errors if row.problem == "malformed"]
    assert 0 < len(malformed_rows) == sum(row.n_malformed for row in sales_audit)
    assert all(row.text and row.line_no for row in malformed_rows)
    assert len(scan_errors) - len(malformed_rows) == sum(
        row.state == "unreadable" for row in sales_audit
    )

    lot_log = StoredTable(spark, str(tmp_path / "lot_file_log")).read().collect()
    lot_errors = [
        row
        for row in audit
        if row.source == "lots" and row.state not in ("ok", "absent")
    ]
    assert {r.folder: r.problem for r in lot_log if r.skipped} == {
        r.folder: r.state for r in lot_errors
    }
    assert "no_brand_column" in {row.problem for row in lot_log}


def test_every_branch_is_either_written_or_recorded_as_skipped(
    spark, awkward_dir, tmp_path
):
    reports_df = files.branch_reports(spark, awkward_dir, output_dir=str(tmp_path))
    readiness_rows = files.report_gate(spark, awkward_dir).collect()
    skipped_rows = (
        StoredTable(spark, str(tmp_path / "skipped_folders")).read().collect()
    )
    assert_same_rows(
        skipped_rows,
        [(row.folder, row.reason) for row in readiness_rows if not row.can_report],
    )
    assert len(list(tmp_path.glob("branch_reports/*/branch=*"))) == len(
        readiness_rows
    ) - len(skipped_rows)
    stored_df = StoredTable(spark, str(tmp_path / "branch_reports")).read()
    assert_same_rows(stored_df.drop("branch").collect(), reports_df.collect())
