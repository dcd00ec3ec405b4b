"""Check that each branch's full report is written to its own partition without excess files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem
from stocklens.session import session_options
from stocklens.sinks import branches
from stocklens.sinks.stored_table import StoredTable
from tests.support import assert_same_rows, stopping_once


def create_reports_df(spark, n_folders, rows_per_folder):
    row_id = F.col("id")
    return spark.range(n_folders * rows_per_folder).select(
        F.concat(F.lit("São Paulo/"), row_id % n_folders).alias("folder"),
        F.when(
            row_id % 3 > 0, F.make_date(F.lit(2024), F.lit(2), row_id % 29 + 1)
        ).alias("day"),
        (row_id % 2 == 0).alias("reorder"),
        F.lit(None).cast("string").alias("expiry"),
        (F.floor(row_id / n_folders) + 1).alias("position"),
    )


def assert_table_matches(table, df):
    expected = df.withColumn("branch", branches.branch_directory(F.col("folder")))
    assert_same_rows(table.read().collect(), expected.collect())


def test_small_report_is_written_to_single_file(spark, tmp_path):
    df = create_reports_df(spark, 40, 10)
    folder = tmp_path / "relatórios [1] %20"
    table = StoredTable(spark, str(folder))
    with session_options(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        branches.write_by_folder(df, table)
    assert [len(list(branch.iterdir())) for branch in folder.glob("*/branch=*")] == [
        1
    ] * 40
    assert_table_matches(table, df)


def test_large_report_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(branches, "ROWS_PER_PIECE", 10)
    df = create_reports_df(spark, 1, 300)
    table = StoredTable(spark, tmp_path.as_uri())
    branches.write_by_folder(df, table)
    assert len(list(tmp_path.glob("*/branch=*/*.parquet"))) > 4
    assert_table_matches(table, df)


def test_task_retries_are_idempotent(spark, tmp_path):
    df = create_reports_df(spark, 3, 5).withColumn(
        "branch", branches.branch_directory(F.col("folder"))
    )
    for _ in range(2):
        branches._write_to_mount(df, str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)).collect(), df.collect())


@pytest.mark.parametrize("store", ["disk", "mount table"])
def test_report_overwrite_is_atomic(spark, tmp_path, store):
    options = {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.mounttable.office.link./reports": tmp_path.as_uri(),
    }
    with session_options(spark, options):
        table = StoredTable(
            spark, str(tmp_path) if store == "disk" else "viewfs://office/reports"
        )
        branches.write_by_folder(create_reports_df(spark, 3, 2), table)
        with stopping_once(FileSystem, "publish"):
            branches.write_by_folder(create_reports_df(spark, 4, 1), table)
        assert_table_matches(table, create_reports_df(spark, 3, 2))
        branches.write_by_folder(create_reports_df(spark, 3, 0), table)
        assert table.read().isEmpty()
