"""Tests that export files are read once and only large files are repartitioned for parsing.

All exports are synthetic, including the malformed ones.
"""

from __future__ import annotations

import gzip
import random
import shutil
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from stocklens.filesystem import FileSystem
from stocklens.operators import joins
from stocklens.operators.audit import AUDIT_COLUMNS, audit_exports
from stocklens.plans import files, streams
from stocklens.session import session_options
from stocklens.sinks.stored_table import StoredTable
from stocklens.sources import folder
from stocklens.sources.digest import ScanSpec
from stocklens.sources.folder import ExportFolder
from stocklens.sources.layouts import ENCODING, LAYOUTS, NULL_TOKENS
from stocklens.streaming import ingest
from stocklens.tuning import LARGE_FILE_BYTES, ROWS_PER_TASK
from tests.support import SETTINGS, PlanRecorder, add_file, write_tables
from tests.task_log import logged_tasks

SALES_LAYOUT = LAYOUTS["sales"]
FIELDS = list(SALES_LAYOUT.fields)


def make_sales_export(seed, n_lines, field_order=FIELDS):
    """Return a sales export's bytes and rows. Random names keep it from compressing well."""
    rng = random.Random(seed)
    rows = [
        (f"P{n}", f"é{rng.randbytes(20).hex()}", "Alfa", "1", "1/2/2024")
        for n in range(n_lines)
    ]
    header = [SALES_LAYOUT.fields[name].headers[0] for name in FIELDS]
    lines = (
        "|".join(row[FIELDS.index(name)] for name in field_order)
        for row in [header, *rows]
    )
    return "\r\n".join(lines).encode(ENCODING), rows


def write_export_table(tmp_path, contents):
    rows = [
        {"folder": k, "file_name": SALES_LAYOUT.file_name, "file_bytes": v}
        for k, v in contents.items()
    ]
    return write_tables(tmp_path / "tables", export_files=rows)


def write_export_folder(root, contents):
    for name, content in contents.items():
        path = root / SALES_LAYOUT.file_name / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def test_audit_of_small_files_shuffles_only_counts(spark, tmp_path):
    contents = {f"branch {n}": make_sales_export(n, 12_000)[0] for n in range(4)}
    data_dir = write_export_table(tmp_path, contents)
    with logged_tasks(spark, tmp_path) as tasks, PlanRecorder() as recorder:
        audit_df, plans = recorder.run(files.source_audit, spark, data_dir)
    assert [row.n_rows for row in audit_df.filter("state = 'ok'").collect()] == [
        12_000
    ] * 4
    assert sum(task.rows_shuffled for task in tasks) < 50
    assert (
        sum(task.bytes_shuffled for task in tasks)
        < sum(map(len, contents.values())) / 200
    )
    assert plans.count(ENCODING) == 1


def test_only_exact_null_tokens_are_parsed_as_null(spark, tmp_path):
    near_matches = ["N", "na", "NULO", "NULL ", "Nones", "ééé", "N/A N/A"]
    lines = [
        f"P|name|{brand}|1|1/2/2024".encode(ENCODING)
        for brand in [*NULL_TOKENS, *near_matches]
    ]
    data_dir = write_export_table(
        tmp_path, {"branch": b"\n".join([make_sales_export(0, 0)[0], *lines])}
    )
    rows = files.scan_export(spark, data_dir).orderBy("line_no").collect()
    assert [row.brand for row in rows] == [*[None] * len(NULL_TOKENS), *near_matches]


def test_scan_repartitions_only_large_files_and_preserves_lines(spark, tmp_path):
    exports = {
        "large": make_sales_export(0, 8000),
        **{f"{n}": make_sales_export(n, 2000) for n in range(1, 9)},
    }
    contents = {
        name: content + b"\nx|x|x|x|x|x" for name, (content, _) in exports.items()
    }
    data_dir = write_export_table(tmp_path, contents)
    output_dir = tmp_path / "out"
    split_options = {LARGE_FILE_BYTES: "200000", ROWS_PER_TASK: "100"}
    with session_options(spark, split_options), logged_tasks(spark, tmp_path) as tasks:
        with PlanRecorder() as recorder:
            result_df, plans = recorder.run(
                files.scan_export, spark, data_dir, SETTINGS, str(output_dir)
            )
    expected = [
        (name, n, *row)
        for name, (_, rows) in exports.items()
        for n, row in enumerate(rows, 1)
    ]
    assert sorted(result_df.collect()) == sorted(expected)
    errors_df = (
        StoredTable(spark, str(output_dir / "scan_problems"))
        .read()
        .select("folder", "line_no")
    )
    assert dict(errors_df.collect()) == {
        name: len(rows) + 1 for name, (_, rows) in exports.items()
    }
    bytes_fetched = [task.bytes_fetched for task in tasks]
    assert 3 * max(bytes_fetched) < sum(bytes_fetched) < 1.1 * len(contents["large"])
    assert plans.count(ENCODING) == 1


def add_sales_files(data_dir, line_counts):
    """Add one sales file per folder, each ending in a malformed line, and return their bytes."""
    contents = {
        name: make_sales_export(name, n)[0] + b"\nx|x|x|x|x|x"
        for name, n in line_counts.items()
    }
    rows = [
        {"folder": k, "file_name": SALES_LAYOUT.file_name, "file_bytes": v}
        for k, v in contents.items()
    ]
    add_file(data_dir, "export_files", rows)
    return contents


def assert_ingested_once(staged_df, output_dir, line_counts):
    expected = [
        (name, n + 1, f"P{n}")
        for name, n_lines in line_counts.items()
        for n in range(n_lines)
    ]
    assert sorted(
        staged_df.select("folder", "line_no", "product_code").collect()
    ) == sorted(expected)
    quarantined_df = ingest.read_quarantined_lines(
        staged_df.sparkSession, str(output_dir / "branch_sales")
    )
    assert sorted(quarantined_df.collect()) == sorted(
        (name, n_lines + 1, "malformed", "x|x|x|x|x|x")
        for name, n_lines in line_counts.items()
    )


def test_stream_repartitions_only_large_files(spark, tmp_path):
    line_counts = {"large": 8000, **{f"{n}": 2000 for n in range(8)}}
    output_dir = tmp_path / "out"
    contents = add_sales_files(tmp_path / "in", line_counts)
    split_options = {LARGE_FILE_BYTES: "200000", ROWS_PER_TASK: "100"}
    with session_options(spark, split_options), logged_tasks(spark, tmp_path) as tasks:
        staged_df = streams.stream_export_ingest(
            spark, str(tmp_path / "in"), SETTINGS, str(output_dir)
        )
    assert_ingested_once(staged_df, output_dir, line_counts)
    bytes_fetched = [task.bytes_fetched for task in tasks]
    assert 3 * max(bytes_fetched) < sum(bytes_fetched) < 1.1 * len(contents["large"])


def test_ingest_is_exactly_once_after_failure_between_streams_and_task_retry(
    huge, tmp_path
):
    first_batch = {"large": 40, "small": 2}
    second_batch = {"later large": 30, "later small": 1}
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    add_sales_files(data_dir, first_batch)
    with patch.object(ingest, "large_file_ingest", side_effect=RuntimeError("stopped")):
        with pytest.raises(RuntimeError, match="stopped"):
            streams.stream_export_ingest(huge, str(data_dir), SETTINGS, str(output_dir))
    partial_df = ingest.read_staged_lines(huge, str(output_dir / "branch_sales"))
    assert [row.folder for row in partial_df.collect()] == ["small"] * 2

    # Simulate task retries, which leave orphan files that are not in the commit log.
    for part_file in list(
        (output_dir / "branch_sales").glob("outcome=*/part-*.parquet")
    ):
        shutil.copy(part_file, part_file.with_name(f"lost-{part_file.name}"))
    add_sales_files(data_dir, second_batch)
    staged_df = streams.stream_export_ingest(
        huge, str(data_dir), SETTINGS, str(output_dir)
    )
    assert_ingested_once(staged_df, output_dir, first_batch | second_batch)


def test_rejects_glob_sink_path_that_would_bypass_commit_log(
    spark, empty_dir, tmp_path
):
    with pytest.raises(ValueError, match="pattern character"):
        streams.stream_export_ingest(
            spark, empty_dir, SETTINGS, str(tmp_path / "out [2024]")
        )
    assert not list(tmp_path.iterdir())


def test_audit_reads_small_part_files_once_and_shuffles_only_counts(spark, tmp_path):
    contents = {f"{n}.txt": make_sales_export(n, 4000)[0] for n in range(12)}
    reader = ExportFolder(spark, write_export_folder(tmp_path, contents))
    n_bytes = sum(map(len, contents.values()))
    with logged_tasks(spark, tmp_path) as tasks:
        audit_rows = (
            audit_exports(reader, SETTINGS).select(*AUDIT_COLUMNS[1:]).collect()
        )
    assert [row for row in audit_rows if row.state != "absent"] == [
        ("sales", "ok", None, 48_000, 0, 0, 0, 0)
    ]
    assert n_bytes <= sum(task.bytes_read for task in tasks) < 1.1 * n_bytes
    assert sum(task.bytes_shuffled for task in tasks) < n_bytes / 200


@pytest.mark.parametrize("large_bytes, n_pieces", [("100000", 120), ("0", 24)])
def test_scan_count_and_driver_work_do_not_grow_with_part_files_or_headers(
    spark, tmp_path, large_bytes, n_pieces
):
    def measure_read_cost(n_files):
        field_orders = [
            random.Random(n).sample(FIELDS, len(FIELDS)) for n in range(n_files)
        ]
        contents = {
            f"{n}.txt": make_sales_export(n, 2, order)[0]
            for n, order in enumerate(field_orders)
        }
        reader = ExportFolder(
            spark, write_export_folder(tmp_path / f"{n_files}", contents)
        )
        collected_rows = []

        def collect_spy(df, collect=DataFrame.collect):
            collected_rows.extend(rows := collect(df))
            return rows

        with (
            session_options(spark, {LARGE_FILE_BYTES: large_bytes}),
            patch.object(
                FileSystem, "_locate", autospec=True, side_effect=FileSystem._locate
            ) as locate_spy,
            patch.object(DataFrame, "collect", collect_spy),
            PlanRecorder() as recorder,
        ):
            lines_df, plans = recorder.run(
                reader.read, ScanSpec(["brand"], where=F.col("brand").isNotNull())
            )
        assert Counter(row.brand for row in lines_df.collect()) == {"Alfa": 2 * n_files}
        return locate_spy.call_count, len(collected_rows), plans.count("FileScan")

    assert measure_read_cost(3) == measure_read_cost(n_pieces)


@pytest.mark.parametrize(
    "large_bytes, broadcast_bytes", [("100000", 1 << 20), ("2000", 1 << 20), ("0", 0)]
)
def test_preserves_line_order_across_file_sizes_headers_and_nested_directories(
    huge, tmp_path, monkeypatch, large_bytes, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    exports = {
        "2023/a 1.txt": make_sales_export(1, 200),
        "2023/b%.txt": make_sales_export(2, 3, FIELDS[::-1]),
        "2024/a 1.txt": make_sales_export(3, 150, FIELDS[::-1]),
        "2024/c.txt.gz": make_sales_export(4, 100),
        "last.txt": make_sales_export(5, 0),
    }
    contents = {
        name: b" \r\n\n" + content + b"\n\t\n\x1a"
        for name, (content, _) in exports.items()
    }
    contents["2024/c.txt.gz"] = gzip.compress(contents["2024/c.txt.gz"])
    corrupt_files = {"2024/large é.gz": b"not compressed" * 20, "small.gz": b"?"}
    root = write_export_folder(
        tmp_path, {**contents, **corrupt_files, "empty.txt": b"", "_SUCCESS": b"done"}
    )
    split_options = {
        LARGE_FILE_BYTES: large_bytes,
        "spark.sql.files.maxPartitionBytes": "3000",
    }
    reader = ExportFolder(huge, root)
    with session_options(huge, split_options):
        lines = reader.read(ScanSpec()).orderBy("src_order").collect()
    valid_rows = [
        tuple(line[name] for name in FIELDS)
        for line in lines
        if line.line_state == "ok"
    ]
    assert valid_rows == [row for _, rows in exports.values() for row in rows]
    assert [line.line_state for line in lines].count("unreadable") == 1
    assert reader.unreadable_pieces == {
        "sales": [f"{root}/{SALES_LAYOUT.file_name}/{name}" for name in corrupt_files]
    }


def test_read_fails_when_too_many_files_are_unreadable(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folder, "MAX_UNREADABLE_PIECES", 1)
    reader = ExportFolder(
        spark,
        write_export_folder(
            tmp_path, {"1.gz": b"not compressed", "2.gz": b"nor this one"}
        ),
    )
    with pytest.raises(OSError, match="unreadable"):
        reader.read(ScanSpec())
