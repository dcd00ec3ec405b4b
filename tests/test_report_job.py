"""End-to-end tests for the report job, checked against hand-calculated results.

The export files are synthetic and deliberately include malformed lines and invalid values.
"""

from __future__ import annotations

import csv
import gzip
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from stocklens.filesystem import FileSystem
from stocklens.operators.layout import create_empty_report, format_report
from stocklens.plans import files
from stocklens.plans.report_job import run_report
from stocklens.session import session_options
from stocklens.settings import Settings
from stocklens.sinks.report_runs import ReportRuns, SaveError
from stocklens.sinks.sheet import write_sheet
from stocklens.sinks.stored_table import StoredTable
from stocklens.sources.delimited import is_usable
from stocklens.sources.digest import ScanSpec
from stocklens.sources.folder import ExportFolder
from stocklens.sources.layouts import ENCODING, LAYOUTS
from stocklens.tuning import LARGE_FILE_BYTES
from tests.support import SETTINGS, assert_same_rows, write_tables

RUN_TIMESTAMP = "2024-10-15_08-00-00"

EXPORTS = {
    "sales": """Código Prod/Serv|Nome Prod/Serv|Marca|Quantidade|Data Emissão NF
A1|Luva|Alfa V|20|05/10/2024
A1|Luva|Alfa V|11.9|1/11/2023
A1|Luva|Alfa V|500|31/10/2023
B2|Seringa|Beta|40|20/10/2024
B2|Seringa|Beta|-4|10/09/2024
B2|Seringa|Beta|99|01/11/2024
B2|Seringa|Beta|99|01/10/2024|overlong
C3|Gaze|Gama|24|15/03/2024
C3|Gaze|Gama|7|31/02/2024
D4|Máscara|Delta|24|15/04/2024
D4|Máscara|Delta|2,5|16/04/2024
F6|Touca|Zeta|34|02/01/2024
G7|Avental|Eta|9|02/01/2022
NA|Avental|Eta|9|02/01/2024
""",
    "stock": """Código Produto|Nome do Produto|Marca|Qtde Disponível|Inativo
A1|Luva (estoque)|Alfa E|10|Não
B2|Seringa|Beta|0|Não
C3|Gaze|Gama|11| SIM
D4|Máscara|Delta|5.9|0
E5|Álcool|Épsilon|1,5|1
""",
    "orders": """Situação|Cód.Pr.Sv.|Produto/Sv.|Nr.OC|Em Trânsito
Pendente|A1|Luva|100|Sim
Parcialm. Atend.| a1|Luva|101|Não
Atendida|B2|Seringa|102|Sim
pendente|C3|Gaze|103|Sim
Pendente|H8|Sonda|104| sim, parcial
""",
    "lots": """Código Produto|Nome do Produto|Marca|Lote|Validade|S|Local|Data Última Compra
A1|Luva (lote)|Alfa L|L1||4|X|10/01/24
A1|Luva (lote)|Alfa L|L2|31/12/2026|3|X|15/06/24
A1|Luva (lote)|Alfa L|L3|31/01/2025|3|X|01/07/2024
I9|Cateter|Iota|L4|30/06/2025|2|X|05/03/99
""",
}


def write_export_folder(tmp_path: Path, **overrides: str | None) -> Path:
    folder = tmp_path / "Relatórios [2024]"
    folder.mkdir()
    for source, text in {**EXPORTS, **overrides}.items():
        if text is not None:
            (folder / LAYOUTS[source].file_name).write_bytes(text.encode(ENCODING))
    return folder


def run(spark, tmp_path, settings=SETTINGS, **overrides):
    folder = write_export_folder(tmp_path, **overrides)
    return run_report(spark, str(folder), str(tmp_path / "out"), settings)


def columns(report_df, *exprs):
    return [
        tuple(row) for row in report_df.orderBy("position").selectExpr(*exprs).collect()
    ]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("example")
    folder = write_export_folder(root)
    output_dir = root / "out"
    return (
        run_report(
            spark,
            str(folder),
            str(output_dir),
            SETTINGS,
            RUN_TIMESTAMP,
            with_sheet=True,
        ),
        output_dir,
    )


def test_report_has_expected_rows_names_and_brands(example):
    result, _ = example
    product_cols = ["product_code", "po_number", "product_name", "brand", "is_inactive"]
    assert columns(result.report, *product_cols) == [
        ("B2", None, "Seringa", "Beta", False),
        ("F6", None, None, "Zeta", False),
        ("A1", "100", "Luva (lote)", "Alfa V", False),
        ("A1", "101", "Luva (lote)", "Alfa V", False),
        ("C3", None, "Gaze", "Gama", True),
        ("D4", None, "Máscara", "Delta", False),
        ("E5", None, "Álcool", "Épsilon", True),
        ("G7", None, None, "Eta", False),
        ("H8", "104", None, None, False),
        ("I9", None, None, None, False),
    ]


def test_computes_purchase_recommendations_and_abc_classes(example):
    result, _ = example
    metric_cols = [
        "available_qty",
        "incoming_qty",
        "total_balance",
        "total_qty",
        "cover_months",
    ]
    recommendation_exprs = [
        "reorder",
        "purchase_qty",
        "active_month_avg",
        "abc_qty || abc_value || abc_brand",
    ]
    assert columns(result.report, *metric_cols, *recommendation_exprs) == [
        (0, 0, 0, 36, None, False, 36, 40, "AAB"),
        (0, 0, 0, 34, None, False, 34, 34, "BBC"),
        (10, 1, 11, 31, 4, True, 20, 15, "BBC"),
        (10, 0, 10, 31, 4, True, 21, 15, "BBC"),
        (11, 0, 11, 24, 6, False, 13, 24, "CCC"),
        (5, 0, 5, 24, 2, True, 19, 24, "CCC"),
        (0, 0, 0, 0, None, False, 0, None, "CCC"),
        (0, 0, 0, 0, None, False, 0, None, "CCC"),
        (0, 1, 1, 0, None, False, 0, None, "CCC"),
        (0, 0, 0, 0, None, False, 0, None, "CCC"),
    ]


def test_lot_columns_are_populated_only_for_matching_products(example):
    result, _ = example
    with_lots_df = result.report.filter(
        "lot_count IS NOT NULL OR last_purchase_date IS NOT NULL"
    )
    assert columns(
        with_lots_df, "product_code", "lot_count", "expiry", "last_purchase_date"
    ) == [
        ("A1", 3, "31/12/2026", date(2024, 6, 15)),
        ("A1", 3, "31/12/2026", date(2024, 6, 15)),
        ("I9", 1, "30/06/2025", date(1999, 3, 5)),
    ]


def test_audit_counts_dropped_lines_and_invalid_values(example):
    result, _ = example
    audit = {row.source: tuple(row)[2:] for row in result.audit}
    assert audit["sales"] == ("ok", None, 13, 1, 1, 1, 1)
    assert audit["lots"] == ("ok", None, 4, 0, 0, 0, 1)


def test_empty_report_schema_matches_populated_report(spark, example):
    result, _ = example
    assert create_empty_report(spark, SETTINGS.window).dtypes == result.report.dtypes


def test_sheet_has_portuguese_headers_and_preserves_row_order(example):
    _, output_dir = example
    rows = []
    for part_file in sorted((output_dir / f"Relatorio_{RUN_TIMESTAMP}").glob("*.csv")):
        with part_file.open(encoding="utf-8-sig", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    assert (
        " ".join(row["Código Produto"] for row in rows)
        == "B2 F6 A1 A1 C3 D4 E5 G7 H8 I9"
    )
    assert len(rows[0]) == 32
    assert list(rows[0])[16:19] == ["ABC MARCA Qtd", "November, 2023", "December, 2023"]
    headers = ["Inativo", "Em Trânsito", "Comprar(S/N)", "Data Última Compra", "Media"]
    assert [rows[2][header] for header in headers] == [
        "Ativo",
        "Sim",
        "Sim",
        "15/06/2024",
        "15",
    ]
    assert [rows[6][header] for header in headers] == ["Inativo", "Não", "Não", "", "-"]


def test_orders_and_lots_are_optional(spark, tmp_path):
    result = run(spark, tmp_path, orders=None, lots="")
    assert {row.source: row.state for row in result.audit if row.state != "ok"} == {
        "orders": "absent",
        "lots": "empty",
    }
    assert result.report.count() == 7


def test_settings_control_reporting_window_and_parsing(spark, tmp_path):
    settings = Settings(
        date(2024, 4, 1), 2, decimal_comma=True, long_purchase_years=True
    )
    report_df = run(spark, tmp_path, settings).report
    assert [name for name in report_df.columns if name.startswith("m_")] == [
        "m_2024_03",
        "m_2024_04",
    ]
    assert columns(report_df, "product_code", "total_qty", "last_purchase_date")[
        :3
    ] == [
        ("D4", 26, None),
        ("C3", 24, None),
        ("A1", 0, date(2024, 7, 1)),
    ]


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        (dict.fromkeys(EXPORTS), "no_sales"),
        ({"stock": EXPORTS["stock"].splitlines()[0]}, "no_stock"),
        ({"orders": EXPORTS["orders"].replace("Nr.OC", "Pedido")}, "missing_columns"),
    ],
)
def test_insufficient_data_fails_without_saving_report(
    spark, tmp_path, changes, reason
):
    result = run(spark, tmp_path, **changes)
    assert (result.succeeded, result.refusal, result.report) == (False, reason, None)
    assert ReportRuns(spark, str(tmp_path / "out")).stamps() == []


def test_blank_path_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="blank"):
        run_report(spark, " ", str(tmp_path), SETTINGS)


@pytest.mark.parametrize("large_bytes", ["0", "5000", "100000"])
def test_preserves_line_order_and_text_across_part_files_and_splits(
    spark, tmp_path, large_bytes
):
    parts_dir = tmp_path / LAYOUTS["orders"].file_name
    parts_dir.mkdir()
    standard_lines = [
        "Situação|Cód.Pr.Sv.|Nr.OC|Em Trânsito",
        *(f"P|{n:04}|1|S" for n in range(900)),
    ]
    edge_case_lines = ["", "Nr.OC|Cód.Pr.Sv.|Em Trânsito|Situação"]
    edge_case_lines += ['1|" é""|\\ "', "", '1|3/4"\r\\|x', "1|NA"]
    (parts_dir / "1.txt").write_bytes("\n".join(standard_lines).encode(ENCODING))
    (parts_dir / "2.txt").write_bytes("\r\n".join(edge_case_lines).encode(ENCODING))
    (parts_dir / "3.txt").write_bytes(b"")
    (parts_dir / "4.txt.gz").write_bytes(
        gzip.compress("\n".join(standard_lines[:3]).encode(ENCODING))
    )
    split_options = {
        "spark.sql.files.maxPartitionBytes": "1500",
        LARGE_FILE_BYTES: large_bytes,
    }
    with session_options(spark, split_options):
        scanned_df = ExportFolder(spark, str(tmp_path)).read(ScanSpec())
        lines = scanned_df.filter(is_usable()).orderBy("src_order").collect()
    assert [line.product_code for line in lines] == [
        *(f"{n:04}" for n in range(900)),
        *(' é"|\\ ', '3/4"\r\\', None, "0000", "0001"),
    ]


def test_unreadable_part_file_is_reported_and_skipped(spark, tmp_path, example):
    folder = write_export_folder(tmp_path, orders=None)
    parts_dir = folder / LAYOUTS["orders"].file_name
    parts_dir.mkdir()
    (parts_dir / "part 1.txt").write_bytes(EXPORTS["orders"].encode(ENCODING))
    (parts_dir / "part 2.txt.gz").write_bytes(b"not really compressed")
    with patch.object(
        FileSystem, "_locate", autospec=True, side_effect=FileSystem._locate
    ) as mock_locate:
        result = run_report(
            spark, str(folder), str(tmp_path / "out"), SETTINGS, RUN_TIMESTAMP
        )
    assert not [call for call in mock_locate.call_args_list if "/part " in call.args[1]]
    assert_same_rows(result.report.collect(), example[0].report.collect())
    corrupt_paths = [str(parts_dir / "part 2.txt.gz")]
    assert result.unreadable_pieces == {"orders": corrupt_paths}
    audit_df = StoredTable(
        spark, str(tmp_path / "out" / f"audit_{RUN_TIMESTAMP}")
    ).read()
    errors_df = audit_df.filter("state != 'ok'").select(
        "source", "state", "unreadable_pieces"
    )
    assert errors_df.collect() == [("orders", "partly_unreadable", corrupt_paths)]


def test_warns_about_missing_optional_sources_and_columns(spark, tmp_path, caplog):
    assert run(
        spark, tmp_path, orders=None, lots=EXPORTS["lots"].replace("Marca", "X")
    ).succeeded
    assert {"lots: no_brand_column", "orders: not_loaded"} <= set(caplog.messages)


def test_failed_overwrite_preserves_sheet_and_retry_replaces_it(example, tmp_path):
    def write_first_rows(n_rows):
        df = format_report(example[0].report).filter(f"position <= {n_rows}")
        return Path(write_sheet(df, SETTINGS.window, str(tmp_path), RUN_TIMESTAMP))

    def count_rows(sheet_dir):
        return sum(
            len(part_file.read_text().splitlines()) - 1
            for part_file in sheet_dir.glob("*.csv")
        )

    sheet_dir = write_first_rows(1)
    with patch.object(FileSystem, "rename", side_effect=OSError), pytest.raises(
        SaveError
    ):
        write_first_rows(2)
    assert count_rows(sheet_dir) == 1
    assert [write_first_rows(3)] == list(tmp_path.glob("Relatorio*")) and count_rows(
        sheet_dir
    ) == 3


def test_extreme_quantities_in_one_branch_do_not_affect_other_branches(
    spark, tmp_path, example
):
    def with_extreme_sales(*sales):
        extra_lines = "".join(f"\n{code}|Luva|Alfa V|9e18|{day}" for code, day in sales)
        return {**EXPORTS, "sales": EXPORTS["sales"] + extra_lines}

    branches = {
        "São Paulo/Sé": EXPORTS,
        "long ago": with_extreme_sales(("A1", "1/1/2020"), ("A1", "1/1/2021")),
        "two products": with_extreme_sales(("X", "1/1/2024"), ("Y", "1/1/2024")),
        "one month": with_extreme_sales(("X", "1/1/2024"), ("X", "2/1/2024")),
        "two months": with_extreme_sales(("X", "1/1/2024"), ("X", "1/2/2024")),
    }
    rows = [
        {
            "folder": name,
            "file_name": LAYOUTS[source].file_name,
            "file_bytes": text.encode(ENCODING),
        }
        for name, exports in branches.items()
        for source, text in exports.items()
    ]
    data_dir = write_tables(tmp_path / "in", export_files=rows)
    report_rows = files.branch_reports(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    for name in ("São Paulo/Sé", "long ago"):
        assert_same_rows(
            [r[1:] for r in report_rows if r.folder == name],
            example[0].report.collect(),
        )
    top_products = [
        r for r in report_rows if r.folder == "two products" and r.position < 3
    ]
    assert sorted((r.product_code, r.abc_qty) for r in top_products) == [
        ("X", "B"),
        ("Y", "C"),
    ]
    skipped_rows = (
        StoredTable(spark, str(tmp_path / "skipped_folders")).read().collect()
    )
    assert dict(skipped_rows) == dict.fromkeys(
        ["one month", "two months"], "quantities_too_large"
    )
    partition_prefixes = (
        path.name.partition("-")[0]
        for path in tmp_path.glob("branch_reports/*/branch=*")
    )
    assert sorted(partition_prefixes) == [
        "branch=long_ago",
        "branch=sao_paulo_se",
        "branch=two_products",
    ]
