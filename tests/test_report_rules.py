"""Edge-case tests for report rules on minimal synthetic data, plus query plan checks."""

from __future__ import annotations

import re

import pytest

from stocklens.plans import PLANS, classes, reports
from stocklens.session import session_options
from tests.support import SETTINGS, PlanRecorder, get_sample_dir, write_tables


def make_sale(code, quantity, invoice_date="1/10/2024", **extra_fields):
    return {
        "product_code": code,
        "quantity": str(quantity),
        "invoice_date": invoice_date,
        **extra_fields,
    }


def collect_by_product_code(df, *cols):
    return {
        row[0]: tuple(row[1:]) for row in df.select("product_code", *cols).collect()
    }


def test_running_totals_break_ties_by_product_code(huge, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_sale(code, 4) for code in "EDCBA"]
    )
    actual = collect_by_product_code(
        classes.abc_curve(huge, data_dir), "running_qty", "abc_qty"
    )
    assert actual == {
        "A": (4, "A"),
        "B": (8, "B"),
        "C": (12, "B"),
        "D": (16, "C"),
        "E": (20, "C"),
    }


def test_cumulative_share_can_exceed_one_with_returns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_sale("A", 10), make_sale("B", -5)]
    )
    actual = collect_by_product_code(
        classes.abc_curve(spark, data_dir), "cumulative_share", "abc_qty"
    )
    assert actual == {"A": (2.0, "C"), "B": (1.0, "C")}


def test_abc_class_is_null_when_sales_net_to_zero(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, invoice_lines=[make_sale("A", 5), make_sale("B", -5)]
    )
    actual = collect_by_product_code(
        classes.abc_curve(spark, data_dir), "position", "cumulative_share", "abc_qty"
    )
    assert actual == {"A": (1, None, None), "B": (2, None, None)}


def test_abc_value_threshold_is_inclusive(spark, tmp_path):
    prices = {"A": "0.07", "B": "0.07", "C": "0.06"}
    lines = [make_sale(code, 1, unit_price=price) for code, price in prices.items()]
    result_df = classes.abc_by_value(spark, write_tables(tmp_path, invoice_lines=lines))
    assert collect_by_product_code(result_df, "cumulative_share", "abc_value")["A"] == (
        0.35,
        "A",
    )


def test_xyz_variation_thresholds_are_inclusive(spark, tmp_path):
    months = ["1/11/2023", "1/12/2023", *(f"1/{month}/2024" for month in range(1, 11))]
    quantity_pairs = {"X": (10**9, 3 * 10**9), "Y": (0, 14), "Z": (-1, 14)}
    lines = [
        make_sale(c, quantity_pairs[c][n % 2], day)
        for c in quantity_pairs
        for n, day in enumerate(months)
    ]
    result_df = classes.abc_xyz_classes(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    assert collect_by_product_code(result_df, "xyz") == {
        "X": ("X",),
        "Y": ("Y",),
        "Z": ("Z",),
    }


@pytest.mark.parametrize(
    ("line", "stock_row", "reason"),
    [
        (
            make_sale("A", 1, "?", brand="Alfa"),
            {"product_code": "A", "brand": "Alfa"},
            "no_sales",
        ),
        (
            make_sale("A", 1, brand="Alfa"),
            {"product_code": " ", "brand": "Alfa"},
            "no_stock",
        ),
        (
            make_sale("A", 1, brand=" "),
            {"product_code": "A", "brand": "Alfa"},
            "no_sales_brands",
        ),
        (make_sale("A", 1, brand="Alfa"), {"product_code": "A"}, "no_stock_brands"),
    ],
)
def test_insufficient_data_returns_empty_report(
    spark, tmp_path, caplog, line, stock_row, reason
):
    data_dir = write_tables(tmp_path, invoice_lines=[line], stock_levels=[stock_row])
    assert reports.inventory_report(spark, data_dir).isEmpty()
    assert caplog.messages[-1].endswith(reason)


def test_readiness_check_accepts_valid_sale_and_brand_on_different_lines(
    spark, tmp_path
):
    lines = [make_sale("A", 1), make_sale("B", 1, "?", brand="Beta")]
    stock = [{"product_code": "A", "brand": "Alfa"}]
    data_dir = write_tables(tmp_path, invoice_lines=lines, stock_levels=stock)
    assert collect_by_product_code(
        reports.inventory_report(spark, data_dir), "brand"
    ) == {"A": ("Alfa",)}


def test_filters_on_export_lines_do_not_decode_files_again(spark):
    assert capture_plans(spark, "conform_columns").count("ISO-8859-1") == 1


def capture_plans(spark, plan_name):
    with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        with PlanRecorder() as recorder:
            return recorder.run(PLANS[plan_name], spark, get_sample_dir("sf0.001"))[1]


@pytest.mark.parametrize(
    "name",
    ["scan_export", "resolve_optional_columns", "source_audit", "branch_reports"],
)
def test_export_file_bytes_are_read_once(spark, name):
    pushed_filters = re.findall(
        r"PushedFilters: (.*?), ReadSchema: \S*file_bytes", capture_plans(spark, name)
    )
    files_per_scan = [re.findall(r"[\w-]+\.txt", filters) for filters in pushed_filters]
    assert all(files_per_scan) and 0 < len(sum(files_per_scan, [])) == len(
        set(sum(files_per_scan, []))
    )


def test_report_scans_each_table_once(spark):
    tables = re.findall(
        r"Location: \S+ paths\)\[\S+/(\w+)\.parquet",
        capture_plans(spark, "inventory_report"),
    )
    assert sorted(tables) == [
        "invoice_lines",
        "purchase_order_lines",
        "stock_levels",
        "stock_lots",
    ]


def test_replenishment_prunes_sales_columns_and_pushes_down_status_filter(spark):
    plan = capture_plans(spark, "replenishment_table")
    scans = re.findall(r"FileScan.*?ReadSchema: \S+", plan, re.DOTALL)
    (sales_scan,) = [
        scan for scan in scans if "invoice_date" in scan or "quantity" in scan
    ]
    assert (
        "<product_code:string,brand:string,quantity:string,invoice_date:string>"
        in sales_scan
    )
    assert {"In(status" in scan for scan in scans if "status" in scan} == {True}
