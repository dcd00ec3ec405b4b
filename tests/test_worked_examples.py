"""Tests that check plans against hand-calculated results on small synthetic datasets."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from stocklens.operators.transfers import allocate_transfers
from stocklens.plans import PLANS
from tests.support import SETTINGS, assert_same_rows, create_df, write_tables


def make_sale(code, quantity, invoice_date):
    return {
        "product_code": code,
        "quantity": str(quantity),
        "invoice_date": invoice_date,
    }


def held(code, quantity, **extra_fields):
    return {"product_code": code, "available_qty": str(quantity), **extra_fields}


def make_stock_snapshots(code, stock_by_month):
    """Build stock snapshots dated the 20th of each given month in 2024."""
    return [
        held(code, qty, snapshot_date=date(2024, month, 20))
        for month, qty in stock_by_month.items()
    ]


def make_purchase_order_line(code, quantity, in_transit="Não", status="Pendente"):
    return {
        "product_code": code,
        "pending_qty": str(quantity),
        "in_transit": in_transit,
        "status": status,
    }


@pytest.fixture
def run(spark, tmp_path):
    return lambda plan_name, **tables: PLANS[plan_name](
        spark, write_tables(tmp_path, **tables)
    ).collect()


def test_selects_smoothing_factor_with_lowest_error(run):
    lines = [
        make_sale("A", 10, "1/8/2024"),
        make_sale("A", 20, "1/9/2024"),
        make_sale("A", 13, "1/10/2024"),
    ]
    actual = run(
        "smoothed_demand_forecast",
        invoice_lines=[*lines, make_sale("B", 4, "1/10/2024")],
    )
    assert_same_rows(actual, [("A", 3, 0.3, 100.0, 13.0), ("B", 1, 0.1, 0.0, 4.0)])


def test_intermittent_demand_smooths_size_and_interval(run):
    lines = [
        make_sale("A", 10, "1/2/2022"),
        make_sale("A", -5, "1/5/2022"),
        make_sale("A", 30, "1/4/2023"),
    ]
    actual = run("intermittent_demand_forecast", invoice_lines=lines)
    assert_same_rows(actual, [("A", 2, 12.0, 5.0, 2.4)])


def test_negative_trend_forecast_is_clamped_at_zero(run):
    months = enumerate(SETTINGS.history.months, start=1)
    lines = [
        make_sale("A", 80 - 2 * month_index, f"{month:%d/%m/%Y}")
        for month_index, month in months
    ]
    assert_same_rows(
        run("demand_trend", invoice_lines=lines), [("A", -2.0, 80.0, 12.0)]
    )


def test_open_order_lines_are_allocated_to_net_demand_in_file_order(run):
    orders = [
        make_purchase_order_line("A", 5),
        make_purchase_order_line("A", 50, status="Atendido"),
        make_purchase_order_line("A", 9),
        make_purchase_order_line("B", 4),
    ]
    actual = run(
        "open_order_review",
        purchase_order_lines=orders,
        invoice_lines=[make_sale("A", 10, "1/1/2024"), make_sale("B", 10, "1/1/2024")],
        stock_levels=[held("A", 2), held("A", 99), held("B", 0, is_inactive="Sim")],
    )
    assert sorted(actual) == [
        (1, "A", None, 5, 5, 0),
        (3, "A", None, 9, 3, 6),
        (4, "B", None, 4, 0, 4),
    ]


def test_only_products_whose_flag_or_class_changed_are_listed(run):
    lines = [
        make_sale("A", 24, "1/1/2024"),
        make_sale("B", 12, "1/1/2024"),
        make_sale("C", 4, "1/1/2024"),
    ]
    actual = run(
        "report_run_changes",
        invoice_lines=[*lines, make_sale("B", 36, "1/10/2024")],
        stock_snapshots=make_stock_snapshots("A", {9: 20}),
        stock_levels=[held("A", 4)],
    )
    assert sorted(actual) == [
        ("A", 24, 24, False, True, "B", "C"),
        ("B", 12, 48, False, False, "C", "B"),
    ]


def test_product_master_selects_name_and_brand_by_source_priority(run):
    actual = run(
        "product_master",
        stock_lots=[{"product_code": "a", "product_name": " ", "brand": "Lote"}],
        invoice_lines=[
            {"product_code": "A", "product_name": name}
            for name in (" Luva ", "Gaze", "Luva")
        ],
        stock_levels=[held("A", 1, product_name="LUVA", brand="Alfa")],
        purchase_order_lines=[make_purchase_order_line("B", 1, status="Cancelado")],
    )
    assert sorted(actual) == [
        ("A", "Luva", "sales", "Lote", "lots", 3, 2),
        ("B", None, None, None, None, 0, 0),
    ]


def test_order_arrives_two_months_after_low_cover_triggers_reorder(run):
    actual = run(
        "purchase_schedule",
        invoice_lines=[
            make_sale("A", 20, "1/11/2023"),
            make_sale("A", 4, "1/1/2024"),
            make_sale("B", 1, "1/1/2020"),
        ],
        stock_levels=[held("A", 11)],
        purchase_order_lines=[
            make_purchase_order_line("A", 2, "Sim"),
            make_purchase_order_line("A", 3),
        ],
    )
    assert len(actual) == 12 and [row[1:] for row in sorted(actual)[:5]] == [
        (date(2024, 11, 1), 0, 2, 20, 7, 0),
        (date(2024, 12, 1), 21, 3, 0, 0, 3),
        (date(2025, 1, 1), 0, 0, 4, 1, 0),
        (date(2025, 2, 1), 0, 21, 0, 0, 21),
        (date(2025, 3, 1), 0, 0, 0, 0, 21),
    ]


def test_transfers_allocate_largest_surplus_to_largest_shortage_first(huge):
    rows = [
        ("n", "A", 7, 0),
        ("s", "A", 7, 0),
        ("e", "A", 0, 9),
        ("w", "A", 0, 2),
        ("e", "B", 0, 5),
    ]
    branches_df = create_df(
        huge, "folder string, product_code string, need long, spare long", rows
    )
    expected = [
        ("A", "n", "e", 7),
        ("A", "s", "e", 2),
        ("A", "s", "w", 2),
        ("A", "s", None, 3),
    ]
    assert_same_rows(allocate_transfers(branches_df).collect(), expected)


def test_quantiles_are_observed_quantities(run):
    large_odd_qty = 2**53 + 1
    lines = [
        make_sale("A", qty, "1/1/2024")
        for qty in (large_odd_qty, large_odd_qty, large_odd_qty, 2**60)
    ]
    actual = run("approx_line_quantity_quantiles", invoice_lines=lines)
    assert actual == [("A", 4, large_odd_qty, 2**60, 2**60)]


def test_abc_ranking_handles_grand_total_exceeding_64_bits(run):
    lines = [make_sale(code, "9e18", "1/1/2024") for code in "AB"]
    actual = sorted(run("abc_xyz_classes", invoice_lines=lines))
    assert [row.abc_qty for row in actual] == ["B", "C"]


# Monthly sales average 2 units for A and 10 each for B and C; D has only stock and E only an order.
PURCHASING_TABLES = {
    "invoice_lines": [
        {**make_sale("A", 24, "1/1/2024"), "brand": " Alfa"},
        {**make_sale("A", 99, "31/10/2023"), "brand": "Beta"},
        make_sale("B", 120, "1/11/2023"),
        make_sale("C", 120, "31/10/2024"),
    ],
    "stock_levels": [
        held("A", 3),
        held("A", 50),
        held("C", 5),
        held("D", 7, is_inactive="1", brand="Delta"),
    ],
    "purchase_order_lines": [
        make_purchase_order_line("A", 8, "Sim"),
        make_purchase_order_line("A", -2, "Sim"),
        make_purchase_order_line("A", 30),
        make_purchase_order_line("B", 500, "Sim", "Atendido"),
        make_purchase_order_line("E", 4),
    ],
}


def test_product_grain_report_does_not_double_count_sales(run):
    assert sorted(run("product_grain_report", **PURCHASING_TABLES)) == [
        ("A", "Alfa", False, 3, 3, 2, 5, 24, 2, True, 19, "C"),
        ("B", None, False, 0, 0, 0, 0, 120, None, False, 120, "B"),
        ("C", None, False, 5, 0, 0, 5, 120, None, False, 115, "C"),
        ("D", "Delta", True, 7, 0, 0, 7, 0, None, False, 0, "C"),
        ("E", None, False, 0, 1, 0, 0, 0, None, False, 0, "C"),
    ]


def test_in_transit_quantity_can_raise_cover_above_reorder_range(run):
    assert sorted(run("incoming_quantity_plan", **PURCHASING_TABLES)) == [
        ("A", 3, 38, 8, 11, 24, 6, False, 13),
        ("B", 0, 0, 0, 0, 120, None, False, 120),
        ("C", 5, 0, 0, 5, 120, None, False, 115),
        ("D", 7, 0, 0, 7, 0, None, False, 0),
        ("E", 0, 4, 0, 0, 0, None, False, 0),
    ]


def test_buy_list_includes_products_missed_by_reorder_flag(run):
    assert sorted(run("stockout_buy_list", **PURCHASING_TABLES)) == [
        ("A", False, 5, 24, "low_cover", 19),
        ("B", False, 0, 120, "out_of_stock", 120),
        ("C", False, 5, 120, "nearly_out", 115),
    ]


def test_late_arriving_lines_restate_their_invoice_month(run):
    arrivals = [(6, 2023, 12), (4, 2024, 1), (-2, 2024, 4)]
    lines = [
        {**make_sale("A", qty, "9/1/2024"), "received_at": datetime(y, m, 28)}
        for qty, y, m in arrivals
    ]
    assert sorted(
        run(
            "late_sales_restatement",
            invoice_lines=[*lines, make_sale("A", 0, "1/9/2024")],
        )
    ) == [
        (date(2024, 1, 1), 0, 2, 10, 10, 1.25),
        (date(2024, 1, 1), 3, 1, -2, 8, 1.0),
        (date(2024, 9, 1), 1, 1, 0, 0, None),
    ]


def test_missing_code_is_imputed_only_when_name_matches_one_product(run):
    names = [" LUVA  p", "Gaze", "Alcool", None]
    actual = run(
        "recover_uncoded_sales",
        invoice_lines=[
            {**make_sale(" ", 2.9, "?"), "product_name": name} for name in names
        ],
        stock_levels=[
            held(code, 1, product_name=name)
            for code, name in zip("aBC", ("Luva P", "gaze", "Álcool"))
        ],
        stock_lots=[
            {"product_code": code, "product_name": name}
            for code, name in zip("AD", ("luva p", "GAZE"))
        ],
    )
    assert sorted(actual) == [
        (1, 2, 1, "A", "recovered"),
        (2, 2, 2, None, "ambiguous"),
        (3, 2, 0, None, "unknown"),
        (4, 2, 0, None, "unknown"),
    ]


def test_stock_rows_open_lines_and_brands_cause_join_fanout(run):
    lines = [
        make_sale("A", 5, "1/1/2024") | {"brand": "X"},
        make_sale("A", 7, "never") | {"brand": "x"},
    ]
    actual = run(
        "report_fanout_audit",
        invoice_lines=[*lines, make_sale("B", 1, "1/1/2024")],
        stock_levels=[held("A", 1, brand="X"), held("A", 2, brand=" X "), held("B", 1)],
        purchase_order_lines=[
            *[make_purchase_order_line("A", 1)] * 3,
            *[make_purchase_order_line("B", 1, status="pendente")] * 2,
        ],
    )
    assert_same_rows(actual, [("A", 2, 3, 2, 1, 12, 5, 55)])


def test_duplicate_lines_reference_first_occurrence_and_require_invoice_number(run):
    line_items = [
        ("N1", 2, None),
        ("N1", 2.7, None),
        ("N1", 2, "1.00"),
        ("N1", 2, None),
    ]
    lines = [
        make_sale("A", qty, "1/2/2020")
        | {"invoice_no": invoice_no, "unit_price": price}
        for invoice_no, qty, price in [
            *line_items,
            ("N2", 2, None),
            (" ", 2, None),
            (" ", 2, None),
        ]
    ]
    assert_same_rows(
        run("repeated_sales_lines", invoice_lines=lines),
        [(position, 1, "N1", "A", date(2020, 2, 1), 2) for position in (2, 4)],
    )


def test_abc_ranking_is_partitioned_by_brand(run):
    lines = [make_sale(f"P{n}", 1, "1/1/2024") | {"brand": "X"} for n in range(9)]
    lines += [make_sale("P9", 1, "1/1/2024"), make_sale("Q", 7, "1/1/2024")]
    lines += [make_sale("R", 7, "1/1/2022") | {"brand": "Y"}]
    actual = run(
        "abc_within_brand", invoice_lines=lines, stock_levels=[held("P9", 0, brand="X")]
    )
    expected_brand_x = [
        (f"P{n}", "X", 1, n + 1, 10, (n + 1) / 10, "ABCCCCCCCC"[n]) for n in range(10)
    ]
    expected_single_product_groups = [
        ("Q", None, 7, 1, 7, 1.0, "C"),
        ("R", "Y", 0, 1, 0, None, None),
    ]
    assert_same_rows(actual, [*expected_brand_x, *expected_single_product_groups])


def test_older_sales_affect_only_the_36_month_abc_class(run):
    lines = [
        make_sale("A", 60, "1/11/2021"),
        make_sale("B", 30, "1/11/2023"),
        make_sale("C", 10, "1/10/2024"),
    ]
    assert_same_rows(
        run("abc_36_months", invoice_lines=[*lines, make_sale("C", 500, "31/10/2021")]),
        [("A", 60, 0, "B", "C"), ("B", 30, 30, "C", "B"), ("C", 10, 10, "C", "C")],
    )


def test_source_coverage_counts_any_row_and_treats_leading_zeros_as_significant(run):
    actual = run(
        "source_coverage",
        invoice_lines=[
            make_sale("7", 3, "1/1/2024"),
            make_sale("8", 4, "never"),
            make_sale("07", 5, "1/1/2024"),
        ],
        stock_levels=[held("07", 0)],
        purchase_order_lines=[make_purchase_order_line("9", 1, status="Cancelado")],
    )
    assert_same_rows(
        actual,
        [
            (True, False, False, False, 2, 3),
            (True, True, False, False, 1, 5),
            (False, False, True, False, 1, 0),
        ],
    )


def test_outliers_exceed_ten_times_lower_median_and_require_ten_lines(run):
    quantities_by_product = {
        "A": [21, 20, 3, 3, 3, 2, 2, 2, 2, 2, -50],
        "B": [500, *[1] * 8, 0],
    }
    lines = [
        make_sale(code, qty, "1/2/2020")
        for code, quantities in quantities_by_product.items()
        for qty in quantities
    ]
    actual = run("sales_quantity_outliers", invoice_lines=lines)
    assert_same_rows(actual, [(1, "A", date(2020, 2, 1), 21, 2, 10)])


def test_displayed_average_truncates_and_excludes_months_without_positive_net_sales(
    run,
):
    lines = [
        make_sale("A", 4, "1/1/2024"),
        make_sale("A", 5, "1/2/2024"),
        make_sale("A", -3, "1/3/2024"),
    ]
    actual = run(
        "demand_averages", invoice_lines=[*lines, make_sale("B", 9, "31/10/2023")]
    )
    assert_same_rows(actual, [("A", 6, 0.5, 2, 4), ("B", 0, 0.0, 0, None)])


def test_locale_parsing_affects_only_decimal_commas_and_thousands_separators(run):
    lines = [
        make_sale("A", qty, "1/1/2024")
        for qty in ("2,5", "1.234", "1.234,50", "3.75", "6")
    ]
    assert_same_rows(
        run("decimal_comma_sales", invoice_lines=lines), [("A", 10, 2479, 3)]
    )
