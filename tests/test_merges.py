"""Tests for merge decisions on synthetic codes and reviews, with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from stocklens.operators.merges import find_changed_months
from stocklens.plans.products import apply_code_merges
from stocklens.sinks.stored_table import StoredTable
from tests.support import create_df, write_tables


def make_sale(code, quantity, day):
    return {"product_code": code, "quantity": str(quantity), "invoice_date": day}


def review(code_a, code_b, same_product, day=11):
    return {
        "code_a": code_a,
        "code_b": code_b,
        "same_product": same_product,
        "reviewed_on": date(2024, 11, day),
    }


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("merges")
    data_dir = write_tables(
        root / "in",
        invoice_lines=[
            make_sale("A1", 10, "5/1/2024"),
            make_sale("A1", 7, "1/11/2024"),
            make_sale("H1", 3, "1/1/2024"),
        ],
        counter_sales=[
            make_sale("a2", -4, "9/1/2024"),
            make_sale("A2", 9, "1/2/2024"),
            make_sale("U1", 5, "?"),
        ],
        stock_levels=[{"product_code": code} for code in ("A3", "H2", "H3", "S1")],
        purchase_order_lines=[{"product_code": "U2", "status": "Cancelado"}],
        stock_lots=[{"product_code": "S2"}],
        code_reviews=[
            review("A1", "A3", False),
            review(" a3", "A1", True),
            review("A3", "A2", True),
            review("A3", "A2", None, day=30),
            review("H1", "H2", True),
            review("H3", "H2", True),
            review("H3", "H1", False),
            review("H1", "A1", False),
            review("S1", "S2", False, day=20),
            review("S1", "S2", True),
            review("S1", "UNKNOWN", True),
            review("S2", "UNKNOWN", True),
            review("U2", "U1", True),
            review("U1", "u1", False),
        ],
    )
    result_df = apply_code_merges(spark, data_dir, output_dir=str(root))

    def read_table(name):
        return sorted(StoredTable(spark, str(root / name)).read().collect())

    return sorted(result_df.collect()), read_table


def test_merges_transitively_holds_conflicts_and_uses_latest_review(example):
    rows, read_table = example
    assert rows == [
        ("A1", "A2", "merged", 15, 7),
        ("A2", "A2", "merged", 15, 7),
        ("A3", "A2", "merged", 15, 7),
        ("H1", "H1", "held", 3, 3),
        ("H2", "H2", "held", 0, None),
        ("H3", "H3", "held", 0, None),
        ("S1", "S1", "single", 0, None),
        ("S2", "S2", "single", 0, None),
        ("U1", "U1", "merged", 0, None),
        ("U2", "U1", "merged", 0, None),
    ]
    assert read_table("surviving_codes") == [row[:3] for row in rows]


def test_restates_all_monthly_sales_under_surviving_code(example):
    assert example[1]("restated_monthly_sales") == [
        ("A2", date(2024, 1, 1), 6, 2),
        ("A2", date(2024, 2, 1), 9, 1),
        ("A2", date(2024, 11, 1), 7, 1),
        ("H1", date(2024, 1, 1), 3, 1),
    ]


def test_reports_conflicting_reviews(example):
    assert [row[:4] for row in example[1]("held_reviews")] == [
        ("H1", "H1", "H2", True),
        ("H1", "H1", "H3", False),
        ("H1", "H2", "H3", True),
    ]


def test_find_changed_months_detects_missing_units_or_lines(spark):
    schema = "month date, qty long, n_lines long"
    may, june, july = (date(2024, m, 1) for m in (5, 6, 7))
    before_df = create_df(
        spark,
        schema,
        [(may, 2**62, 1), (may, 2**62, 1), (june, 5, 1), (july, 0, 1), (None, 1, 1)],
    )
    after_df = create_df(
        spark, schema, [(may, 2**62 + 1, 1), (may, 2**62 - 1, 1), (june, 4, 1)]
    )
    assert sorted(
        row.month for row in find_changed_months(before_df, after_df).collect()
    ) == [june, july]
