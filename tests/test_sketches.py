"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest

from stocklens.operators.sales import filter_period
from stocklens.plans import classes, demand
from stocklens.plans.common import Tables
from tests.support import SETTINGS, write_tables


@pytest.fixture(scope="module", params=["awkward", "beyond the sketches"])
def data_dir(request, awkward_dir, tmp_path_factory):
    if request.param == "awkward":
        return awkward_dir
    rng = Random(11)
    lines = [
        {
            "product_code": f"P{int(rng.paretovariate(0.2))}",
            "brand": rng.choice(["Alfa", "Alfa", "Alfa", None]),
            "quantity": str(int(rng.lognormvariate(5, 1.5))),
            "invoice_date": f"1/{rng.randint(1, 3)}/2024",
            "invoice_no": str(rng.randrange(90_000)),
        }
        for _ in range(90_000)
    ]
    lines.append({**lines[0], "product_code": "SLIP", "quantity": str(2**53 + 1)})
    return write_tables(tmp_path_factory.mktemp("many"), invoice_lines=lines)


def collect_period_sales(spark, data_dir, period):
    sales_df = filter_period(Tables(spark, data_dir, SETTINGS).sales, period)
    return sales_df.select(
        "product_code", "brand", "quantity", "month", "invoice_no"
    ).collect()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sales_by_group = defaultdict(list)
    for sale in collect_period_sales(spark, data_dir, SETTINGS.history):
        for period in (f"{sale.month:%Y-%m}", "all"):
            sales_by_group[sale.brand, period].append(sale)
    estimates = demand.approx_products_sold(spark, data_dir).collect()
    assert {(row.brand, row.period) for row in estimates} == set(sales_by_group)
    for row in estimates:
        sales = sales_by_group[row.brand, row.period]
        invoices = {
            sale.invoice_no for sale in sales if (sale.invoice_no or "").strip()
        }
        products = {sale.product_code for sale in sales}
        assert row.n_lines == len(sales)
        assert row.n_products == pytest.approx(len(products), rel=0.05, abs=2)
        assert row.n_invoices == pytest.approx(len(invoices), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    quantities_by_product = defaultdict(list)
    for sale in collect_period_sales(spark, data_dir, SETTINGS.window):
        if sale.quantity > 0:
            quantities_by_product[sale.product_code].append(sale.quantity)
    estimates = demand.approx_line_quantity_quantiles(spark, data_dir).collect()
    assert {row.product_code for row in estimates} == set(quantities_by_product)
    for row in estimates:
        quantities = quantities_by_product[row.product_code]
        assert row.n_lines == len(quantities)
        for probability, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in quantities
            assert (
                sum(q < value for q in quantities) / len(quantities)
                <= probability + 0.005
            )
            assert (
                sum(q <= value for q in quantities) / len(quantities)
                >= probability - 0.005
            )


def test_approx_top_sellers_finds_heavy_hitters_within_tolerance(spark, data_dir):
    sales = collect_period_sales(spark, data_dir, SETTINGS.window)
    brand_counts = Counter(sale.brand for sale in sales)
    product_counts = Counter((sale.brand, sale.product_code) for sale in sales)
    estimates = demand.approx_top_sellers(spark, data_dir).collect()
    estimates_by_key = {(row.brand, row.product_code): row for row in estimates}
    assert {
        key for key, n in product_counts.items() if n >= 0.02 * brand_counts[key[0]]
    } <= set(estimates_by_key)
    for key, row in estimates_by_key.items():
        assert row.brand_lines == brand_counts[row.brand]
        assert product_counts[key] >= 0.015 * row.brand_lines
        assert abs(row.estimated_lines - product_counts[key]) <= 0.005 * row.brand_lines


def test_approx_abc_cutoffs_match_cumulative_share_thresholds(huge, data_dir):
    totals = Counter()
    for sale in collect_period_sales(huge, data_dir, SETTINGS.window):
        totals[sale.product_code] += sale.quantity
    positive_totals = [total for total in totals.values() if total > 0]
    cutoffs = sorted(classes.approx_abc_cutoffs(huge, data_dir).collect())
    assert [row.limit_percent for row in cutoffs] == [10, 20, 35, 75]
    for percent, cutoff, grand_total in cutoffs:
        assert grand_total == sum(positive_totals) and cutoff in positive_totals
        assert (
            100 * sum(qty for qty in positive_totals if qty > cutoff)
            < percent * grand_total
        )
        assert (
            100 * sum(qty for qty in positive_totals if qty >= cutoff)
            >= percent * grand_total
        )
