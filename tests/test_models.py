"""Tests that trained models are accurate on holdout data and free of data leakage."""

from __future__ import annotations

import random
from datetime import date
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stocklens.functions.text import word_stems
from stocklens.models import brands, clusters, demand, duplicates, stockout
from stocklens.operators.identity import stock_names
from stocklens.plans import predictions, sql
from stocklens.plans.common import Tables
from stocklens.scratch import checkpoint
from stocklens.settings import Period
from tests.support import (
    SETTINGS,
    assert_matches_sql,
    create_df,
    run_sql,
    get_sample_dir,
    write_tables,
)

HOLDOUT_PERIOD = Period(date(2024, 8, 1), 3)
JUNE = date(2024, 6, 1)


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, data_dir, SETTINGS)


def compose_sql(query: str) -> str:
    fragment_names = ["table_rows", "typed_rows", "series_rows", "month_ends"]
    return sql.compose_query(map(sql.fragment, fragment_names), query)


def test_forecast_beats_baseline_without_holdout_leakage(tables, data_dir):
    forecasts_df = demand.demand_forecast_model(tables.sales, HOLDOUT_PERIOD)
    reference_sql = """
        SELECT product_code, month, greatest(qty, 0) AS actual_qty, baseline_qty
        FROM series JOIN (SELECT product_code, greatest(sum(qty), 0) / 12 AS baseline_qty FROM sales
                          WHERE month BETWEEN '2023-08-01' AND '2024-07-01' GROUP BY ALL)
        USING (product_code) WHERE n > 33
    """
    assert_matches_sql(
        forecasts_df.drop("forecast_qty"), compose_sql(reference_sql), data_dir
    )
    errors = demand.compute_forecast_errors(forecasts_df).first()
    assert errors.model_error < errors.baseline_error

    train_df = tables.sales.filter(F.col("month") < HOLDOUT_PERIOD.first).repartition(3)
    no_holdout_df = demand.demand_forecast_model(train_df, HOLDOUT_PERIOD)
    assert set(no_holdout_df.drop("actual_qty").collect()) == set(
        forecasts_df.drop("actual_qty").collect()
    )
    assert forecasts_df.agg(F.min("forecast_qty")).first()[0] >= 0


def test_stockout_risk_is_calibrated_without_holdout_leakage(tables, data_dir):
    risks_df = stockout.predict_stockout_risk(tables.snapshots, tables.sales, JUNE)
    reference_sql = """
        SELECT product_code, stock AS available_qty, product_code IN (
            SELECT product_code FROM month_ends
            WHERE stock <= 0 AND month BETWEEN '2024-07-01' AND '2024-09-01') AS ran_out
        FROM month_ends WHERE month = '2024-06-01' AND stock > 0
    """
    assert_matches_sql(
        risks_df.drop("risk", "plain_score"), compose_sql(reference_sql), data_dir
    )

    rows = risks_df.collect()
    metrics = {
        row.score: row for row in stockout.evaluate_risk_scores(risks_df).collect()
    }
    for score_col, score_metrics in metrics.items():
        positives, negatives = (
            [r[score_col] for r in rows if r.ran_out is label]
            for label in (True, False)
        )
        concordance = (np.sign(np.subtract.outer(positives, negatives)) + 1) / 2
        assert score_metrics.area_under_roc == pytest.approx(concordance.mean())
    assert metrics["risk"].area_under_roc > metrics["plain_score"].area_under_roc
    assert metrics["risk"].mean_score == pytest.approx(
        metrics["risk"].share_ran_out, abs=0.05
    )

    no_holdout_df = stockout.predict_stockout_risk(
        tables.snapshots.filter("snapshot_date <= '2024-06-30'"),
        tables.sales.filter("invoice_date <= '2024-06-30'"),
        JUNE,
    )
    full_data_risks = {row.product_code: row.risk for row in rows}
    assert {
        row.product_code: row.risk for row in no_holdout_df.collect()
    } == full_data_risks


def test_clusters_are_compact_and_deterministic_across_sessions(tables, huge, data_dir):
    clustering = clusters.demand_profile_clusters(tables.sales, SETTINGS.history)
    members = sorted(clustering.members.collect())
    _, series = run_sql(
        compose_sql("""
            SELECT product_code, list(greatest(qty, 0) ORDER BY month(month)) FROM series
            GROUP BY ALL HAVING count(*) FILTER (qty > 0) >= 18
        """),
        data_dir,
    )
    codes, quantities = zip(*sorted(series))
    totals = np.reshape(quantities, (-1, 12, 3)).sum(axis=2)
    profiles = totals / totals.sum(axis=1, keepdims=True)
    assert [row[:2] for row in members] == list(zip(codes, totals.argmax(axis=1) + 1))

    labels = np.array([row.cluster for row in members])
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert [row.distance for row in members] == pytest.approx(assigned_distances)
    assert np.allclose(
        [row.mean_profile for row in sorted(clustering.profiles.collect())], centroids
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    rerun_members = sorted(
        predictions.demand_profile_clusters(huge, data_dir).collect()
    )
    assert [row.cluster for row in rerun_members] == list(labels)


def test_brand_model_meets_accuracy_threshold(tables):
    predicted_df = brands.brand_from_name_model(stock_names(tables.stock))
    rows = predicted_df.collect()
    assert all(row.predicted_brand and 0 <= row.confidence <= 1 for row in rows)
    assert brands.brand_accuracy(predicted_df).first().accuracy > 0.7


def test_brand_prediction_has_no_target_leakage(huge):
    def predict(*rows):
        names_df = create_df(
            huge, "product_code string, name string, brand string", rows
        )
        return {
            row[0]: tuple(row[2:])
            for row in brands.brand_from_name_model(names_df).collect()
        }

    other_rows = [
        ("1", "luva max", "A"),
        ("2", "gaze max", "B"),
        ("3", "luva pro", "C"),
    ]
    results = {
        predict(*other_rows, ("X", "luva max", brand))["X"]
        for brand in ("A", "C", "Own", None)
    }
    assert len(results) == 1
    assert predict(("1", "luva", "A"), ("2", "gaze", None)) == {
        "1": (None, 0.0),
        "2": ("A", 0.5),
    }


def test_matches_codes_missing_leading_zeros_without_code_features(
    spark, tables, data_dir
):
    codes = {row[0] for row in tables.sales.select("product_code").distinct().collect()}
    expected = {
        frozenset([c, c.lstrip("0")])
        for c in codes
        if c[0] == "0" and c.lstrip("0") in codes
    }
    scored_df = predictions.duplicate_product_matching(spark, data_dir)
    proposals = scored_df.filter("propose_merge").collect()
    proposed = {frozenset([row.duplicate_code, row.keep_code]) for row in proposals}
    assert len(expected) >= 4
    assert len(expected & proposed) >= 0.8 * max(len(expected), len(proposed))


def test_proposes_merge_for_recoded_product_but_not_variant(spark, tmp_path):
    def make_lines(code, name, price, years):
        product = {
            "product_code": code,
            "product_name": name,
            "brand": "Alfa",
            "unit_price": price,
        }
        return [
            {**product, "invoice_date": f"5/{m}/{y}"}
            for y in years
            for m in range(1, 13)
        ]

    sales = [
        *make_lines("OLD", "Luva azul cx 10", "5.00", [2022, 2023]),
        *make_lines("NEW", "LUVA  AZUL CX 10", "5.20", [2024]),
        *make_lines("SISTER", "Luva azul cx 100", "45.00", [2022, 2023, 2024]),
    ]
    data_dir = write_tables(tmp_path, invoice_lines=sales)
    scored_df = predictions.duplicate_product_matching(spark, data_dir)
    decisions_df = scored_df.select(
        "duplicate_code", "keep_code", "timeline", "propose_merge"
    )
    assert sorted(decisions_df.collect()) == [
        ("NEW", "OLD", "handover", True),
        ("NEW", "SISTER", "parallel", False),
        ("OLD", "SISTER", "parallel", False),
    ]


def make_monthly_invoice_lines(
    code, name, brand, price, first_month, last_month, per_month=1
):
    """Build invoice lines for ``first_month`` through ``last_month`` (month 0 is January 2022)."""
    product = {
        "product_code": code,
        "product_name": name,
        "brand": brand,
        "unit_price": price,
    }
    invoice_dates = (
        f"5/{month % 12 + 1}/{2022 + month // 12}"
        for month in range(first_month, last_month + 1)
    )
    return [
        {**product, "invoice_date": invoice_date} for invoice_date in invoice_dates
    ] * per_month


def test_blocking_matches_all_pairs_despite_better_selling_competitors(
    spark, tmp_path, monkeypatch
):
    sales = []
    for n, name in enumerate(["luva azul", "gaze branca", "seringa fina"]):
        sales += make_monthly_invoice_lines(f"OLD{n}", name, "Alfa", "5.00", 0, 19 + n)
        sales += make_monthly_invoice_lines(f"NEW{n}", name, "Alfa", "5.20", 20 + n, 33)
        sales += make_monthly_invoice_lines(
            f"RIVAL{n}", name, "Beta", "5.10", 0, 33, per_month=2
        )
        sales += make_monthly_invoice_lines(f"DEAR{n}", name, "Alfa", "50.00", 0, 33)
    data_dir = write_tables(tmp_path, invoice_lines=sales)

    def get_proposed_merges():
        proposed_df = predictions.duplicate_product_matching(spark, data_dir).filter(
            "propose_merge"
        )
        return {(row.duplicate_code, row.keep_code) for row in proposed_df.collect()}

    def generate_all_pairs(descriptions_df, products_df):
        joined_df = descriptions_df.join(products_df, "product_code")
        duplicate_df, keep_df = (
            joined_df.selectExpr("name", "link", f"(-n_sales, product_code) {alias}")
            for alias in "ab"
        )
        pairs_df = duplicate_df.join(keep_df, ["name", "link"]).filter("a > b")
        return pairs_df.selectExpr(
            "a.product_code duplicate_code", "b.product_code keep_code", "link"
        )

    merges_with_blocking = get_proposed_merges()
    assert merges_with_blocking >= {(f"NEW{n}", f"OLD{n}") for n in range(3)}
    monkeypatch.setattr(duplicates, "_nominate", generate_all_pairs)
    assert merges_with_blocking == get_proposed_merges()


def test_detects_recoding_despite_name_variations_and_price_increases(spark, tmp_path):
    def make_lines(code, name, first_month, last_month):
        months = range(first_month, last_month + 1)
        monthly_lines = (
            make_monthly_invoice_lines(code, name, "Alfa", f"{5 * 1.03**m:.2f}", m, m)
            for m in months
        )
        return [line for (line,) in monthly_lines]

    sales = [
        *make_lines("FIRST", "Atadura de Algodão 20 cm", 0, 11),
        *make_lines("SECOND", "ATAD. 20 CM DE ALGODAO", 12, 22),
        *make_lines("THIRD", "Atdura de algodão 20 cm", 23, 32),
        *make_lines("TWIN1", "Funil leve", 0, 32),
        *make_lines("TWIN2", "Funil leve", 0, 32),
    ]
    scored_df = predictions.duplicate_product_matching(
        spark, write_tables(tmp_path, invoice_lines=sales)
    )
    assert sorted(
        scored_df.drop("brand_match", "n_namesakes", "probability").collect()
    ) == [
        ("SECOND", "FIRST", "same", "same", "handover", True),
        ("THIRD", "FIRST", "close", "same", "apart", True),
        ("THIRD", "SECOND", "close", "same", "handover", True),
        ("TWIN2", "TWIN1", "same", "same", "parallel", False),
    ]


def test_merge_proposals_agree_with_held_out_buyer_reviews(spark, data_dir, tmp_path):
    def normalize_code(code):
        return (code or "").strip().upper()

    lines = pq.read_table(f"{data_dir}/counter_sales.parquet").to_pylist()
    codes = {normalize_code(line["product_code"]) for line in lines} - {""}
    reviews = {
        frozenset([normalize_code(row["code_a"]), normalize_code(row["code_b"])]): row[
            "same_product"
        ]
        for row in pq.read_table(f"{data_dir}/code_reviews.parquet").to_pylist()
    }
    matches, non_matches = (
        {
            pair
            for pair, is_match in reviews.items()
            if is_match is label and len(pair & codes) == 2
        }
        for label in (True, False)
    )
    scored_df = predictions.duplicate_product_matching(
        spark, write_tables(tmp_path, invoice_lines=lines)
    )
    proposed = {
        frozenset(row[:2]) for row in scored_df.filter("propose_merge").collect()
    }
    assert len(proposed & matches) >= 0.85 * len(matches) > 50
    assert len(proposed & non_matches) <= 0.05 * len(proposed & matches)


def test_merge_proposals_match_brute_force_scoring(spark, data_dir, tmp_path):
    lines = pq.read_table(f"{data_dir}/counter_sales.parquet").to_pylist()
    input_dir = write_tables(tmp_path, invoice_lines=lines)
    with (
        patch.object(
            duplicates, "_profiles", wraps=duplicates._profiles
        ) as profiles_spy,
        patch.object(duplicates, "_compare", wraps=duplicates._compare) as compare_spy,
        patch.object(
            duplicates, "_probability", wraps=duplicates._probability
        ) as probability_spy,
    ):
        proposed_df = predictions.duplicate_product_matching(spark, input_dir).filter(
            "propose_merge"
        )
    descriptions_df = profiles_spy.call_args.args[0]
    products_df = compare_spy.call_args.args[1]

    names_df = descriptions_df.select(
        "name",
        word_stems(F.col("name")).alias("stems"),
        F.regexp_replace("name", r"\D", "").alias("digits"),
    )
    a, b = map(checkpoint(names_df.distinct()).alias, "ab")
    similar_df = a.join(
        b, F.expr("a.stems = b.stems or levenshtein(a.name, b.name, 2) >= 0")
    )
    distance_expr = (
        "case when a.stems = b.stems then 0 when a.digits = b.digits then 1 else 2 end"
    )
    links_df = similar_df.selectExpr(
        "a.stems one", "b.stems other", f"{distance_expr} distance"
    ).distinct()
    product_stems_df = duplicates._select_name_stems(descriptions_df).join(
        products_df, "product_code"
    )
    a, b = map(
        checkpoint(
            product_stems_df.selectExpr("*", "(-n_sales, product_code) product")
        ).alias,
        "ab",
    )
    pairs_df = (
        checkpoint(links_df)
        .join(a, F.expr("a.name = one"))
        .join(b, F.expr("b.name = other and a.product > b.product"))
        .selectExpr(
            "a.product_code duplicate_code",
            "b.product_code keep_code",
            "distance",
            "greatest(a.n_namesakes, b.n_namesakes) n_namesakes",
        )
        .groupBy("duplicate_code", "keep_code")
        .agg(
            F.min(duplicates._name_match_evidence()).alias("link"),
            F.lit(False).alias("is_leading"),
        )
    )
    probability = duplicates._probability(*probability_spy.call_args.args)
    expected_df = duplicates._compare(checkpoint(pairs_df), products_df).filter(
        probability >= 0.5
    )
    expected_merges = sorted(row[:2] for row in expected_df.collect())
    assert len(expected_merges) > 50
    assert sorted(row[:2] for row in proposed_df.collect()) == expected_merges


def test_high_frequency_name_yields_bounded_pairs_per_code(spark, tmp_path):
    sales = [
        line
        for n in range(3000)
        for line in make_monthly_invoice_lines(
            f"C{n}", "diversos", f"b{n % 7}", f"{1 + n % 40}", n % 29, n % 29 + 2
        )
    ]
    data_dir = write_tables(tmp_path, invoice_lines=sales)
    scored_df = predictions.duplicate_product_matching(spark, data_dir)
    assert 3000 <= scored_df.count() <= 30 * 3000
    assert scored_df.filter("propose_merge").isEmpty()


def test_name_aliases_exclude_unmatched_names(spark):
    names = {
        "A": "luva azul",
        "B": "azul luva",
        "C": "gaze 10",
        "D": "gaze 12",
        "E": "funil leve",
    }
    rows = [(code, name, 1) for code, name in names.items()]
    descriptions_df = create_df(
        spark, "product_code string, name string, count long", rows
    )
    aliases_df = duplicates._build_name_aliases(descriptions_df).select(
        "product_code", "alias", "distance"
    )
    assert sorted(aliases_df.collect()) == [
        ("A", "azul luva", 0),
        ("B", "azul luva", 0),
        ("C", "10 gaze", 0),
        ("C", "12 gaze", 2),
        ("D", "10 gaze", 2),
        ("D", "12 gaze", 0),
    ]


def test_shared_placeholder_name_does_not_link_distinct_products(spark, tmp_path):
    rng = random.Random(1)
    sales = [
        *make_monthly_invoice_lines("OLD", "luva azul", "Alfa", "5.00", 0, 19),
        *make_monthly_invoice_lines("NEW", "luva azul", "Alfa", "5.00", 20, 33),
        *make_monthly_invoice_lines("NEW", "diversos", "Alfa", "5.00", 20, 20),
    ]
    for n, placeholder in enumerate(
        ["diversos"] * 3000 + ["a classificar"] * 300 + ["outros"] * 30
    ):
        unique_name = " ".join(
            "".join(rng.choices(ascii_lowercase, k=4)) for _ in range(3)
        )
        for name in (unique_name, placeholder):
            sales += make_monthly_invoice_lines(
                f"C{n}", name, "Alfa", "5.00", n % 29, n % 29
            )
    scored_df = predictions.duplicate_product_matching(
        spark, write_tables(tmp_path, invoice_lines=sales)
    )
    decisions_df = scored_df.select(
        "duplicate_code", "keep_code", "n_namesakes", "propose_merge"
    )
    assert decisions_df.collect() == [("NEW", "OLD", 2, True)]
