"""Tests that skew-aware operators match native Spark and spread hot keys across partitions."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocklens.operators import joins
from stocklens.operators.joins import grid_join, skew_aware_join, outer_merge
from stocklens.operators.running import RunningTotals
from stocklens.operators.similarity import pair_within_buckets, find_large_buckets
from stocklens.plans import steps
from tests.support import assert_same_rows, create_df, write_tables


def create_keyed_df(spark, id_column, key_counts):
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    return create_df(spark, f"{id_column} long, key string", enumerate(keys))


def get_max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_salted_joins_match_native_join(huge, how):
    left_df = create_keyed_df(
        huge, "a", {"both": 25, "left": 40, "right": 1, "only left": 9, "x": 1, None: 7}
    )
    right_df = create_keyed_df(
        huge,
        "b",
        {"both": 11, "left": 2, "right": 31, "only right": 8, "y": 2, None: 5},
    )
    expected = left_df.join(right_df, "key", how).collect()
    assert_same_rows(
        skew_aware_join(left_df, right_df, ["key"], "a", how).collect(), expected
    )
    assert_same_rows(
        grid_join(left_df, right_df, ["key"], how, ("a", "b")).collect(), expected
    )


def test_hot_keys_over_broadcast_limit_are_still_joined(huge, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    skewed_df = create_keyed_df(huge, "a", {"p": 20, "q": 20, "r": 10})
    lookup_df = create_keyed_df(huge, "b", {"p": 1, "q": 1, "s": 1})
    expected_df = skewed_df.join(lookup_df, "key", "left")
    assert_same_rows(
        skew_aware_join(skewed_df, lookup_df, ["key"], "a").collect(),
        expected_df.collect(),
    )


def test_skew_aware_join_spreads_hot_key_across_partitions(huge):
    skewed_df = create_keyed_df(huge, "a", {"hot": 900, "cold": 1})
    lookup_df = create_keyed_df(huge, "b", {"hot": 1})
    assert (
        get_max_partition_share(skew_aware_join(skewed_df, lookup_df, ["key"], "a"))
        < 0.3
    )


def test_grid_join_spreads_fanout_across_partitions(spark):
    left_df = create_keyed_df(spark, "a", {"hot": 1500})
    right_df = create_keyed_df(spark, "b", {"hot": 700, "cold": 1})
    assert (
        get_max_partition_share(
            grid_join(left_df, right_df, ["key"], "full", ("a", "b"))
        )
        < 0.3
    )


HOT_KEY_CASES = {
    "invoice brands": (
        "invoice_lines",
        lambda n: {"brand": f"b{n}", "invoice_date": "1/1/2024"},
    ),
    "open lines": ("purchase_order_lines", lambda n: {"status": "Pendente"}),
    "stock rows": ("stock_levels", lambda n: {"available_qty": "1"}),
    "stock brands": ("stock_levels", lambda n: {"brand": f"b{n}"}),
    "dates": ("stock_lots", lambda n: {"last_purchase_date": f"1/1/{1700 + n}"}),
}


@pytest.mark.parametrize(
    ("plan", "counts", "n_rows"),
    [
        (
            steps.replenishment_table,
            {"invoice brands": 300, "open lines": 1500},
            450_000,
        ),
        (
            steps.replenishment_table,
            {"invoice brands": 300, "stock rows": 1500},
            450_000,
        ),
        (
            steps.replenishment_table,
            {"invoice brands": 300, "stock brands": 40},
            480_000,
        ),
    ],
)
def test_hot_product_fanout_is_spread_across_partitions(
    spark, tmp_path, plan, counts, n_rows
):
    tables = {
        HOT_KEY_CASES[case_name][0]: [
            {"product_code": "HOT", **HOT_KEY_CASES[case_name][1](n)}
            for n in range(count)
        ]
        for case_name, count in counts.items()
    }
    result_df = plan(spark, write_tables(tmp_path, **tables))
    assert result_df.count() == n_rows and get_max_partition_share(result_df) < 0.3


def test_hot_product_brands_are_spread_across_partitions(huge, tmp_path):
    sale = {"quantity": "2", "invoice_date": "1/1/2024"}
    lines = [{"product_code": "HOT", "brand": f"b{n}", **sale} for n in range(900)]
    lines += [{"product_code": "HOT", **sale}, {"product_code": "BARE", **sale}]
    result_df = steps.brand_from_sales(
        huge, write_tables(tmp_path, invoice_lines=lines)
    )
    expected = [
        ("BARE", None, True, 2),
        *(("HOT", f"b{n}", True, 1802) for n in range(900)),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert get_max_partition_share(result_df) < 0.3


def test_large_single_anchor_bucket_is_spread_across_partitions(huge):
    schema = "id long, bucket long, anchor_length long, is_anchor boolean"
    entries_df = create_df(huge, schema, [(n, 7, 20, n == 0) for n in range(900)])
    large_buckets_df = find_large_buckets(entries_df, bucket_size=32)
    pairs_df = pair_within_buckets(
        entries_df, joins.detect_skew(large_buckets_df, ["bucket"], "id", weight="load")
    )
    assert_same_rows(pairs_df.collect(), [(0, n) for n in range(1, 900)])
    assert (
        not large_buckets_df.first().is_crowded
        and get_max_partition_share(pairs_df) < 0.3
    )


def test_outer_merge_keeps_every_key(huge):
    names_df = create_df(huge, "key long, name string", [(1, "a"), (2, None)])
    flags_df = create_df(huge, "key long, flag boolean", [(2, False), (3, True)])
    merged_df = outer_merge([names_df, flags_df], ["key"])
    assert_same_rows(
        merged_df.collect(), [(1, "a", None), (2, None, False), (3, None, True)]
    )


@pytest.mark.parametrize("groups", [[], ["group"]])
@pytest.mark.parametrize("session", ["spark", "huge"])
def test_running_totals_match_native_window_functions(request, session, groups):
    rng = Random(3)
    rows = [
        (n, rng.choice(["hot"] * 6 + [None] * 3 + ["a", "z"]), rng.randint(-9, 9))
        for n in range(300)
    ]
    df = create_df(
        request.getfixturevalue(session), "id long, group string, value long", rows
    )
    order_by = [F.desc("value"), F.col("id")]
    actual_df = (
        RunningTotals(df, groups, order_by)
        .with_sums(
            {"position": F.lit(1), "so_far": F.col("value")}, totals={"total": "so_far"}
        )
        .with_earlier_max("record", F.col("so_far"))
        .rows()
    )
    ordered_window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = df.select(
        "*",
        F.count("*").over(ordered_window),
        F.sum("value").over(ordered_window).alias("so_far"),
        F.sum("value").over(Window.partitionBy(*groups)),
    ).select(
        "*",
        F.max("so_far").over(ordered_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_running_totals_spread_tied_rows_across_partitions(huge):
    df = huge.range(2000).withColumn("value", F.lit(0))
    ranked_df = (
        RunningTotals(df, [], ["value", "id"]).with_sums({"position": F.lit(1)}).rows()
    )
    assert get_max_partition_share(ranked_df.filter("position = id + 1")) < 0.3
    assert ranked_df.filter("position = id + 1").count() == 2000
