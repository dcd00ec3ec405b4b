from __future__ import annotations

import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import Broadcast

from stocklens import scratch
from stocklens.llm import arrays
from stocklens.llm.decontamination import (
    WORD_NORMALIZATION_TABLE,
    BenchmarkMatcher,
    drop_contaminated,
    find_contamination,
)
from stocklens.operators import joins
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df, get_physical_plan

WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXT_STRATEGY = st.text("aAbé ,\n", max_size=40)


def brute_force_overlap(text, items, window):
    matches = list(WORD_PATTERN.finditer((text or "").encode().lower()))
    words = [m[0] for m in matches]
    hits = set()
    ids = set()
    for item_id, item in items:
        item_words = WORD_PATTERN.findall(item.encode().lower())
        n = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hits.update(m.start() for m in matches[start : start + n])
                ids.add(str(item_id))
    return {"n_words": len(words), "hit_offsets": sorted(hits), "item_ids": sorted(ids)}


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.none() | TEXT_STRATEGY, max_size=12),
    st.lists(TEXT_STRATEGY, max_size=5),
    st.integers(1, 7),
)
def test_search_matches_brute_force(texts, items, window):
    items = [(str(i % 3), item) for i, item in enumerate(items)]
    actual = BenchmarkMatcher(items, window).search(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [
        brute_force_overlap(text, items, window) for text in texts
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        arrays, "_word_hashes", lambda data, starts, n: n.astype(np.uint64)
    )
    actual = BenchmarkMatcher([("1", "cat dog")], 10).search(
        pa.array(["cow pig", "cat dog"])
    )
    assert actual.field("item_ids").to_pylist() == [[], ["1"]]


def test_shifts_skip_most_positions_in_clean_text(monkeypatch):
    rng = random.Random(1)
    (table,) = BenchmarkMatcher(
        [(str(i), prose(rng, 40)) for i in range(50)], 10
    )._tables
    visited, lookup = [], table._block_slots
    monkeypatch.setattr(
        table, "_block_slots", lambda h, pos: visited.extend(pos) or lookup(h, pos)
    )
    table.stops(
        arrays.split_words(
            pa.array([prose(rng, 8000)]), WORD_NORMALIZATION_TABLE
        ).hashes
    )
    assert len(visited) < 8000 / 6


def test_pass_count_does_not_change_results_for_edge_case_and_long_texts(spark):
    rng = random.Random(2)
    items = [
        (i, prose(rng, n)) for i, n in zip((9, 10, 100, 2, 2), (30, 10, 4, 25, 12))
    ]
    nine_words = " ".join(items[0][1].split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        nine_words,
        f"{prose(rng, 200_000)} {items[1][1]}",
        " -- ".join(text.replace("a", "A").replace(" ", ",\n") for _, text in items),
    ]
    benchmark_df = create_df(
        spark, "item_id long, text string", [*items, items[0], (5, None), (6, "?")]
    )
    expected = [brute_force_overlap(text, items, 10) for text in texts]
    assert (
        expected[-1]["item_ids"] == ["10", "100", "2", "9"]
        and not expected[-3]["item_ids"]
    )
    for bytes_per_pass in (1 << 20, 1500):
        result_df = find_contamination(
            create_documents_df(spark, texts), benchmark_df, "text", 10, bytes_per_pass
        )
        rows = sorted(result_df.drop("text").collect())
        assert [{name: row[name] for name in expected[0]} for row in rows] == expected
        assert [row.contaminated for row in rows] == [
            bool(e["item_ids"]) for e in expected
        ]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_multi_pass_search_persists_no_text_and_destroys_broadcasts(
    huge, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [(1, "red fox"), (2, "old owl"), (3, "shy cat")]
    texts = ["red fox, shy cat, old owl"] * 20 + [
        "an old owl",
        "shy cat",
        "clean",
        None,
    ]
    benchmark_df = create_df(huge, "item_id long, text string", items)
    with (
        patch.object(scratch, "write_table", wraps=scratch.write_table) as write_spy,
        patch.object(
            Broadcast, "destroy", autospec=True, side_effect=Broadcast.destroy
        ) as destroy_spy,
    ):
        result_df = find_contamination(
            create_documents_df(huge, texts), benchmark_df, bytes_per_pass=1
        )
    written_cols = {
        name for call in write_spy.call_args_list for name in call.args[0].columns
    }
    assert (
        written_cols == {"digest", "hit_offsets", "item_ids", "n_rows"}
        and destroy_spy.call_count == 2
    )
    expected = [
        (i, *brute_force_overlap(text, items, 10).values())
        for i, text in enumerate(texts)
    ]
    assert (
        sorted(
            result_df.select("doc_id", "n_words", "hit_offsets", "item_ids").collect()
        )
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    schema = "doc_id long, text string, Contaminated string, row long, found long"
    rows = [(1, "red fox", "x", 1, 2)] * 2 + [(None, "blue fox", "y", 3, 4)] * 2
    docs_df = create_df(spark, schema, rows)
    benchmark_df = create_df(spark, "item_id long, text string", [(None, "red fox")])
    result_df = find_contamination(docs_df, benchmark_df)
    assert sorted(result_df.select("contaminated", "item_ids", "row").collect()) == (
        [(False, [], 3)] * 2 + [(True, [""], 1)] * 2
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and clean_df.collect() == rows[2:]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_empty_tables(spark):
    benchmark_df = create_df(spark, "item_id long, text string", [(1, "a b")])
    assert (
        find_contamination(create_documents_df(spark, []), benchmark_df).collect() == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, ["a b"]), benchmark_df.limit(0)
        ).count()
        == 1
    )
