from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm import collocations
from stocklens.llm.collocations import (
    PATHS_SCHEMA,
    de_bruijn_paths,
    mine_collocations,
    count_phrases,
    build_unary_paths,
)
from stocklens.scratch import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import create_df

SCHEMA = "text string, lang string"


def split_segments(text):
    lowered = (text or "").encode().lower().decode()
    segments = (
        re.findall(r"[^ \t]+", seg) for seg in re.split(r"[.,;:!?\x0A-\x0D]", lowered)
    )
    return [tuple(words) for words in segments if words]


def extract_ngrams(words, n):
    return [words[i : i + n] for i in range(len(words) - n + 1)]


def count_ngrams(texts, max_n):
    sizes = range(1, max_n + 1)
    return Counter(
        ngram
        for t in texts
        for seg in split_segments(t)
        for n in sizes
        for ngram in extract_ngrams(seg, n)
    )


def brute_force_collocations(rows, max_n, min_count, top_k):
    result = []
    for language in {lang or "und" for _, lang in rows}:
        freq = count_ngrams(
            [text for text, lang in rows if (lang or "und") == language], max_n
        )
        n_words = sum(n for phrase, n in freq.items() if len(phrase) == 1)
        candidates = [
            phrase for phrase, n in freq.items() if len(phrase) > 1 and n >= min_count
        ]
        scored = []
        for p in candidates:
            containing_phrases = (
                q
                for q in candidates
                if len(q) > len(p) and p in extract_ngrams(q, len(p))
            )
            if not any(100 * freq[q] >= 80 * freq[p] for q in containing_phrases):
                score, k = min(
                    (2_000_000 * freq[p] // (freq[p[:k]] + freq[p[k:]]), k)
                    for k in range(1, len(p))
                )
                scored.append(
                    (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], n_words, score)
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        result += [(language, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return sorted(result)


def build_graph_paths(texts, max_n=4):
    paths = build_unary_paths(
        pa.array(texts, pa.string()), pa.array(["x"] * len(texts), pa.string()), max_n
    )
    return [
        (row["path"], row["ends_piece"], row["weight"]) for row in paths.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.text("aAb é  \t.\n", max_size=40), max_size=6),
    st.integers(2, 5),
)
def test_paths_contain_each_edge_and_segment_end_once_with_its_weight(texts, max_n):
    segments = [seg for text in texts for seg in split_segments(text)]
    paths = [
        (tuple(path.split(" ")), *rest)
        for path, *rest in build_graph_paths(texts, max_n)
    ]
    edges = [
        (edge, weight)
        for words, _, weight in paths
        for edge in extract_ngrams(words, max_n)
    ]
    ends = [
        (words[1 - max_n :], weight)
        for words, ends_segment, weight in paths
        if ends_segment
    ]
    assert sorted(edges) == sorted(
        Counter(e for seg in segments for e in extract_ngrams(seg, max_n)).items()
    )
    assert sorted(ends) == sorted(Counter(seg[1 - max_n :] for seg in segments).items())


def test_repeated_passage_forms_one_path_until_it_branches():
    assert build_graph_paths(
        ["a b c d e f g"] * 5 + ["A b c d e f h i"] * 2 + ["a b"]
    ) == [
        ("a b c d e f", False, 7),
        ("d e f g", True, 5),
        ("d e f h i", True, 2),
        ("a b", True, 1),
    ]


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus with duplicates, a cycle and a very long segment.

    The vocabulary is small so that it produces tied scores and nested phrases.
    """
    rng = random.Random(21)
    vocabulary = [
        *"a b c é É \U0001f642 Ａ \xa0 x\0y".split(" "),
        "New York",
        "of the new york times",
    ]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".\r\n", "?"]

    def make_text(n):
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(n)
        )

    rows = [
        (make_text(rng.randrange(60)), rng.choice(["en", "en", "pt", None, "und"]))
        for _ in range(150)
    ]
    rows += (
        [(text, "en") for text in EDGE_CASE_TEXTS] * 6
        + [rows[0]] * 20
        + [("ha " * 700, "de")]
    )
    return [*rows, (f"{prose(rng, 130_000)} new york", "en"), ("one two", "rare")]


@pytest.mark.parametrize(
    "longest, min_count, top", [(4, 5, 2000), (2, 6, 7), (5, 8, 7)]
)
def test_collocations_match_brute_force(huge, corpus, longest, min_count, top):
    docs_df = create_df(huge, SCHEMA, corpus).repartition(3)
    result_df = mine_collocations(
        docs_df, longest=longest, min_count=min_count, top=top
    )
    assert sorted(result_df.collect()) == brute_force_collocations(
        corpus, longest, min_count, top
    )


@pytest.mark.parametrize("min_count", [1, 4])
def test_phrase_counts_are_exact_across_multiple_ranges(
    spark, corpus, monkeypatch, min_count
):
    texts = [text for text, _ in corpus[:-2]] + [prose(random.Random(1), 1000)]
    paths_df = de_bruijn_paths(
        create_df(spark, SCHEMA, [(text, "x") for text in texts]).repartition(2)
    )
    monkeypatch.setattr(collocations, "PART_BYTES", 2000)
    with Workspace(spark) as workspace:
        rows = count_phrases(workspace, paths_df, min_count).collect()
    expected = {
        phrase: n for phrase, n in count_ngrams(texts, 4).items() if n >= min_count
    }
    assert {tuple(row.phrase.split(" ")): row.n_phrase for row in rows} == expected


def test_scores_stay_exact_when_products_exceed_64_bits(spark, monkeypatch):
    weight = 10**18 + 1
    paths_df = create_df(
        spark, PATHS_SCHEMA, [("en", "a b", True, weight), ("en", "b", True, 1)]
    )
    monkeypatch.setattr(collocations, "de_bruijn_paths", lambda *_: paths_df)
    assert mine_collocations(paths_df).collect() == [
        ("en", 1, "a b", weight, weight, weight + 1, 2 * weight + 1, 999_999)
    ]


def test_phrase_is_subsumed_at_80_percent_and_extra_columns_are_ignored(spark):
    texts = ["a b c"] * 8 + ["a b"] * 2 + ["d e f"] * 8 + ["d e"] * 3
    docs_df = create_df(
        spark,
        f"{SCHEMA}, path long, weight long",
        [(text, None, 0, 0) for text in texts],
    )
    result_df = mine_collocations(docs_df, min_count=8).orderBy("rank")
    assert [row.phrase for row in result_df.collect()] == ["d e", "a b c", "d e f"]


@pytest.mark.parametrize("rows", [[], [(None, None), ("", "en"), ("...", "en")]])
def test_corpus_without_words_returns_no_phrases(spark, rows):
    assert (
        mine_collocations(create_df(spark, SCHEMA, rows), min_count=1).collect() == []
    )
