from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stocklens.llm.line_chunks import get_original_texts
from stocklens.llm.queries import read_corpus_table
from stocklens.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support import create_arrow_table, create_df

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row long, language long, contaminated long, n_chunks_removed long, kept long"
)


def write_corpus(folder, rows, benchmark_text):
    pq.write_table(create_arrow_table(SCHEMA, rows), folder / "documents.parquet")
    pq.write_table(
        create_arrow_table("item_id long, text string", [(1, benchmark_text)]),
        folder / "benchmark.parquet",
    )
    return str(folder)


@pytest.fixture
def planted(tmp_path):
    rng = random.Random(13)
    benchmark_text = prose(rng, 20)
    story = prose(rng, 300)
    passage = "\n".join(prose(rng, 8) for _ in range(20))
    texts = {
        1: story,
        2: passage,
        3: prose(rng, 100_000),
        4: None,
        5: "1234 ...",
        6: passage,
        7: f"{prose(rng, 200)}\n{passage}",
        8: f"{story} la",
        9: f"{prose(rng, 50)} {benchmark_text}",
    }
    rows = [(i, t, "pt", "web", len(t or ""), 1, 2, 3, 4, 5) for i, t in texts.items()]
    rows += [(10, prose(rng, 30), None, None, None, 1, 2, 3, 4, 5)] * 2
    return write_corpus(tmp_path, rows, benchmark_text), texts


def test_each_stage_removes_only_expected_documents(spark, planted):
    data_dir, texts = planted
    docs = original_df = read_corpus_table(spark, data_dir, "documents")
    remaining_ids = [*texts, 10, 10]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [(4, 5), (6,), (8, 10), (9,)]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        assert docs.dtypes == original_df.dtypes
        assert sorted(row.doc_id for row in docs.collect()) == remaining_ids
    rows = {row.doc_id: row for row in docs.collect()}
    assert all(rows[i].text == texts[i] for i in (1, 2, 3))
    assert rows[7].n_chars == len(rows[7].text) < len(texts[7])
    assert {(row.lang, *row[5:]) for row in rows.values()} == {("pt", 1, 2, 3, 4, 5)}
    batches = corpus_pipeline.pack_batches(spark, docs, data_dir)
    assert {row.doc_id for row in batches.collect()} == set(remaining_ids)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], "item")).collect() == []
    )


def test_removes_near_duplicates_after_line_deduplication(spark, tmp_path):
    rng = random.Random(14)
    lines = [prose(rng, 30) for _ in range(40)]
    footer = [prose(rng, 12) for _ in range(10)]
    edited_prefixes = [
        [f"{line} copy{n}" if i % 3 == n else line for i, line in enumerate(lines[:20])]
        for n in range(3)
    ]
    distinct_docs = [[prose(rng, 30) for _ in range(5)] + footer for _ in range(2)]
    texts = [
        "\n".join(doc)
        for doc in (
            lines,
            *(prefix + lines[20:] for prefix in edited_prefixes),
            *distinct_docs,
        )
    ]
    data_dir = write_corpus(
        tmp_path, [(i, t, "pt", "web", len(t)) for i, t in enumerate(texts)], "item"
    )
    assert {row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()} == {
        0,
        4,
        5,
    }


def test_get_original_texts_matches_only_documents_with_removed_lines(spark):
    originals = [
        (1, "a\nb\nc"),
        (2, "a\nb"),
        (3, "another\ndocument"),
        (4, "a\n\nb"),
        (None, "a\nb"),
    ]
    cleaned = [(1, "a\nc"), (2, "a\nb"), (3, "a"), (4, ""), (None, "a"), (5, "a")]
    dfs = (
        create_df(spark, "doc_id long, text string", rows)
        for rows in (cleaned, originals)
    )
    assert get_original_texts(*dfs).collect() == [(1, "a\nb\nc")]


def test_unlabeled_corpus_raises_instead_of_dropping_all_rows(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(1, "some words", None), (2, "more words", "und")], "item"
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    assert corpus_pipeline.keep_known_languages(spark, docs, data_dir).count() == 2
    with pytest.raises(ValueError, match="language label"):
        corpus_pipeline.run(spark, data_dir)


def test_drops_documents_with_tied_language_scores(spark, tmp_path):
    rows = [(1, "abab cdcd taxi", "de"), (2, "efef ghgh taxi", "fr"), (3, "taxi", None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, SCHEMA, rows), str(tmp_path)
    )
    assert sorted(row[:3] for row in filtered_df.collect()) == rows[:2]


def test_downstream_stages_preserve_null_and_edge_case_texts(spark, tmp_path):
    rows = [(None, None), *enumerate(EDGE_CASE_TEXTS)]
    data_dir = write_corpus(tmp_path, rows, "item")
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(stage(spark, docs, data_dir).collect(), key=str) == sorted(
            docs.collect(), key=str
        )
    assert corpus_pipeline.pack_batches(spark, docs, data_dir).count() == len(rows)
