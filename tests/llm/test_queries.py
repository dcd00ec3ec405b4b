"""Check the built-in jobs against SQL or Python reference results on the sample tables."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocklens.llm import queries, sql
from stocklens.llm.tokens import Tokenizer
from tests.llm.corpus import run_sql
from tests.support import create_arrow_table, assert_same_rows, get_sample_dir

REFERENCE_SQL = {
    queries.benchmark_overlap: sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.nearest_embeddings: sql.NEAREST_EMBEDDINGS_SQL,
    queries.top_collocations: sql.TOP_COLLOCATIONS_SQL,
    queries.benchmark_search: sql.BENCHMARK_SEARCH_SQL,
}


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.01")


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, job):
    result = job(spark, data_dir)
    columns, rows = run_sql(REFERENCE_SQL[job], data_dir)
    assert rows and result.columns == columns
    assert_same_rows(result.collect(), rows)


def test_page_articles_extracts_blocks_from_article_element(spark, data_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, texts))

    _, pages = run_sql("SELECT page_id, url, html FROM pages", data_dir)
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert_same_rows(queries.page_articles(spark, data_dir).collect(), expected)


def test_balanced_shards_colocates_identical_texts(spark, data_dir):
    texts = dict(run_sql("SELECT doc_id, encode(text) FROM documents", data_dir)[1])
    rows = queries.balanced_shards(spark, data_dir).collect()
    assert_same_rows(
        [r[:3] for r in rows],
        [(i, len(t) + 16, zlib.crc32(t)) for i, t in texts.items()],
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    counts = Counter(row.shard for row in rows)
    assert {(r.shard, r.slot) for r in rows} == {
        (s, n) for s in range(40) for n in range(counts[s] or 1)
    }


def test_corpus_languages_covers_documents_and_pages(spark, data_dir):
    _, expected = run_sql(
        "SELECT doc_id, NULL, lang FROM documents "
        "UNION ALL SELECT NULL, page_id, split_part(url, '/', 4) FROM pages",
        data_dir,
    )
    actual = [row[:3] for row in queries.corpus_languages(spark, data_dir).collect()]
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) > 0.98 * len(expected)


def test_balanced_shards_handles_null_empty_and_very_long_texts(spark, tmp_path):
    texts = [None, "", "é" * 2_000_000, *(f"text {n}" for n in range(200))]
    pq.write_table(
        create_arrow_table("doc_id long, text string", enumerate(texts)),
        tmp_path / "documents.parquet",
    )
    null_row, empty_row, long_row, *other_rows = sorted(
        queries.balanced_shards(spark, str(tmp_path)).collect()
    )
    assert null_row[1:5] == empty_row[1:5] and null_row[1:3] == (16, 0)
    assert long_row.size == 4_000_016 and long_row.shard not in {
        row.shard for row in [null_row, *other_rows]
    }


@pytest.mark.parametrize("job", [queries.packed_batches, queries.training_order])
def test_token_jobs_assign_every_token_exactly_once(spark, job):
    data_dir = get_sample_dir("sf0.001")
    doc_ids, texts = zip(*run_sql("SELECT doc_id, text FROM documents", data_dir)[1])
    token_counts = Counter()
    for doc_id, start, n_tokens in sorted(
        job(spark, data_dir).select("doc_id", "token_start", "n_tokens").collect()
    ):
        assert start == token_counts[doc_id]
        token_counts[doc_id] += n_tokens
    assert token_counts == dict(
        zip(doc_ids, map(len, Tokenizer(spark).encode(pa.array(texts))))
    )


def test_deduplicated_lines_removes_only_previously_seen_lines(spark, data_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", data_dir)[1])
    seen = {""}
    n_removed = 0
    rows = sorted(queries.deduplicated_lines(spark, data_dir).collect())
    for row in rows:
        before, after = (
            Counter(text.split("\n")) for text in (texts[row.doc_id], row.text)
        )
        assert set(before) - seen <= set(after) <= {"", *before}
        seen.update(before)
        n_removed += (before - after).total()
    assert len(rows) == len(texts) and n_removed > 0
