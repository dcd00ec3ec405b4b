from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocklens.llm.line_chunks import chunk_ranges, remove_repeated_chunks
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df
from tests.task_log import logged_tasks


def make_multiline_text(rng, n_lines):
    return "\n".join(prose(rng, 4) for _ in range(n_lines))


def split_chunks(text):
    lines = text.encode().split(b"\n")
    return [lines[start:end] for start, end in chunk_ranges(lines)]


def reference_deduplicate_chunks(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed_indices, n_removed = (text or "").encode().split(b"\n"), set(), 0
        for start, end in chunk_ranges(lines):
            if (chunk := tuple(lines[start:end])) in seen:
                removed_indices.update(range(start, end))
                n_removed += 1
            seen.add(chunk)
        remaining = b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and remaining.decode(), n_removed, len(
            (text or "").encode()
        ) - len(remaining)


@given(
    st.lists(st.sampled_from([b"", b"a", b"b", b"c", b"d"]), min_size=2, max_size=30)
)
def test_chunks_cover_each_line_once_per_pass_and_have_at_least_two_nonblank_lines(
    lines,
):
    ranges = chunk_ranges(lines)
    assert all(sum(map(bool, lines[start:end])) >= 2 for start, end in ranges)
    coverage_counts = {
        sum(start <= i < end for start, end in ranges) for i in range(len(lines))
    }
    assert coverage_counts <= ({1, 2} if sum(map(bool, lines)) >= 2 else {0})


def test_chunk_boundaries_are_shift_resistant():
    rng = random.Random(5)
    passage = make_multiline_text(rng, 90)
    original_chunks = split_chunks(passage)
    for n_prefix_lines in range(1, 8):
        shifted_chunks = split_chunks(
            f"{make_multiline_text(rng, n_prefix_lines)}\n{passage}\n{make_multiline_text(rng, 3)}"
        )
        assert (
            all(chunk in shifted_chunks for chunk in original_chunks[4:-2])
            and len(original_chunks) > 40
        )


@pytest.mark.parametrize("fingerprint_bits", [63, 2])
def test_matches_sequential_reference_despite_fingerprint_collisions(
    huge, fingerprint_bits
):
    rng = random.Random(6)
    passage = make_multiline_text(rng, 20)
    other_passage = make_multiline_text(rng, 15)
    texts = [
        *(
            f"{make_multiline_text(rng, n)}\n{passage}\n{make_multiline_text(rng, 9 - n)}"
            for n in range(10)
        ),
        *[
            passage,
            "one line",
            "one line\n\n\n",
            "\na\r\nb\n",
            f"{other_passage}\n\n{other_passage}",
        ]
        * 2,
        *EDGE_CASE_TEXTS * 2,
        f"{prose(rng, 200_000)}\n{make_multiline_text(rng, 300)}\n{passage}",
    ]
    result_df = remove_repeated_chunks(
        create_documents_df(huge, texts), fingerprint_bits=fingerprint_bits
    )
    rows = sorted(map(tuple, result_df.collect()))
    assert rows == list(reference_deduplicate_chunks(texts))
    assert rows[0][1] == texts[0] and rows[15][1] == "" and rows[16][1] == "one line"
    assert all(row[2] > 2 for row in [*rows[1:10], rows[14], rows[-1]])


def test_blank_lines_between_paragraphs_do_not_prevent_deduplication(spark):
    rng = random.Random(7)
    passage, prefix = (
        make_multiline_text(rng, n).replace("\n", "\n\n") for n in (60, 5)
    )
    result_df = remove_repeated_chunks(
        create_documents_df(spark, [passage, passage, f"{prefix}\n\n{passage}"])
    )
    original, duplicate, partial_duplicate = (
        row.text for row in sorted(result_df.collect())
    )
    assert (original, duplicate) == (passage, "")
    assert (
        partial_duplicate.startswith(prefix)
        and len(partial_duplicate) < len(prefix) + len(passage) / 10
    )


def test_removes_single_duplicate_line_only_if_over_fifty_words(spark):
    rng = random.Random(8)
    long, short = prose(rng, 51), prose(rng, 50)
    texts = [
        f"{make_multiline_text(rng, 3)}\n{line}\n{make_multiline_text(rng, 3)}"
        for line in (long, long, short, short)
    ]
    result_df = remove_repeated_chunks(create_documents_df(spark, [*texts, long]))
    expected = [texts[0], texts[1].replace(f"{long}\n", ""), *texts[2:], ""]
    assert [row.text for row in sorted(result_df.collect())] == expected


def test_overlapping_chunks_preserve_first_occurrences(spark):
    rng = random.Random(9)
    shared_lines = [*(prose(rng, n_words) for n_words in (3, 3, 3, 3, 60, 60)), ""]
    line_pools = ([*shared_lines, f"only in {i}"] for i in range(200))
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 12))) for pool in line_pools]
    rows = sorted(
        map(tuple, remove_repeated_chunks(create_documents_df(spark, texts)).collect())
    )
    assert rows == list(reference_deduplicate_chunks(texts))
    seen = {""}
    for text, (_, remaining, _, _) in zip(texts, rows):
        assert set(text.split("\n")) - seen <= set(remaining.split("\n"))
        seen.update(text.split("\n"))


@pytest.mark.parametrize("columns", [["*"], ["text"]])
def test_texts_are_shuffled_once_regardless_of_selected_columns(
    spark, tmp_path, columns
):
    rng = random.Random(10)
    texts = ["\n".join(rng.randbytes(1000).hex() for _ in range(6)) for _ in range(200)]
    create_documents_df(spark, [*texts, *texts[:10]]).write.parquet(
        source_path := str(tmp_path / "documents")
    )
    with logged_tasks(spark, tmp_path) as tasks:
        actual = (
            remove_repeated_chunks(spark.read.parquet(source_path))
            .select(*columns)
            .collect()
        )
    assert Counter(row.text for row in actual) == Counter([*texts, *[""] * 10])
    assert 0.9 < sum(task.bytes_shuffled for task in tasks) / sum(map(len, texts)) < 1.5


def test_frequent_passage_is_kept_only_at_first_occurrence(huge):
    rng = random.Random(11)
    passage = make_multiline_text(rng, 6)
    texts = [passage if n % 3 == 2 else make_multiline_text(rng, 3) for n in range(900)]
    rows = sorted(
        map(tuple, remove_repeated_chunks(create_documents_df(huge, texts)).collect())
    )
    assert rows == list(reference_deduplicate_chunks(texts))
    assert [text for _, text, _, _ in rows[2::3]] == [passage, *[""] * 299]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    schema = (
        "doc_id long, text string, spans long, document long, n_chunks_removed string"
    )
    rows = [(1, "a\nb"), (1, "a\nb"), (2, "a\nb"), (2, "c\nd"), (None, "c\nd")]
    docs_df = create_df(
        spark, schema, [(*row, i, 0, "x") for i, row in enumerate(rows)]
    )
    result_df = remove_repeated_chunks(docs_df)
    assert sorted(result_df.select("spans", "text", "n_chunks_removed").collect()) == [
        (0, "a\nb", 0),
        (1, "a\nb", 0),
        (2, "", 1),
        (3, "", 1),
        (4, "c\nd", 0),
    ]


def test_empty_table(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []
