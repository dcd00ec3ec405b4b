from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from stocklens.llm import near_duplicates
from stocklens.llm.minhash import MinHash
from stocklens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from stocklens.scratch import Workspace
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df
from tests.task_log import logged_tasks


def brute_force_duplicate_groups(texts, width, threshold):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width + 1, 1)) if w}
        for w in tokenized
    ]
    roots = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(i, len(sets[i]), root, root == i) for i, root in enumerate(roots)]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    """Return texts with a near-duplicate cluster, isolated pairs, a chain and a shared passage."""
    rng = random.Random(3)
    original = prose(rng, 150)
    passage = prose(rng, 60)
    chain = [prose(rng, 120)]
    outliers = [apply_random_edits(rng, original, 7) for _ in range(20)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    long_text = prose(rng, 150_000)
    texts = [
        *(apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(80)),
        *outliers,
        *(apply_random_edits(rng, text, 1) for text in outliers),
        *(f"{passage} {prose(rng, 25)}" for _ in range(40)),
        *chain,
        *(EDGE_CASE_TEXTS + ["One two", "one\tTWO", "two one", "É", "é"]) * 2,
        long_text,
        f"{long_text[:200_000]} {prose(rng, 5)}",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "width, threshold, cell_bytes", [(3, 0.85, 60_000), (5, 0.8, 4 << 20)]
)
def test_clusters_match_brute_force(spark, tangled, width, threshold, cell_bytes):
    minhash = MinHash(width, threshold)
    result_df = cluster_near_duplicates(
        create_documents_df(spark, tangled), minhash, cell_bytes=cell_bytes
    )
    assert sorted(result_df.collect()) == brute_force_duplicate_groups(
        tangled, width, threshold
    )


def test_shuffle_size_scales_linearly_for_templated_documents(spark, tmp_path):
    rng = random.Random(5)
    minhash = MinHash(3, 0.85)
    shuffle_bytes_per_doc = []
    template = prose(rng, 200)
    texts = [apply_random_edits(rng, template, 5) for _ in range(12_000)]
    for n_docs in (12_000, 4000):
        with logged_tasks(spark, tmp_path) as tasks:
            result_df = cluster_near_duplicates(
                create_documents_df(spark, texts[:n_docs]), minhash
            )
        shuffle_bytes_per_doc.append(
            sum(task.bytes_shuffled for task in tasks) / n_docs
        )
    assert shuffle_bytes_per_doc[0] < 1.2 * shuffle_bytes_per_doc[1]

    sets = minhash.sets(pa.array(texts[:4000]))
    sizes = np.array([len(s) for s in sets])
    roots = np.arange(4000)
    shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    incidence_matrix = np.array(
        [np.isin(shingles[doc_freqs > 1], s, assume_unique=True) for s in sets],
        np.float32,
    )
    intersection_sizes = (incidence_matrix @ incidence_matrix.T).astype(int)
    for pair in np.argwhere(
        100 * intersection_sizes >= 85 * (sizes + sizes[:, None] - intersection_sizes)
    ):
        roots[roots == roots[pair].max()] = roots[pair].min()
    assert 2000 < len(set(roots)) < 3990
    assert [row.component_id for row in sorted(result_df.collect())] == roots.tolist()


@pytest.mark.parametrize("seed", range(20))
def test_merge_by_differences_matches_full_set_merge_for_any_base_set(seed):
    rng = np.random.default_rng(seed)
    minhash = MinHash(1, 0.75)
    base_set, *sets = (
        np.flatnonzero(rng.random(14) < rng.uniform(0.5, 0.9)) for _ in range(25)
    )
    differences = [np.setxor1d(shingle_set, base_set) for shingle_set in sets]
    excess = minhash.excess(
        *(np.array([len(s) for s in arrays]) for arrays in (sets, differences))
    )
    labels = rng.integers(60, size=len(sets))
    actual = minhash.merge_by_differences(pa.array(differences), excess, labels)
    assert actual.tolist() == minhash.merge_classes(sets, labels).tolist()


def test_jaccard_threshold_is_exact():
    words = [f"w{i}" for i in range(100)]
    minhash = MinHash(1, 0.85)
    sets = minhash.sets(
        pa.array([" ".join(w) for w in (words, words[:85], words[16:])])
    )
    assert minhash.merge_classes(sets, np.arange(3)).tolist() == [0, 0, 2]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    minhash, match_rates = MinHash(1), []
    for trial in range(30):
        words = [f"{trial}-{i}" for i in range(size * 4 // 3)]
        texts = pa.array([" ".join(words[:size]), " ".join(words[-size:])])
        left_signature, right_signature = minhash.minima(minhash.sets(texts))
        assert left_signature.all() and right_signature.all()
        match_rates.append((left_signature == right_signature).mean())
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.03)


def test_bucket_yields_one_edge_per_member(huge):
    distinct_df = huge.range(500).selectExpr(
        "id AS first", "1 AS weight", "array(7, 9 + id) buckets"
    )
    with Workspace(huge) as workspace:
        edges = (
            near_duplicates.build_star_edges(workspace, distinct_df)
            .select("hub", "id")
            .collect()
        )
    assert sorted(edges) == [(0, i) for i in range(500)]


def test_candidate_filter_excludes_texts_that_only_share_a_passage(spark):
    rng = random.Random(4)
    passage = prose(rng, 60)
    texts = [f"{passage} {prose(rng, 40)}" for _ in range(60)]
    docs_df = (
        create_documents_df(spark, [*texts, f"{texts[0]} end"])
        .toDF("id", "text")
        .repartition(3)
    )
    with Workspace(spark) as workspace:
        candidates_df = near_duplicates._filter_candidate_texts(
            workspace, docs_df, docs_df, MinHash(), 10_000
        )
        assert sorted(row.id for row in candidates_df.collect()) == [0, 60]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(huge):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "c"),
        (None, "c"),
        (4, None),
        (5, None),
    ]
    rows = [(*row, 0, 0, False) for row in rows]
    docs_df = create_df(
        huge, "doc_id long, text string, id long, root long, kept boolean", rows
    )
    result_df = drop_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        rows[i] for i in (0, 6, 7, 5)
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_keeps_one_row_for_document_ingested_multiple_times(spark):
    schema = "doc_id long, text string, row long"
    duplicates = [
        (1, "a b", 9),
        (1, "a b", 3),
        (2, "A B", 0),
        (2, "A B", 0),
        (3, None, 0),
    ]
    expected = [
        (1, "a b", 3),
        (1, "c", 0),
        (3, None, 0),
        (4, "d", 0),
        (None, "e", 0),
        (None, "e", 0),
    ]
    result_df = drop_near_duplicates(create_df(spark, schema, duplicates + expected))
    assert sorted(map(tuple, result_df.collect()), key=str) == expected
