"""Tests for fuzzy name matching and connected components against brute-force results."""

from __future__ import annotations

from itertools import combinations, pairwise, product
from random import Random

import pytest

from stocklens.operators.graph import connected_components
from stocklens.operators.similarity import generate_candidate_pairs, find_similar_texts
from stocklens.plans import products
from tests.support import assert_same_rows, create_df, write_tables


def bounded_edit_distance(a: str, b: str, max_edits: int = 2) -> int:
    """Return the edit distance, or ``max_edits + 1`` if it exceeds ``max_edits``."""
    prefix_len = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b or not max_edits:
        return min(len(a) + len(b), max_edits + 1)
    return 1 + min(
        bounded_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def find_similar_pairs(texts: dict) -> list[tuple]:
    pairs = (
        (a, b, bounded_edit_distance(texts[a], texts[b]))
        for a, b in combinations(sorted(texts), 2)
    )
    return [pair for pair in pairs if pair[2] <= 2]


def mutate(rng: Random, text: str) -> str:
    for _ in range(rng.randint(1, 3)):
        pos = rng.randint(0, len(text))
        inserted = rng.choice(["", "a", "é", "\U0001f9ea"])
        n_removed = rng.randint(0, 1)
        text = text[:pos] + inserted + text[pos + n_removed :]
    return text


@pytest.mark.parametrize("bucket_size", [1, 32])
def test_find_similar_texts_matches_brute_force(spark, bucket_size):
    rng = Random(5)
    long_text = "".join(map(str, range(60)))
    base_texts = ["luva de latex m cx 100 ref ab12", "aaaaaaaaaaaa", "gaze", long_text]
    variants = {mutate(rng, text) for text in base_texts for _ in range(45)}
    short_texts = {
        "".join(letters) for n in range(1, 5) for letters in product("ab", repeat=n)
    }
    texts = dict(enumerate(sorted({*base_texts, *variants, *short_texts} - {""})))
    result_df = find_similar_texts(
        create_df(spark, "id long, text string", texts.items()), bucket_size
    )
    assert_same_rows(
        result_df.select("id_a", "id_b", "distance").collect(),
        find_similar_pairs(texts),
    )


def test_candidate_count_is_bounded_for_names_with_long_common_prefix(spark):
    rng = Random(7)
    suffixes = {
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(1500)
    }
    texts = enumerate(
        f"luva de procedimento ref {suffix}" for suffix in sorted(suffixes)
    )
    candidates_df = generate_candidate_pairs(
        create_df(spark, "id long, text string", texts), bucket_size=8
    )
    assert candidates_df.count() < 10 * len(suffixes)


def test_product_variant_pairs_are_pruned_within_small_buckets(spark):
    rng = Random(11)

    def random_word(length: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=length))

    product_families = [random_word(30) for _ in range(20)]
    names = {
        f"{name} ref {random_word(5)}" for name in product_families for _ in range(25)
    }
    texts = dict(
        enumerate(sorted(names | {mutate(rng, name) for name in sorted(names)[::10]}))
    )
    candidates = generate_candidate_pairs(
        create_df(spark, "id long, text string", texts.items()), 32
    ).collect()
    similar_pairs = {pair[:2] for pair in find_similar_pairs(texts)}
    assert len(similar_pairs) > 20 and similar_pairs <= set(map(tuple, candidates))
    assert len(candidates) < len(texts)


def test_similar_product_names_pairs_codes_by_their_first_name(huge, tmp_path):
    long_name = "nome longo " * 300
    names = {f"SAME{n}": "Luva Azul" for n in range(9)} | {
        f"NEAR{n}": "luva azu" for n in range(5)
    }
    names |= {
        "PADDED": "\tLUVA \xa0azul ",
        "FAR": "luva verde",
        "BLANK": " ",
        "NULL": None,
    }
    names |= {
        "L1": long_name + "ab",
        "L2": "x" + long_name + "a",
        "L3": long_name + "xyz",
    }
    stock = [
        {"product_code": code, "product_name": name} for code, name in names.items()
    ]
    stock.append({"product_code": " far", "product_name": "Luva Azul"})
    result_df = products.similar_product_names(
        huge, write_tables(tmp_path, stock_levels=stock)
    )
    normalized_names = {
        c: " ".join(n.lower().split()) for c, n in names.items() if n and n.strip()
    }
    assert_same_rows(result_df.collect(), find_similar_pairs(normalized_names))


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = Random(9).sample(range(150), 150)
    star = list(range(200, 260))
    cycle = [303, 301, 302, 300]
    edges = [
        *pairwise(chain),
        *((230, node) for node in star),
        *pairwise([*cycle, 303]),
    ]
    roots_df = connected_components(
        create_df(spark, "a long, b long", edges + edges[:5])
    )
    expected = [
        (n, min(nodes))
        for nodes in (chain, star, cycle)
        for n in nodes
        if n != min(nodes)
    ]
    assert_same_rows(roots_df.collect(), expected)
