from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stocklens.llm.language import (
    declared_language,
    identify_languages,
    train_text_model,
)
from stocklens.llm.queries import read_corpus_table
from stocklens.operators import joins
from tests.support import create_df, get_sample_dir

# Two synthetic languages that share only the word "taxi".
GERMAN = "abab cdcd taxi"
FRENCH = "efef ghgh taxi"
SCHEMA = "id long, text string, url string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (GERMAN, "de"),
        (FRENCH, "FR-ca"),
        (None, "de"),
        ("zzz", None),
        ("zzz", "und"),
    ]
    return train_text_model(create_df(spark, "text string, lang string", rows))


def identify(df, model):
    return identify_languages(df, model, F.col("text"), F.col("url"), F.col("declared"))


def test_identifies_language_of_held_out_documents(spark):
    docs_df = read_corpus_table(spark, get_sample_dir("sf0.01"), "documents")
    model = train_text_model(
        docs_df.filter("xxhash64(text) % 2 = 0"), texts_per_language=60
    )
    holdout_df = docs_df.filter("xxhash64(text) % 2 != 0")
    result_df = identify_languages(
        holdout_df, model, F.col("text"), F.col("source"), F.lit(None)
    )
    is_correct = (F.col("language") == F.col("lang")) & F.col("accepted")
    assert result_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_url_and_declared_language_resolve_ambiguous_text(
    huge, model, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    background_texts = {
        "http://de.shop.example/": GERMAN,
        "http://fr.shop.example/": FRENCH,
        "http://a.haus.co.zz/": GERMAN,
        "http://a.maison.co.zz/": FRENCH,
        "http://one.xd/": GERMAN,
        "http://one.xf/": FRENCH,
    }
    cases = [
        ("taxi", "HTTPS://user@DE.shop.example:80/a", None, "de"),
        ("taxi", "fr.shop.example", None, "fr"),
        ("taxi", "http://new.haus.co.zz/", None, "de"),
        ("taxi", "http://new.maison.co.zz/", None, "fr"),
        ("taxi", "http://two.xd/", None, "de"),
        ("taxi", "http://two.xf/", "tlh", "fr"),
        ("taxi", "http://only.at/", None, "de"),
        ("taxi", "http://only.fr/", None, "fr"),
        ("taxi", None, "de-CH", "de"),
        ("taxi", None, " FR", "fr"),
        ("abab " * 300_000, "http://fr.shop.example/", "fr", "de"),
        (f"{GERMAN} {'efef ' * 40}", "http://de.shop.example/", "de", "fr"),
    ]
    rows = [(i, *case[:3]) for i, case in enumerate(cases)]
    rows += [(None, text, url, None) for url, text in background_texts.items()] * 40
    actual = identify(create_df(huge, SCHEMA, rows), model).collect()
    assert len(actual) == len(rows) and all(row.accepted for row in actual)
    predictions = sorted((row.id, row.language) for row in actual if row.id is not None)
    assert predictions == [(i, case[3]) for i, case in enumerate(cases)]


def test_posteriors_match_row_by_row_reference(spark, model):
    rng = random.Random(1)
    labels = ["de", "fr", "und"]
    hosts = [
        f"{subdomain}.{domain}.{tld}"
        for subdomain in ("www", "blog")
        for domain in ("haus", "maison")
        for tld in ("at", "fr", "xx")
    ]
    texts = [
        rng.choice(["taxi", "ab taxi", "ef", "cd gh q", GERMAN, FRENCH, "qq"])
        for _ in range(80)
    ]
    rows = [
        (i, text, rng.choice(hosts), rng.choice(["de", "fr", None]))
        for i, text in enumerate(texts)
    ]
    likelihoods = np.array(model.likelihoods(pa.array(texts)).to_pylist())
    declared_likelihoods = [
        likelihoods[i, labels.index(declared)] for i, _, _, declared in rows if declared
    ]
    reliability = (sum(declared_likelihoods) + 9) / (len(declared_likelihoods) + 10)
    domain_paths = [(*host.split(".")[::-1], i) for i, _, host, _ in rows]

    def compute_posterior(i):
        prior = np.full(3, 1 / 3)
        row_path = domain_paths[i]
        declared = rows[i][3]
        for depth in range(4):
            sibling_mask = [
                p[:depth] == row_path[:depth] and p[depth] != row_path[depth]
                for p in domain_paths
            ]
            prior = likelihoods[sibling_mask].sum(axis=0) + 10 * prior
            if depth == 0:
                prior *= [
                    4 if label == {"at": "de"}.get(row_path[0], row_path[0]) else 1
                    for label in labels
                ]
            prior /= prior.sum()
        weights = (
            likelihoods[i]
            * prior
            * [reliability if x == declared else (1 - reliability) / 2 for x in labels]
        )
        return labels[weights.argmax()], pytest.approx(weights.max() / weights.sum())

    input_cols = map(F.col, ("text", "url", "declared"))
    result_df = identify_languages(
        create_df(spark, SCHEMA, rows), model, *input_cols, keep=["id"]
    )
    assert [row[1:3] for row in sorted(result_df.collect())] == [
        compute_posterior(i) for i in range(len(rows))
    ]


def test_tie_resolves_to_first_language_code_and_is_rejected(spark, model):
    (row,) = identify(
        create_df(spark, SCHEMA, [(1, "taxi", None, None)]), model
    ).collect()
    assert (row.language, row.accepted) == ("de", False)
    assert row.confidence == pytest.approx(0.5, abs=0.01)


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [None, "", "12 ... 34", "это совсем другой язык"]
    input_df = create_df(
        spark, SCHEMA, [(i, text, "a.de", "de") for i, text in enumerate(texts)]
    )
    colliding_df = input_df.selectExpr(
        "*", "1 AS language", "2 AS host", "3 AS `a.b`", "4 AS row"
    )
    actual = sorted(identify(colliding_df, model).collect())
    assert {(row.language, row.accepted, *row[5:8]) for row in actual} == {
        ("und", False, 2, 3, 4)
    }
    assert [row.confidence > 0 for row in actual] == [False, False, False, True]


def test_empty_tables(spark, model):
    input_df = create_df(spark, SCHEMA, [(1, "taxi", None, None)])
    untrained_model = train_text_model(input_df.limit(0), label_column="declared")
    assert [row.language for row in identify(input_df, untrained_model).collect()] == [
        "und"
    ]
    assert identify(input_df.limit(0), model).collect() == []


def test_declared_language_is_read_from_markup(spark):
    language_by_html = {
        '<!doctype html><HTML class=x LANG="pt-BR"><p lang="en">': "pt",
        "<html xml:lang='de'>": "de",
        '<html><meta http-equiv="Content-Language" content="fr">': "fr",
        '<html data-lang="es"><p lang="en">': None,
        None: None,
    }
    pages_df = create_df(spark, "html string", [(html,) for html in language_by_html])
    assert (
        dict(pages_df.select("html", declared_language(F.col("html"))).collect())
        == language_by_html
    )
