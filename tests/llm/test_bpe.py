from __future__ import annotations

import json
import random
from functools import cache
from hashlib import sha256
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.llm import bpe, queries
from stocklens.llm.bpe import BytePairCodec, BytePairModel
from stocklens.llm.bpe_merges import MergeTable
from stocklens.llm.tokens import resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose, run_sql
from tests.support import assert_same_rows, create_df, get_physical_plan, get_sample_dir

WORD_ENDS, BYTE_LEVEL = FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"a the 's 'S ' . 12 ½ İ ΟΔΟΣ ß é ́ ̣ 한 하 <|endoftext|> <|startoftext|> <|".split(),
    *" \n\t\r\x0b\x1c\x85\xa0 　​\0",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=20
).map("".join)


def load_tokenizer_spec(name):
    return json.loads(resolve_vocabulary_path(None, name).read_bytes())


@cache
def models(name):
    """Return our BPE model and the reference ``tokenizers`` implementation."""
    reference = tokenizers.Tokenizer.from_file(str(resolve_vocabulary_path(None, name)))
    return BytePairModel(load_tokenizer_spec(name)), reference


def assert_matches_reference_tokenizer(name, texts):
    model, reference = models(name)
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert model.decode(ids).to_pylist() == [
        reference.decode(seq, False) for seq in expected
    ]


def reference_bpe_merge(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], i) for i, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, i = min(candidates)
        word = [*word[:i], merges[rank][2], *word[i + 2 :]]
    return word


@pytest.mark.parametrize("seed", range(60))
def test_batched_merge_matches_sequential_merge(seed):
    rng = random.Random(seed)
    alphabet_size = rng.randint(1, 3)
    max_token_length = rng.randint(2, 6)
    sizes, merges = [1] * alphabet_size, []
    for _ in range(rng.randrange(40)):
        pair = rng.randrange(len(sizes)), rng.randrange(len(sizes))
        size = sizes[pair[0]] + sizes[pair[1]]
        if size <= max_token_length and pair not in {m[:2] for m in merges}:
            merges.append((*pair, len(sizes)))
            sizes.append(size)

    def make_symbol_run():
        return [rng.randrange(alphabet_size)] * rng.choice([1, 1, 1, 2, 25])

    words = [
        sum((make_symbol_run() for _ in range(rng.choice([1, 3, 40]))), [])
        for _ in range(12)
    ]
    ids, offsets = MergeTable(merges, max_token_length).merge(
        np.concatenate(words), np.array([*map(len, words)])
    )
    actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert actual == [reference_bpe_merge(word, merges) for word in words]


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=200)
@given(st.lists(st.none() | TEXT_STRATEGY, max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", FILES)
def test_splitting_after_any_character_preserves_tokens(name):
    assert_matches_reference_tokenizer(
        name,
        [f"x{chr(code_point)}  {chr(code_point)}\n\ny" for code_point in range(0x3100)],
    )


@pytest.mark.parametrize("name", FILES)
def test_very_long_words_take_a_bounded_number_of_passes(name):
    words = [
        prose(random.Random(5), 20_000).replace(" ", ""),
        "a" * 100_001,
        "=-" * 30_000,
    ]
    with patch.object(
        MergeTable, "_due_pairs", autospec=True, side_effect=MergeTable._due_pairs
    ) as merge_pass_spy:
        assert_matches_reference_tokenizer(name, words)
    assert merge_pass_spy.call_count < 400


def test_full_cache_does_not_change_results(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_BYTES", 20_000)
    model = BytePairModel(load_tokenizer_spec(WORD_ENDS))
    rng = random.Random(6)
    for texts in (pa.array([prose(rng, 50)]) for _ in range(10)):
        assert model.encode(texts) == models(WORD_ENDS)[0].encode(texts)
    assert 0 < len(model._memo) < 150


@pytest.mark.parametrize("name", FILES)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(name):
    model, reference = models(name)
    rng = random.Random(7)
    sequences = [
        [rng.randrange(rng.choice([300, 52_000])) for _ in range(n)] for n in range(60)
    ]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        reference.decode(ids, False) for ids in sequences
    ]
    assert model.decode(pa.array([None, [None, -1, 0]])).to_pylist() == ["", "!"]


@pytest.mark.parametrize(
    "part, change, fault",
    [
        ("model", {"dropout": 0.1}, "dropout"),
        ("model", {"merges": [["th", "e"], ["t", "h"]]}, "later merge"),
        ("pre_tokenizer", {"type": "Whitespace"}, "byte-level"),
        ("pre_tokenizer", {"add_prefix_space": True}, "white space"),
    ],
)
def test_rejects_unsupported_tokenizer_spec(part, change, fault):
    spec = load_tokenizer_spec(BYTE_LEVEL)
    with pytest.raises(ValueError, match=fault):
        BytePairModel({**spec, part: spec[part] | change})


def test_missing_tokenizer_dir_error_names_the_env_var(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        BytePairCodec(spark)


def test_round_trip_is_lossless_with_edge_case_rows_and_column_name_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(random.Random(8), 400_000),
        "a<|endoftext|>b",
    ]
    schema = (
        "doc_id long, text string, row long, result long, Token_Ids long, decoded long"
    )
    docs_df = create_df(
        spark, schema, [(None, text, i, 1, 2, 3) for i, text in enumerate(texts)]
    )
    codec = BytePairCodec(spark, str(resolve_vocabulary_path(None, BYTE_LEVEL)))
    decoded_df = codec.decode(codec.encode(docs_df))
    assert decoded_df.columns == [
        "doc_id",
        "text",
        "row",
        "result",
        "token_ids",
        "decoded",
    ]
    actual = sorted(decoded_df.select("row", "result", "decoded").collect())
    assert actual == [(i, 1, text or "") for i, text in enumerate(texts)]
    assert codec.round_trip(create_documents_df(spark, [])).collect() == []


def test_token_digests_match_reference_tokenizer(spark):
    data_dir = get_sample_dir("sf0.01")
    reference = models(WORD_ENDS)[1]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    result_df = queries.token_digests(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert plan.count("evaluate(") == 1 and "Exchange" not in plan
    _, docs = run_sql("SELECT doc_id, text FROM documents", data_dir)
    assert_same_rows(result_df.collect(), [build_expected_row(*doc) for doc in docs])
