from __future__ import annotations

import hashlib
import random
import struct
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocklens.filesystem import FileSystem
from stocklens.llm.token_shards import TokenShards, permute, write_token_shards
from stocklens.llm.tokens import Tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, prose
from tests.support import create_df, stopping_once

RNG = random.Random(10)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    prose(RNG, 9000),
    *(prose(RNG, n) for n in range(80)),
]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer(spark)


@pytest.fixture(scope="module")
def shards(spark, tokenizer, tmp_path_factory):
    folder = f"file:{tmp_path_factory.mktemp('token shards')}"
    write_token_shards(
        create_documents_df(spark, TEXTS), tokenizer, folder, "key", n_waves=2, **LAYOUT
    )
    return TokenShards.open(folder)


def read_all_sequences(shards, start=0):
    return np.vstack([ids for _, ids in shards.blocks(start)])


@settings(deadline=None)
@given(st.integers(1, 3000), st.text(max_size=5))
def test_permute_assigns_unique_slots(size, key):
    assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutation_is_pseudorandom_and_key_dependent():
    indexes = np.arange(20_000)
    slots_a, slots_b = (permute(indexes, 3 * 10**12, key) for key in "ab")
    assert (
        abs(
            np.corrcoef([indexes, slots_a, slots_b, np.roll(slots_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_encodes_very_long_texts_without_truncation(tokenizer):
    texts = [prose(RNG, 60_000), " " * 3_000_000 + "end"]
    prose_ids, whitespace_ids = (
        ids.tolist() for ids in tokenizer.encode(pa.array(texts))
    )
    assert prose_ids[:-1] == tokenizer._encoding.value.encode_ordinary(texts[0])
    assert tokenizer.decode(whitespace_ids) == texts[1]


def test_long_text_without_spaces_matches_unchunked_encoding(tokenizer):
    parts = [
        "日本語のテキスト",
        "。",
        "、「",
        "it's",
        "'",
        "'ll",
        "123",
        "²",
        "...",
        "\n\n",
        "word",
    ]
    for seed in range(5):
        text = "".join(random.Random(seed).choices(parts, k=110_000))
        (ids,) = tokenizer.encode(pa.array([text]))
        assert len(text) > 300_000
        assert ids[:-1].tolist() == tokenizer._encoding.value.encode_ordinary(text)


def reference_permute_index(index, size, key):
    """Apply the Feistel permutation to a single index using Python integers."""
    half_bits = next(bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, 2**half_bits)
        for round_key in struct.unpack_from(
            "<6Q", hashlib.sha512(key.encode()).digest()
        ):
            mixed = (right + round_key) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % 2**half_bits
        if (index := left * 2**half_bits + right) < size:
            return index


def test_shard_files_match_reference_byte_for_byte(spark, tokenizer, shards):
    hashed_df = create_documents_df(spark, TEXTS).selectExpr(
        "shiftrightunsigned(xxhash64(doc_id, text), 32)", "*"
    )
    encode = tokenizer._encoding.value.encode_ordinary
    eot_id = tokenizer.end_of_text
    stream = [
        token
        for row in sorted(hashed_df.collect())
        for token in [*encode(row.text or ""), eot_id]
    ]
    stream += [eot_id] * (-len(stream) % 64)
    sequences = [
        struct.pack("<64H", *stream[i : i + 64]) for i in range(0, len(stream), 64)
    ]
    order = sorted(
        range(len(sequences)),
        key=lambda n: reference_permute_index(n, len(sequences), "key"),
    )
    expected = [
        b"".join(sequences[n] for n in order[i : i + 100])
        for i in range(0, len(order), 100)
    ]
    files = sorted(Path(shards.folder.removeprefix("file:")).glob("*.bin"))
    assert order != sorted(order) and [path.read_bytes() for path in files] == expected


def test_texts_round_trip_through_shard_files(spark, tokenizer, shards):
    folder = Path(shards.folder.removeprefix("file:"))
    shard_contents = [path.read_bytes() for path in sorted(folder.glob("*.bin"))]
    assert {len(content) for content in shard_contents[:-1]} == {100 * 64 * 2}
    assert sum(map(len, shard_contents)) == shards.n_sequences * shards.stride
    tokens_by_doc = defaultdict(list)
    for row in sorted(shards.index(spark).collect()):
        assert row.token_start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += np.frombuffer(
            shard_contents[row.shard], "<u2", row.n_tokens, row.byte_offset
        ).tolist()
    assert [tokenizer.decode(ids) for ids in tokens_by_doc.values()] == [
        text or "" for text in TEXTS
    ]
    assert all(
        ids.index(tokenizer.end_of_text) == len(ids) - 1
        for ids in tokens_by_doc.values()
    )


def test_reading_resumes_at_any_slot(spark, shards):
    all_sequences = read_all_sequences(shards)
    assert (read_all_sequences(shards, 237) == all_sequences[237:]).all()
    expected = list(enumerate(all_sequences.tolist()))[150:]
    assert sorted(shards.sequences(spark, 150).collect()) == expected
    assert shards.sequences(spark, 10**6).collect() == []


def test_shards_are_independent_of_partitioning(huge, tokenizer, shards, tmp_path):
    docs = create_documents_df(huge, TEXTS).repartition(3)
    rebuilt_shards = write_token_shards(
        docs, tokenizer, str(tmp_path), "key", n_waves=1, **LAYOUT
    )
    assert (read_all_sequences(rebuilt_shards) == read_all_sequences(shards)).all()


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(
    spark, tokenizer, tmp_path
):
    rows = [(1, "a", 0, 0), (1, "a", 0, 0), (None, "b", 0, 0)]
    docs = create_df(spark, "doc_id long, text string, slot long, draw long", rows)
    written_shards = write_token_shards(docs, tokenizer, str(tmp_path), "key", **LAYOUT)
    assert sorted(tokenizer.decode(read_all_sequences(written_shards)[0].tolist())) == [
        "a",
        "a",
        "b",
    ]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, tokenizer, str(tmp_path), "key")


def test_empty_table_writes_no_shards_and_interrupted_write_is_unreadable(
    spark, tokenizer, tmp_path
):
    empty_shards = write_token_shards(
        create_documents_df(spark, []), tokenizer, str(tmp_path / "a"), "key"
    )
    assert empty_shards.n_shards == 0 and empty_shards.index(
        spark
    ).collect() == [] == list(empty_shards.blocks())
    with stopping_once(FileSystem, "publish"):
        write_token_shards(
            create_documents_df(spark, ["a"]), tokenizer, str(tmp_path / "b"), "key"
        )
    with pytest.raises(FileNotFoundError):
        TokenShards.open(str(tmp_path / "b"))
