"""Byte-level BPE encoding and decoding of a corpus using a ``tokenizer.json`` file.

Texts are split into chunks before whitespace, and each task encodes only uncached chunks. Their
words are merged in a single batch by ``bpe_merges``. No shuffle is required.

Normalization and pre-tokenization are delegated to the ``tokenizers`` components configured in
the file. Python's Unicode tables differ from theirs for about two thousand characters, which
would produce token IDs that the model was not trained on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.arrays import (
    broadcast,
    array_from_offsets,
    expand_ranges,
    lengths_to_offsets,
    apply_text_udf,
    to_utf8_bytes,
)
from stocklens.llm.bpe_merges import MergeTable
from stocklens.llm.columns import unwrap_rows, wrap_rows
from stocklens.llm.tokens import MAX_VOCABULARY, resolve_vocabulary_path

DEFAULT_FILE = "word_bpe_49k.json"

# Per-worker size limit of the encoded chunk cache, and the estimated overhead per entry.
MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 << 20, 140

# Possible final bytes of a UTF-8 whitespace character.
_WHITESPACE_END_BYTE_MASK = np.isin(
    range(256), [*b"\t\n\v\f\r \x9f\xa0\xa8\xa9\xaf", *range(0x80, 0x8B)]
)

# Byte-level BPE maps these bytes to their own code points, and the rest sequentially from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted({*range(256)} - {*_PRINTABLE}), 0x100)
)

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")
_PROBE_TEXT = "It's  12 o'clock.\n\n Ça va? 3\nnext\t line \n"


class BytePairCodec:
    """A BPE tokenizer with at most ``MAX_VOCABULARY`` tokens, broadcast to the executors.

    Output matches the ``tokenizers`` package without added special tokens, truncation or padding.
    Rows are processed independently and in full: duplicate rows get identical results, and empty
    input yields empty output. Output columns overwrite existing columns with the same name.

    Args:
        tokenizer_file: Path on the submitting machine. Defaults to the end-of-word vocabulary in
            the ``TOKENIZER_DIR`` directory.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None) -> None:
        spec = json.loads(
            resolve_vocabulary_path(tokenizer_file, DEFAULT_FILE).read_bytes()
        )
        self._model = broadcast(spark, BytePairModel(spec))

    def encode(self, documents_df: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``token_ids``, empty for null text. Special tokens in the text map to their IDs."""
        model = self._model
        ids = apply_text_udf(
            lambda texts: model.value.encode(texts), "array<int>", F.col(text_column)
        )
        return unwrap_rows(wrap_rows(documents_df, ids=ids), token_ids=F.col("ids"))

    def decode(self, encoded_df: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add the text as ``decoded``, empty for a null list. Null and unknown IDs are skipped."""
        model = self._model

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return model.value.decode(id_lists)

        text = F.arrow_udf(decode_batch, "string")(ids_column)
        return unwrap_rows(wrap_rows(encoded_df, text=text), decoded=F.col("text"))

    def round_trip(
        self, documents_df: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Encode and decode in a single pass to show what the tokenizer preserves of each text."""
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = model.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, model.value.decode(ids)], ["ids", "text"]
            )

        result_col = apply_text_udf(
            encode_and_decode, "ids array<int>, text string", F.col(text_column)
        )
        wrapped_df = wrap_rows(documents_df, coded=result_col)
        return unwrap_rows(
            wrapped_df, token_ids=F.col("coded.ids"), decoded=F.col("coded.text")
        )


class BytePairModel:
    """Executor-side BPE model holding the lookup tables built from a tokenizer file."""

    def __init__(self, spec: dict) -> None:
        _check_supported(spec)
        model = spec["model"]
        self._decoder = spec["decoder"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, max(map(len, vocab)))
        splitter_spec = {
            **spec,
            "added_tokens": [],
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._splitter = tokenizers.Tokenizer.from_str(json.dumps(splitter_spec))

        # Map each special token to one character outside the alphabet so merging leaves it intact.
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        codepoints = range(max(_CODEPOINT_TO_BYTE) + 1)
        self._marker_letters = {
            token: chr(n) for n, token in enumerate(special_tokens, len(codepoints))
        }
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._marker = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        symbols = [
            (
                (vocab[chr(n)], vocab[chr(n) + suffix])
                if n in _CODEPOINT_TO_BYTE
                else (-1, -1)
            )
            for n in codepoints
        ]
        symbols += [(token_id, token_id) for token_id in special_tokens.values()]
        self._inner_ids, self._final_ids = np.array(symbols).T

        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        to_bytes = _token_to_bytes if self._decoder else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

        chunks = _split_into_chunks(pa.array([_PROBE_TEXT]))[0].to_pylist()
        if self._words(chunks)[0] != self._words([_PROBE_TEXT.encode()])[0]:
            raise ValueError(
                "this tokenizer's words change when a text is cut before white space"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, chunk_offsets = _split_into_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        unique_chunks = dict_encoded.dictionary.to_pylist()
        chunk_indices = dict_encoded.indices.to_numpy()
        uncached_chunks = [chunk for chunk in unique_chunks if chunk not in self._memo]
        new_entries = dict(zip(uncached_chunks, self._encode_chunks(uncached_chunks)))
        packed_ids = [
            new_entries[chunk] if chunk in new_entries else self._memo[chunk]
            for chunk in unique_chunks
        ]
        self._remember(new_entries)

        token_counts = np.fromiter(map(len, packed_ids), np.int64) // 4
        _, gather_indices = expand_ranges(
            lengths_to_offsets(token_counts)[chunk_indices], token_counts[chunk_indices]
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)[gather_indices]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts[chunk_indices])[chunk_offsets].astype(
                np.int32
            ),
            ids,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode token ID lists. If no decoder is configured, join the raw tokens with spaces."""
        token_counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        split_indices = (
            np.flatnonzero(np.diff(lengths_to_offsets(token_counts)[:-1] >> 20)) + 1
        )
        slice_bounds = pairwise([0, *split_indices.tolist(), len(id_lists)])
        return pa.concat_arrays(
            [
                self._spell(id_lists[start:end].flatten(), token_counts[start:end])
                for start, end in slice_bounds
            ]
        )

    def _spell(self, ids: pa.Array, token_counts: np.ndarray) -> pa.Array:
        ids = ids.fill_null(-1).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
            lengths_to_offsets(token_counts)
        ]
        token_lists = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined_texts = pc.binary_join(
            token_lists, b"" if self._decoder else b" "
        ).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in joined_texts], pa.string()
        )

    def _encode_chunks(self, chunks: Sequence[bytes]) -> list[bytes]:
        """Return each chunk's token IDs as packed 32-bit integers."""
        words, word_offsets = self._words(chunks)
        lengths = np.fromiter(map(len, words), np.int64)
        codepoints = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner_ids[codepoints]
        word_end_indices = np.cumsum(lengths) - 1
        symbols[word_end_indices] = self._final_ids[codepoints[word_end_indices]]
        ids, id_offsets = self._merges.merge(symbols, lengths)
        packed_ids = ids.tobytes()
        return [
            packed_ids[start:end]
            for start, end in pairwise((4 * id_offsets[word_offsets]).tolist())
        ]

    def _words(self, chunks: Sequence[bytes]) -> tuple[list[str], list[int]]:
        """Pre-tokenize chunks, returning the byte-level words and each chunk's word offset."""
        normalizer = self._splitter.normalizer
        pre_tokenize = self._splitter.pre_tokenizer.pre_tokenize_str
        normalize = normalizer.normalize_str if normalizer is not None else str
        words, word_offsets = [], [0]
        for chunk in chunks:
            for part in self._marker.split(chunk.decode(errors="replace")):
                if part in self._marker_letters:
                    words.append(self._marker_letters[part])
                else:
                    words += [word for word, _ in pre_tokenize(normalize(part))]
            word_offsets.append(len(words))
        return words, word_offsets

    def _remember(self, new_entries: dict[bytes, bytes]) -> None:
        """Cache the entries if they fit. There is no eviction, as frequent chunks appear early."""
        n_bytes = sum(
            map(len, [*new_entries, *new_entries.values()])
        ) + _MEMO_ENTRY_BYTES * len(new_entries)
        if self._memo_bytes + n_bytes <= MEMO_BYTES:
            self._memo.update(new_entries)
            self._memo_bytes += n_bytes


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts where a space or newline follows a word; return chunks and per-text offsets."""
    encoded_texts = to_utf8_bytes(texts)
    data = np.frombuffer(b"".join(encoded_texts), np.uint8)
    text_starts = lengths_to_offsets([*map(len, encoded_texts)])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    ) & ~_WHITESPACE_END_BYTE_MASK[data[:-1]]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    return array_from_offsets(data, boundaries, pa.binary()), np.searchsorted(
        boundaries, text_starts
    )


def _token_to_bytes(token: str) -> bytes:
    is_byte_level = all(ord(char) in _CODEPOINT_TO_BYTE for char in token)
    return (
        token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")
        if is_byte_level
        else token.encode()
    )


def _check_supported(spec: dict) -> None:
    """Raise ``ValueError`` for tokenizer options that this implementation would misinterpret."""
    model = spec["model"]
    special_tokens = spec["added_tokens"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    token_options = (
        *_UNSUPPORTED_ADDED_TOKEN_OPTIONS,
        *(["normalized"] if spec["normalizer"] else []),
    )
    checks = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "words that are not byte-level": last_step.get("type") != "ByteLevel",
        "another decoder": spec["decoder"] and spec["decoder"]["type"] != "ByteLevel",
        f"over {MAX_VOCABULARY} tokens": len(model["vocab"]) + len(special_tokens)
        > MAX_VOCABULARY,
        "white space in a special token": any(
            re.search(r"\s", token["content"]) for token in special_tokens
        ),
        **{option: model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS},
        **{
            option: any(token[option] for token in special_tokens)
            for option in token_options
        },
    }
    if errors := [
        reason for reason, is_unsupported in checks.items() if is_unsupported
    ]:
        raise ValueError(f"unsupported tokenizer: {', '.join(errors)}")
