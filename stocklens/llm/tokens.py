"""Text tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession

from stocklens.llm.arrays import apply_text_udf, to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MAX_VOCABULARY = 1 << 20

# The split pattern that the rank files were trained with.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_CHARS = 1 << 17
# Finds the last position where the pretokenizer must split, regardless of surrounding text.
_LAST_BOUNDARY = regex.compile(
    r"(?r)\p{L}(?=\P{L})|\p{N}(?=\P{N})|[^\s\p{L}\p{N}'](?=[\p{L}\p{N}])|\S(?=\s)|\s(?= \S)"
)


class Tokenizer:
    """A BPE tokenizer with at most ``MAX_VOCABULARY`` ranks, broadcast to the executors.

    ``end_of_text`` is appended to every text, so a null or empty text encodes to that token
    alone. A literal end-of-text marker in the input is encoded as ordinary text.

    Args:
        ranks_file: Path to a ``.tiktoken`` file on the driver. Defaults to the multilingual
            vocabulary in ``TOKENIZER_DIR``.
    """

    def __init__(self, spark: SparkSession, ranks_file: str | None = None) -> None:
        path = resolve_vocabulary_path(ranks_file, DEFAULT_VOCABULARY)
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if len(ranks) > MAX_VOCABULARY:
            raise ValueError(f"{path} has more than {MAX_VOCABULARY} tokens")
        encoding = tiktoken.Encoding(
            path.stem,
            pat_str=PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._encoding = spark.sparkContext.broadcast(encoding)
        self.end_of_text = max(ranks.values()) + 1
        self.dtype = np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, without truncation."""
        encode = self._encoding.value.encode_to_numpy
        for text in to_utf8_bytes(texts):
            ids = [
                encode(chunk, disallowed_special=())
                for chunk in _pieces(text.decode(errors="replace"))
            ]
            yield np.concatenate(
                [*ids, [self.end_of_text]], dtype=self.dtype, casting="unsafe"
            )

    def decode(self, ids: list[int]) -> str:
        """Decode one document's token ids to text."""
        return self._encoding.value.decode([i for i in ids if i != self.end_of_text])

    def count(self, text: Column) -> Column:
        """Count the tokens that ``encode`` produces for each text."""
        return apply_text_udf(
            lambda texts: pa.array(map(len, self.encode(texts)), pa.int64()),
            "long",
            text,
        )


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if provided, otherwise the path to ``default_name`` in ``TOKENIZER_DIR``."""
    if path:
        return Path(path)
    if not os.environ.get("TOKENIZER_DIR"):
        raise ValueError(
            f"pass a vocabulary file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def _pieces(text: str) -> Iterator[str]:
    """Split text into chunks small enough to avoid a stack overflow in the regex engine.

    Chunks end at pretokenizer boundaries, so tokenization is unaffected. The exception is a run
    of letters, digits, symbols or whitespace longer than a chunk: it is split mid-run, which may
    add a token but loses no text.
    """
    start = 0
    while len(text) - start > _CHUNK_CHARS:
        boundary = _LAST_BOUNDARY.search(text, start, start + _CHUNK_CHARS)
        end = boundary.end() if boundary else start + _CHUNK_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
