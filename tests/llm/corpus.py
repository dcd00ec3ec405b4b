"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

_SYLLABLES = "ba de fi go ku la me ni po ru sa te vi zo ção ñé".split()

# Null, empty, blank, non-alphabetic and non-Latin texts, and control characters inside words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!... 12",
    "日本語のテキスト 🙂",
    "a\0 a b\x1f c d",
    "x" * 70,
]


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def run_sql(statement: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()
