"""Pipeline that turns raw documents into training batches.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the ``documents`` schema. Each result is materialized as Parquet in the
cluster's shared directory, so losing an executor recomputes at most part of one stage. Duplicate
rows and null IDs are handled as documented by each stage's operator, and empty input yields empty
output. No stage truncates text, and extra columns pass through regardless of their names.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.llm.columns import unwrap_rows, wrap_rows
from stocklens.llm.decontamination import drop_contaminated
from stocklens.llm.language import (
    identify_languages,
    select_labelled_texts,
    train_text_model,
)
from stocklens.llm.line_chunks import remove_repeated_chunks, get_original_texts
from stocklens.llm.near_duplicates import drop_near_duplicates
from stocklens.llm.packing import pack_documents
from stocklens.llm.queries import read_corpus_table
from stocklens.llm.tokens import Tokenizer
from stocklens.scratch import Workspace

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified with confidence, and set their ``lang``.

    The nullable input ``lang`` is both the training label and the declared language; ``source``
    is used as the host. Texts are dropped if they are null, have no letters, match no trained
    language or tie between two languages. If no text is labelled, classification is impossible,
    so a warning is logged and the input is returned unchanged.
    """
    model, row = train_text_model(docs), F.col("row")
    if not model.languages:
        log.warning("no text has a language label, so none was filtered by language")
        return docs
    classified_df = identify_languages(
        wrap_rows(docs), model, row.text, row.source, row.lang
    )
    return unwrap_rows(classified_df.filter("accepted"), lang=F.col("language"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line chunks and long lines, keeping the first occurrence.

    Modified documents have ``n_chars`` recomputed and are dropped if they become empty.
    Documents that were already null or empty pass through.
    """
    wrapped_df = wrap_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Clear the text inside the row struct to avoid carrying two copies.
    wrapped_df = wrapped_df.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduplicated_df = remove_repeated_chunks(wrapped_df)
    is_modified = F.col("n_chunks_removed") > 0
    n_chars = F.when(is_modified, F.length("text").cast("long")).otherwise(
        F.col("row.n_chars")
    )
    filtered_df = deduplicated_df.filter(~is_modified | (F.col("text") != ""))
    return unwrap_rows(filtered_df, text=F.col("text"), n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles).

    Line deduplication can hide a near duplicate by removing the lines it shares with the original,
    so modified documents are compared on both their current text and their text in ``documents``.
    Documents without words never match and are kept. Rows with equal ID and text are deduplicated.
    """
    with Workspace(spark) as workspace:
        originals_df = workspace.table(
            get_original_texts(docs, read_corpus_table(spark, sf_dir, "documents"))
        )
        return drop_near_duplicates(docs, other_versions=originals_df)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document token a position in a length bucket and a batch."""
    return pack_documents(docs, Tokenizer(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the planned batches.

    Raises ``ValueError`` if there are non-empty texts but none has a ``lang`` label to train on.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dfs = []
    if (
        select_labelled_texts(docs).isEmpty()
        and not docs.filter(F.col("text") != "").isEmpty()
    ):
        raise ValueError(
            "no text has a language label in lang, so no language can be identified"
        )
    with Workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = workspace.table(stage(spark, docs, sf_dir))
            workspace.release(*previous_dfs)
            previous_dfs = [docs]
        return workspace.keep(docs)
