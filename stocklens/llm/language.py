"""Language identification by Bayesian evidence fusion.

    P(language | evidence)  ∝  P(text | language) · P(declared | language) · P(language | host)

The text likelihood comes from byte trigrams. The host prior is estimated from the corpus itself
with hierarchical smoothing: all rows, address suffix, domain, host. Each level excludes its child,
and a host excludes the row being classified, so no evidence is counted twice. The likelihood
dominates for long texts, while short texts rely more on the declared language and the host prior.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import nested_literal
from stocklens.llm.arrays import (
    SPACE,
    broadcast,
    normalize_texts,
    build_normalization_table,
    apply_text_udf,
    iter_text_slices,
)
from stocklens.llm.columns import get_integer_columns, bind_once, unwrap_rows, wrap_rows
from stocklens.llm.hosts import extract_host
from stocklens.operators.joins import detect_skew, broadcast_or_salted_join, salted_join
from stocklens.scratch import Workspace, materialize

UNDETERMINED = "und"

# These limits cap the model's weight matrix at 64 MiB.
MAX_LANGUAGES, N_TRIGRAM_SLOTS = 256, 1 << 16

# Country suffixes that differ from their main language's code. Other suffixes are used as is.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "ca": "en",
    "ch": "de",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "dk": "da",
    "gr": "el",
    "ie": "en",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nz": "en",
    "se": "sv",
    "ua": "uk",
    "uk": "en",
    "us": "en",
}

_LETTER_NORMALIZATION_TABLE = build_normalization_table(
    byte for byte in range(0x80) if not chr(byte).isalpha()
)
_UNIFORM_SHARE = 0.1
_SUFFIX_ODDS = 4.0
_CONTENT_LANGUAGE = (
    r"""(?i)<meta\s[^<>]*?content-language[^<>]*?content\s*=\s*["']?([a-z]+)"""
)
_HTML_LANGUAGE = r"""(?i)<html(?:\s[^<>]*?)??[\s:]lang\s*=\s*["']?([a-z]+)"""


@dataclass(frozen=True)
class TextModel:
    """Per-language log-likelihood ratios of hashed trigrams against a uniform distribution."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's likelihoods, normalized to sum to 1, or null if it has no letters.

        The last entry represents all other languages, modelled as a uniform trigram distribution.
        """
        slots, text_offsets = _hash_trigrams(texts)
        has_letters = np.diff(text_offsets) > 0
        log_scores = np.zeros((has_letters.sum(), len(self.languages) + 1))
        starts = text_offsets[:-1][has_letters]
        for language_index, log_ratios in enumerate(self.log_ratios):
            log_scores[:, language_index] = np.add.reduceat(
                log_ratios[slots], starts, dtype=float
            )
        # Divide by 3 because every byte is part of three trigrams.
        odds = np.exp((log_scores - log_scores.max(axis=1, keepdims=True)) / 3)
        offsets = np.cumsum([0, *has_letters * odds.shape[1]], dtype=np.int32)
        values = (odds / odds.sum(axis=1, keepdims=True)).ravel()
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~has_letters))


def select_labelled_texts(
    df: DataFrame, text_column: str = "text", label_column: str = "lang"
) -> DataFrame:
    """Return ``language`` and ``text`` for rows whose label starts with a language code."""
    labelled_df = df.select(
        _primary_language_subtag(F.col(label_column)), F.col(text_column).cast("string")
    )
    return labelled_df.toDF("language", "text").filter(
        F.col("language") != UNDETERMINED
    )


def train_text_model(
    labelled_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    texts_per_language: int = 5000,
) -> TextModel:
    """Train a trigram model on about ``texts_per_language`` full, distinct texts per language.

    Texts are sampled by hash, so the sample does not depend on partitioning. Rows without a text
    or a language code are skipped. A model trained on no rows labels every text as undetermined.
    """
    texts_df = select_labelled_texts(labelled_df, text_column, label_column)
    row_counts = dict(texts_df.groupBy("language").count().head(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages")
    n_rows = nested_literal(row_counts, "map<string, long>")[F.col("language")]
    sample_df = texts_df.filter(
        F.pmod(F.xxhash64("text"), n_rows) < texts_per_language
    ).distinct()

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_text_slices(full_batch["text"])
        ):
            labels = batch["language"].to_numpy(zero_copy_only=False)
            for language in set(labels):
                slots, _ = _hash_trigrams(batch["text"].filter(labels == language))
                slot_counts = np.bincount(slots, minlength=N_TRIGRAM_SLOTS)
                counts[language] = counts.get(language, 0) + slot_counts
        for language, slot_counts in counts.items():
            slots = np.flatnonzero(slot_counts)
            columns = [pa.repeat(language, len(slots)), slots, slot_counts[slots]]
            yield pa.record_batch(columns, ["language", "slot", "n"])

    partial_counts_df = sample_df.mapInArrow(
        count_trigrams, "language string, slot long, n long"
    )
    totals = partial_counts_df.groupBy("language", "slot").agg(F.sum("n")).toArrow()
    labels, slots, n = (column.to_numpy() for column in totals.columns)
    languages, language_indices = np.unique(labels, return_inverse=True)
    frequencies = np.zeros((len(languages), N_TRIGRAM_SLOTS))
    frequencies[language_indices, slots] = (
        n / np.bincount(language_indices, n)[language_indices]
    )
    ratios = (1 - _UNIFORM_SHARE) * frequencies * N_TRIGRAM_SLOTS + _UNIFORM_SHARE
    return TextModel(tuple(languages), np.log(ratios).astype(np.float32))


def declared_language(html: Column) -> Column:
    """Extract ``<html lang>``, falling back to the content-language meta tag, or else null."""
    tags = (
        F.regexp_extract(html, pattern, 1)
        for pattern in (_HTML_LANGUAGE, _CONTENT_LANGUAGE)
    )
    return F.coalesce(*(F.nullif(tag, F.lit("")) for tag in tags))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    text: Column,
    address: Column,
    declared: Column,
    min_confidence: float = 0.65,
    smoothing: float = 10.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add ``language``, ``confidence`` and ``accepted``, replacing columns of those names.

    The language is the most probable one, with ties broken by code, and the confidence is its
    posterior probability. Texts that match no trained language get ``und``; null texts and texts
    without letters get ``und`` with confidence 0. A row is accepted if its language is not
    ``und`` and its confidence is at least ``min_confidence``. Duplicate rows are all counted and
    get identical results. Texts are never truncated, and empty input gives empty output.

    Args:
        address: A URL, host or source name. Rows without one are grouped as a single host.
        declared: A language tag such as ``pt-BR``. Nulls and untrained languages are ignored.
            Its accuracy is estimated from how often it agrees with the text likelihoods.
        smoothing: The weight of each level's parent prior, as a pseudo-count of rows.
        keep: A small set of input columns to return. They are materialized with the scores, so
            each text is read once. By default all columns are returned and texts are read twice.
    """
    labels = [*model.languages, UNDETERMINED]
    broadcast_model = broadcast(df.sparkSession, model)
    position = F.array_position(
        nested_literal(model.languages, "array<string>"),
        _primary_language_subtag(declared),
    )
    scored_df = wrap_rows(
        df,
        host=extract_host(address),
        spread=F.xxhash64(address, text, *get_integer_columns(df)),
        declared=(F.nullif(position, F.lit(0)) - 1).cast("int"),
        likelihood=apply_text_udf(
            lambda batch: broadcast_model.value.likelihoods(batch),
            "array<double>",
            text,
        ),
    )
    if keep:
        projected_row = F.struct(*(F.col("row")[name].alias(name) for name in keep))
        scored_df = materialize(scored_df.withColumn("row", projected_row))
    priors_df, tag_accuracy = _estimate_host_priors(scored_df, labels, smoothing)
    mismatch_prob = (1 - tag_accuracy) / max(len(labels) - 1, 1)

    def compute_posterior_weight(likelihood: Column, i: Column) -> Column:
        leave_one_out_count = F.greatest(
            F.col("host_counts")[i] - likelihood, F.lit(0.0)
        )
        tag_likelihood = F.when(F.col("declared") == i, tag_accuracy).otherwise(
            mismatch_prob
        )
        return (
            likelihood
            * tag_likelihood
            * (leave_one_out_count + smoothing * F.col("parent_prior")[i])
        )

    def predict_language(weights: Column) -> Column:
        max_weight = F.array_max(weights)
        label = F.get(
            F.lit(labels), F.array_position(weights, max_weight).cast("int") - 1
        )
        return F.struct(
            label.alias("language"),
            (max_weight / _array_sum(weights)).alias("confidence"),
        )

    predictions_df = broadcast_or_salted_join(
        scored_df, priors_df, ["host"], "spread", weight="n_rows"
    ).withColumn(
        "verdict",
        bind_once(
            F.transform("likelihood", compute_posterior_weight), predict_language
        ),
    )
    language = F.coalesce("verdict.language", F.lit(UNDETERMINED))
    confidence = F.coalesce("verdict.confidence", F.lit(0.0))
    accepted = (language != UNDETERMINED) & (confidence >= min_confidence)
    return unwrap_rows(
        predictions_df, language=language, confidence=confidence, accepted=accepted
    )


def _estimate_host_priors(
    scored_df: DataFrame, labels: list[str], smoothing: float
) -> tuple[DataFrame, float]:
    """Return per-host soft language counts and parent priors, and the accuracy of declared tags."""

    def sum_elementwise(name: str) -> Column:
        sums = (
            F.coalesce(F.sum(F.col(name)[i]), F.lit(0.0)) for i in range(len(labels))
        )
        return F.array(*sums)

    def update_prior(
        level_column: str, child_column: str, parent_prior: Column
    ) -> Column:
        """Update the parent prior with this level's counts, excluding those of its child."""
        sibling_counts = F.zip_with(
            level_column, child_column, lambda a, b: F.greatest(a - b, F.lit(0.0))
        )
        return _normalize_weights(
            F.zip_with(sibling_counts, parent_prior, lambda n, p: n + smoothing * p)
        )

    agreement = F.get("likelihood", F.col("declared"))
    hosts_df = scored_df.groupBy("host").agg(
        sum_elementwise("likelihood").alias("host_counts"),
        F.count("*").alias("n_rows"),
        F.sum(agreement).alias("n_agreeing"),
        F.count(agreement).alias("n_declared"),
    )
    domain_pattern = r"([^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|\.[^.]+)?)$"
    last_labels = F.substring_index("host", ".", -3)
    hosts_df = hosts_df.withColumns(
        {
            "domain": F.regexp_extract(last_labels, rf"(?:^|\.){domain_pattern}", 1),
            "suffix": F.regexp_extract(last_labels, r"\.([a-z][^.]*)$", 1),
        }
    )
    with Workspace(scored_df.sparkSession) as workspace:
        hosts_df = joined_df = workspace.table(hosts_df)
        global_counts, n_agreeing, n_declared = hosts_df.agg(
            sum_elementwise("host_counts"), F.sum("n_agreeing"), F.sum("n_declared")
        ).first()
        for key in ("domain", "suffix"):
            counts_df = hosts_df.groupBy(key).agg(
                sum_elementwise("host_counts").alias(f"{key}_counts")
            )
            joined_df = salted_join(
                joined_df,
                counts_df,
                [key],
                "inner",
                detect_skew(hosts_df, [key], "host"),
            )
        joined_df = joined_df.withColumn(
            "all_counts", nested_literal(global_counts, "array<double>")
        )

        prior = update_prior(
            "all_counts", "suffix_counts", F.lit([1 / len(labels)] * len(labels))
        )
        mapped_language = nested_literal(SUFFIX_LANGUAGES, "map<string, string>")[
            F.col("suffix")
        ]
        suffix_language = F.coalesce(mapped_language, "suffix")
        odds = F.transform(
            F.lit(labels),
            lambda x: F.when(x == suffix_language, _SUFFIX_ODDS).otherwise(1),
        )
        prior = F.zip_with(prior, odds, lambda p, factor: p * factor)
        prior = update_prior(
            "suffix_counts", "domain_counts", _normalize_weights(prior)
        )
        prior = update_prior("domain_counts", "host_counts", prior).alias(
            "parent_prior"
        )
        priors_df = materialize(
            joined_df.select("host", "n_rows", "host_counts", prior)
        )
    # Smooth the estimate with a prior of 9 correct declarations out of 10.
    return priors_df, ((n_agreeing or 0) + 9) / ((n_declared or 0) + 10)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the trigram centred on each letter byte, and per-text offsets."""
    data, text_starts = normalize_texts(texts, _LETTER_NORMALIZATION_TABLE)
    trigram_starts = np.flatnonzero(np.frombuffer(data, np.uint8)[1:] != SPACE)
    byte_windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    slots = (byte_windows[trigram_starts] & np.uint32(0xFFFFFF)) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(16)
    return slots.astype(np.intp), np.searchsorted(trigram_starts, text_starts - 1)


def _primary_language_subtag(tag: Column) -> Column:
    primary = F.regexp_extract(F.lower(tag.cast("string")), r"^\s*([a-z]+)", 1)
    return F.nullif(primary, F.lit(""))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalize_weights(weights: Column) -> Column:
    return bind_once(
        weights,
        lambda w: bind_once(
            _array_sum(w), lambda total: F.transform(w, lambda x: x / total)
        ),
    )
