"""Collocation mining using a weighted de Bruijn graph.

Texts are split into segments at punctuation. Each n-gram of the maximum phrase length in a segment
is an edge from its (n-1)-word prefix to its (n-1)-word suffix, weighted by its occurrence count.
Only edges and segment ends are counted directly from the text:

1. Each batch of texts aggregates its edges and compacts its unary (non-branching) paths. A path
   stores each word once instead of once per edge.
2. Identical paths are aggregated across the corpus and materialized. The graph is no larger than
   the deduplicated text, so later stages process a passage once, however many duplicates it has.
3. Each occurrence of a shorter phrase either starts an edge or falls in its segment's last node.
   Its count is the outflow of the nodes that start with it, corrected for those segment ends.

Edge weights and flows are pre-aggregated per batch before the shuffle, so frequent phrases do not
become hot keys. They are shuffled as lists, one per phrase hash bucket (the ``range`` column), and
each task aggregates one bucket of bounded size at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.llm.arrays import (
    SPACE,
    WordBatch,
    to_list_array,
    combine_hashes,
    array_from_offsets,
    expand_ranges,
    normalize_texts,
    build_normalization_table,
    rebatch_by_bytes,
    lengths_to_offsets,
    iter_text_slices,
    split_words,
    to_utf8_bytes,
    find_word_boundaries,
    extract_words,
)
from stocklens.llm.language import UNDETERMINED
from stocklens.operators.joins import skew_aware_join, union_by_name
from stocklens.scratch import Workspace, materialize
from stocklens.tuning import shuffle_partitions

# Phrases never span these characters. Within a segment, spaces and tabs separate words.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
MAX_SCORE = 1_000_000

PATHS_SCHEMA = "lang string, path string, ends_piece boolean, weight long"

# Bytes of path data that a task processes at a time. Also the amount of path data per hash bucket.
PART_BYTES = 4 << 20

_FLOW_LISTS_SCHEMA = (
    "size int, range long, lang string, phrases string, flows array<long>"
)
_WORD_FOLDING = build_normalization_table(b" \t")
_BREAK_FOLDING = build_normalization_table(SEGMENT_DELIMITERS)
_MAX_PATH_EDGES = 256
_RANKING_FAN_IN = 128


def mine_collocations(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest: int = 4,
    min_count: int = 30,
    covered_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the ``top`` highest-scoring collocations per language, ignoring ASCII case.

    A candidate has two to ``longest`` words and occurs at least ``min_count`` times, including
    overlaps. It is dropped if a longer candidate containing it has at least ``covered_percent``
    percent of its count. Its ``score`` is the minimum Dice coefficient over all two-way splits, in
    integer millionths, with ties going to the first split. The output columns are ``lang``,
    ``rank``, ``phrase``, ``n_phrase``, the counts ``n_left`` and ``n_right`` of that split's two
    parts, the language's ``n_words``, and ``score``. Phrases with equal scores are ranked by
    descending count, then by their UTF-8 bytes.

    Texts are never truncated and rows are not deduplicated. Null and empty texts have no words, a
    null language becomes ``und``, and empty input returns no rows. Other columns are ignored.
    """
    if longest < 2 or min_count < 1:
        raise ValueError("a phrase has at least two words and occurs at least once")
    with Workspace(documents.sparkSession) as workspace:
        paths = workspace.table(
            de_bruijn_paths(documents, text_column, language_column, longest)
        )
        counts = count_phrases(workspace, paths, min_count, longest)
        candidates = workspace.table(
            _drop_covered_phrases(counts.filter(F.col("size") > 1), covered_percent)
        )
        order_by = [F.desc("score"), F.desc("n_phrase"), F.col("phrase")]
        ranked = workspace.table(
            _rank_top_phrases(
                _score_phrases(workspace, candidates, counts), order_by, top
            )
        )
        return materialize(
            ranked.join(_count_words_by_language(paths, longest), "lang").select(
                "lang",
                "rank",
                "phrase",
                "n_phrase",
                "n_left",
                "n_right",
                "n_words",
                "score",
            )
        )


def de_bruijn_paths(
    documents: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest: int = 4,
) -> DataFrame:
    """Build each language's compacted graph as ``PATHS_SCHEMA`` rows for ``count_phrases``.

    A path contributes its ``weight`` to each of its edges. If ``ends_piece`` is true, that many
    segments end at its last node. A segment too short for a node becomes such a path with no edges.
    """

    def build_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            yield build_unary_paths(chunk["text"], chunk["lang"], longest)

    language = F.coalesce(F.col(language_column).cast("string"), F.lit(UNDETERMINED))
    texts = documents.select(language, F.col(text_column).cast("string")).toDF(
        "lang", "text"
    )
    grouped_paths = texts.mapInArrow(build_paths, PATHS_SCHEMA).groupBy(
        "lang", "path", "ends_piece"
    )
    return grouped_paths.agg(F.sum("weight").alias("weight"))


def build_unary_paths(
    texts: pa.Array, languages: pa.Array, longest: int
) -> pa.RecordBatch:
    """Build the compacted graph for a batch of texts as ``PATHS_SCHEMA`` rows.

    A step out of a node is either an edge or the end of the segment. A node is unary if all its
    flow enters through one edge and leaves through one step. The steps of a unary path therefore
    always occur together, so the path can be extracted from its first occurrence in the text.
    """
    words, text_idx, is_segment_start, n_remaining = _tokenize_segments(texts)
    codes = _factorize(words) + 1
    node_starts = np.flatnonzero(is_segment_start | (n_remaining >= longest - 1))
    text_idx = text_idx[node_starts]
    n_remaining = n_remaining[node_starts]
    step_ids = _factorize(languages)[text_idx]
    for offset in range(longest):
        next_codes = np.where(
            n_remaining > offset, codes.take(node_starts + offset, mode="clip"), 0
        )
        node_ids = step_ids
        step_ids = _factorize(pa.array(step_ids * (len(words) + 1) + next_codes))
    weight = np.bincount(step_ids)[step_ids]
    flow = np.bincount(node_ids)[node_ids]
    is_edge = n_remaining >= longest

    has_next = is_edge & (weight == np.roll(flow, -1)) & (weight == np.roll(weight, -1))
    has_next &= n_remaining % _MAX_PATH_EDGES != 0
    is_new = np.diff(np.maximum.accumulate(step_ids), prepend=-1) > 0
    first = np.flatnonzero(is_new & ~np.roll(has_next, 1))
    last = np.flatnonzero(is_new & ~has_next)
    path_idx, word_idx = expand_ranges(
        node_starts[first], last - first + np.minimum(n_remaining[last], longest)
    )
    return pa.record_batch(
        {
            "lang": languages.take(text_idx[first]),
            "path": pc.binary_join(
                to_list_array(path_idx, words.take(word_idx), len(first)), " "
            ),
            "ends_piece": ~is_edge[last],
            "weight": weight[first],
        }
    )


def count_phrases(
    workspace: Workspace, paths: DataFrame, min_count: int, longest: int = 4
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times.

    The output columns are ``lang``, ``phrase``, ``size`` and ``n_phrase``. ``longest`` must match
    the value used to build the graph.
    """
    n_buckets = -(
        -(paths.agg(F.sum(F.octet_length("path"))).first()[0] or 1) // PART_BYTES
    )

    def aggregate_bucket(flow_lists: pa.Table) -> pa.Table:
        return _aggregate_frequent_phrases(flow_lists, min_count)

    def count_for_sizes(sizes: set[int]) -> DataFrame:
        def emit_flow_lists(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "path", PART_BYTES):
                words = split_words(batch["path"], _WORD_FOLDING)
                yield from (
                    _build_flow_lists(batch, words, size, longest, n_buckets)
                    for size in sizes
                )

        buckets = paths.mapInArrow(emit_flow_lists, _FLOW_LISTS_SCHEMA).groupBy(
            "size", "range"
        )
        return buckets.applyInArrow(
            aggregate_bucket, "lang string, size int, phrase string, n_phrase long"
        )

    # Process one short and one long phrase length per pass to limit shuffle disk usage.
    passes = (
        {short_size, longest + 1 - short_size}
        for short_size in range(1, (longest + 1) // 2 + 1)
    )
    return union_by_name(workspace.table(count_for_sizes(sizes)) for sizes in passes)


def _build_flow_lists(
    paths: pa.Table, words: WordBatch, size: int, longest: int, n_buckets: int
) -> pa.RecordBatch:
    """Compute a batch's partial counts of ``size``-word phrases as ``_FLOW_LISTS_SCHEMA`` rows.

    Each row's ``phrases`` are concatenated into one string, with a space after every word.
    """
    path_idx, start = _find_flow_sources(
        words.first, paths["ends_piece"].to_numpy(), size, longest
    )
    hashes = combine_hashes(words.hashes[start + offset] for offset in range(size))
    buckets = (hashes % np.uint64(n_buckets)).view(np.int64)
    list_keys = (
        _factorize(paths["lang"].combine_chunks())[path_idx] * n_buckets + buckets
    )
    # Sort to make equal phrases adjacent. Any left separate are summed in the final aggregation.
    order = np.argsort(list_keys << 20 | (hashes >> np.uint64(44)).view(np.int64))
    path_idx = path_idx[order]
    list_keys = list_keys[order]
    phrases = _extract_phrases(words, start[order], size)

    is_list_start = np.diff(list_keys, prepend=-1) != 0
    is_new_phrase = pc.not_equal(phrases[1:], phrases[:-1]).to_numpy(
        zero_copy_only=False
    )
    run_starts = np.flatnonzero(is_list_start | np.append(True, is_new_phrase))
    flows = pa.array(np.add.reduceat(paths["weight"].to_numpy()[path_idx], run_starts))
    list_idx = np.cumsum(is_list_start[run_starts]) - 1
    n_lists = is_list_start.sum()
    return pa.record_batch(
        {
            "size": np.full(n_lists, size, np.int32),
            "range": list_keys[is_list_start] % n_buckets,
            "lang": paths["lang"].take(path_idx[is_list_start]).combine_chunks(),
            "phrases": pc.binary_join(
                to_list_array(list_idx, phrases.take(run_starts), n_lists), ""
            ),
            "flows": to_list_array(list_idx, flows, n_lists),
        }
    )


def _extract_phrases(words: WordBatch, start: np.ndarray, size: int) -> pa.Array:
    """Extract the ``size``-word phrase at each word index in ``start``.

    Phrases that start ``size`` words apart are contiguous in the text buffer, so each alignment
    can be read as one array.
    """
    bounds = np.append(words.starts, words.ends[-1] + 1)
    phrase_arrays = [
        array_from_offsets(words.data, bounds[shift::size], pa.string())
        for shift in range(size)
    ]
    offsets = lengths_to_offsets([len(array) for array in phrase_arrays])
    return pa.concat_arrays(phrase_arrays).take(offsets[start % size] + start // size)


def _aggregate_frequent_phrases(flow_lists: pa.Table, min_count: int) -> pa.Table:
    """Sum one bucket's ``_FLOW_LISTS_SCHEMA`` rows and keep phrases that reach ``min_count``."""
    size = flow_lists["size"][0].as_py()
    data = b"".join(to_utf8_bytes(flow_lists["phrases"]))
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == SPACE)[size - 1 :: size] + 1
    phrases = array_from_offsets(data, np.append(0, ends), pa.string())
    codes = _factorize(phrases)
    flows = pc.list_flatten(flow_lists["flows"]).to_numpy()
    # Filter before grouping: nearly all phrases are rare even when summed across languages.
    candidate_idx = np.flatnonzero(
        np.bincount(codes, np.minimum(flows, min_count))[codes] >= min_count
    )
    candidates = (
        flow_lists.select(["lang", "size"])
        .take(pc.list_parent_indices(flow_lists["flows"]).take(candidate_idx))
        .append_column("phrase", pc.ascii_rtrim(phrases.take(candidate_idx), " "))
        .append_column("flow", pa.array(flows[candidate_idx]))
    )
    counts = candidates.group_by(["lang", "size", "phrase"], use_threads=False)
    counts = counts.aggregate([("flow", "sum")]).rename_columns(
        {"flow_sum": "n_phrase"}
    )
    return counts.filter(pc.greater_equal(counts["n_phrase"], min_count))


def _find_flow_sources(
    path_offsets: np.ndarray, ends_piece: np.ndarray, size: int, longest: int
) -> np.ndarray:
    """Return the path and start word indices of each ``size``-word phrase a path contributes to.

    An edge contributes its weight to the phrases that its source node starts with. Each word
    removed from the phrase length leaves one more occurrence uncounted at the end of every
    segment, so those occurrences are added as corrections.
    """
    n_words = np.diff(path_offsets)
    edges = expand_ranges(path_offsets[:-1], np.maximum(n_words - longest + 1, 0))
    corrections = []
    for suffix_length in range(size, longest):
        terminal_paths = np.flatnonzero(ends_piece & (n_words >= suffix_length))
        corrections.append(
            (terminal_paths, path_offsets[terminal_paths + 1] - suffix_length)
        )
    return np.hstack([edges, *corrections])


def _tokenize_segments(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into segments and words.

    Returns:
        The words and, for each word, its text index, whether it starts a segment, and the number
        of words remaining in its segment, including itself.
    """
    data, text_starts = normalize_texts(texts, _WORD_FOLDING)
    cleaned = data.translate(_BREAK_FOLDING)
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(data, np.uint8) != np.frombuffer(cleaned, np.uint8)
    )
    word_bounds = find_word_boundaries(cleaned)
    text_idx = np.searchsorted(text_starts, word_bounds[::2], "right") - 1
    segment_ids = np.searchsorted(delimiter_offsets, word_bounds[::2]) + text_idx
    n_remaining = np.cumsum(np.bincount(segment_ids))[segment_ids] - np.arange(
        len(segment_ids)
    )
    return (
        extract_words(data, word_bounds),
        text_idx,
        np.diff(segment_ids, prepend=-1) > 0,
        n_remaining,
    )


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_words_by_language(paths: DataFrame, longest: int) -> DataFrame:
    """Compute ``n_words`` per language: one per edge, plus those in each segment's last node."""
    path_length = (
        F.octet_length("path") - F.octet_length(F.replace("path", F.lit(" "))) + 1
    )
    n_words = F.when(F.col("ends_piece"), path_length).otherwise(
        path_length - longest + 1
    )
    return paths.groupBy("lang").agg(F.sum(n_words * F.col("weight")).alias("n_words"))


def _subphrase(n_words: Column) -> Column:
    """Return the first ``n_words`` words of ``phrase``, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def _as_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20)")


def _drop_covered_phrases(candidates: DataFrame, covered_percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``covered_percent``% of their count.

    Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    """
    subphrases = F.array(_subphrase(F.col("size") - 1), _subphrase(1 - F.col("size")))
    extension_counts = candidates.filter(F.col("size") > 2).select(
        "lang",
        F.explode(subphrases).alias("phrase"),
        F.col("n_phrase").alias("n_longer"),
    )
    grouped = union_by_name(
        [candidates.withColumn("n_longer", F.lit(0)), extension_counts]
    ).groupBy("lang", "phrase")
    return (
        grouped.agg(
            *(F.max(name).alias(name) for name in ("size", "n_phrase", "n_longer"))
        )
        .filter(
            _as_decimal("n_longer") * 100 < _as_decimal("n_phrase") * covered_percent
        )
        .drop("n_longer")
    )


def _score_phrases(
    workspace: Workspace, candidates: DataFrame, frequent_phrases: DataFrame
) -> DataFrame:
    """Add the Dice score and part counts of each candidate's lowest-scoring split.

    Every part of a frequent phrase is also frequent, so the joins always find a match.
    """
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    )
    for count_column, n_words in (
        ("n_left", F.col("cut")),
        ("n_right", F.col("cut") - F.col("size")),
    ):
        parts = frequent_phrases.select("lang", "phrase", "n_phrase").toDF(
            "lang", "part", count_column
        )
        splits = skew_aware_join(
            splits.withColumn("part", _subphrase(n_words)),
            parts,
            ["lang", "part"],
            "phrase",
        )
        splits = workspace.table(splits.drop("part"))
    denominator = _as_decimal("n_left") + _as_decimal("n_right")
    score = F.call_function(
        "div", _as_decimal("n_phrase") * (2 * MAX_SCORE), denominator
    ).alias("score")
    min_split = F.min(F.struct(score, "cut", "n_left", "n_right")).alias("weakest")
    group_keys = ["lang", "phrase", "n_phrase"]
    return splits.groupBy(*group_keys).agg(min_split).select(*group_keys, "weakest.*")


def _rank_top_phrases(
    phrases: DataFrame, order_by: list[Column], top: int
) -> DataFrame:
    """Rank the ``top`` phrases per language in stages, so no task sorts an entire language."""
    n_buckets = shuffle_partitions(phrases.sparkSession)
    while True:
        window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        phrases = phrases.withColumn(
            "rank", F.row_number().over(window.orderBy(*order_by))
        )
        phrases = phrases.filter(F.col("rank") <= top)
        if n_buckets == 1:
            return phrases.withColumn("rank", F.col("rank").cast("long"))
        n_buckets = -(-n_buckets // _RANKING_FAN_IN)
