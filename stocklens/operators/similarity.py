"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison.

Each text is split into four segments. Two edits affect at most two of them, so a similar text
shares the other two, at offsets determined by the insertions and deletions. Every text is hashed
to one bucket per two-segment deletion pattern, and only texts in the same bucket are compared.

Catalogs are repetitive, so a bucket can be oversized when many names share the retained
segments. Its texts then differ only in the deleted segments, so those remainders are split the
same way, halving in length each iteration, until every bucket is small. No match is missed.

Even small buckets fill up as a catalog grows, mostly with product variants. Each text therefore
carries a 64-bit character parity signature, which prunes most pairs within the join task.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import nested_literal, evaluate_once
from stocklens.operators.joins import (
    Skew,
    detect_skew,
    skew_aware_join,
    broadcast_or_salted_join,
    salted_join,
    union_by_name,
)
from stocklens.scratch import Workspace, checkpoint, materialize
from stocklens.tuning import rows_per_task

MAX_EDITS = 2
SEGMENTS = 4

# How two edits can change the lengths of the two deleted segments, going from the longer text
# to the shorter. (1, -1) is omitted because it is symmetric to (-1, 1).
_LENGTH_CHANGES = ((0, 0), (-1, 1), (-1, 0), (0, -1), (-1, -1), (-2, 0), (0, -2))


def find_similar_texts(texts: DataFrame, bucket_size: int = 32) -> DataFrame:
    """Find pairs within two edits: ``id_a``, ``id_b``, ``text_a``, ``text_b`` and ``distance``.

    Args:
        texts: Distinct values of ``text``, each with a unique ``id``. It is read several times.
        bucket_size: Buckets with more texts than this are split further instead of compared.
    """
    pairs = generate_candidate_pairs(texts, bucket_size)
    for side, other_side in (("a", "b"), ("b", "a")):
        lookup = texts.select(
            F.col("id").alias(f"id_{side}"), F.col("text").alias(f"text_{side}")
        )
        pairs = skew_aware_join(pairs, lookup, [f"id_{side}"], f"id_{other_side}")
    distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    return pairs.withColumn("distance", evaluate_once(distance)).filter(
        F.col("distance") >= 0
    )


def generate_candidate_pairs(texts: DataFrame, bucket_size: int) -> DataFrame:
    """Return distinct candidate pairs, with ``id_a < id_b``, that include every true match.

    Each text is indexed as an *anchor*, which defines the segment boundaries, and as a possible
    edit of an anchor of the same length or one or two characters longer.
    """
    length_diff = F.explode(F.lit(list(range(MAX_EDITS + 1)))).alias("extra")
    anchor_length = F.length("text") + F.col("extra")
    with_signature = texts.select(
        "id", "text", evaluate_once(_parity_signature(F.col("text"))).alias("tally")
    )
    pending = with_signature.select("*", length_diff).select(
        "id",
        "tally",
        "text",
        anchor_length.alias("anchor_length"),
        anchor_length.cast("long").alias("bucket"),
        (F.col("extra") == 0).alias("is_anchor"),
    )
    candidate_dfs = []
    with Workspace(texts.sparkSession) as workspace:
        while True:
            entries = _refine_buckets(checkpoint(pending))
            large_buckets = workspace.table(find_large_buckets(entries, bucket_size))
            skew = detect_skew(
                large_buckets.filter("not is_crowded"), ["bucket"], "id", weight="load"
            )
            buckets_to_split = large_buckets.filter("is_crowded")
            if buckets_to_split.isEmpty():
                return materialize(
                    union_by_name(
                        [*candidate_dfs, pair_within_buckets(entries, skew, "tally")]
                    ).distinct()
                )
            needs_split = F.col("is_crowded").isNotNull()
            flagged = broadcast_or_salted_join(
                entries, buckets_to_split, ["bucket"], "id", weight="load"
            ).drop("load")
            flagged = workspace.table(
                flagged.withColumn("text", F.when(needs_split, F.col("text")))
            )
            candidate_dfs.append(
                pair_within_buckets(flagged.filter(~needs_split), skew, "tally")
            )
            pending = flagged.filter(needs_split).drop("is_crowded")


def find_large_buckets(entries: DataFrame, bucket_size: int) -> DataFrame:
    """Find buckets that need splitting (``is_crowded``) or whose ``load`` exceeds the task limit.

    Splitting only helps buckets with many anchors, and once the remainder is two characters all
    of a bucket's anchors match. Other large buckets are compared unsplit, across several tasks.
    """
    n_anchors = F.count_if("is_anchor")
    needs_split = (n_anchors > bucket_size) & (F.max("anchor_length") > MAX_EDITS)
    load = F.count("*") * F.greatest(F.least(n_anchors, F.lit(bucket_size)), F.lit(1))
    sizes = entries.groupBy("bucket").agg(
        needs_split.alias("is_crowded"), load.alias("load")
    )
    return sizes.filter(
        F.col("is_crowded") | (F.col("load") > rows_per_task(entries.sparkSession))
    )


def pair_within_buckets(
    entries: DataFrame, skew: Skew, signature_col: str | None = None
) -> DataFrame:
    """Pair each entry with every other anchor in its bucket, with ``id_a < id_b``.

    If ``signature_col`` is given, prune pairs whose parity signatures rule out a match.
    """
    signature = F.col(signature_col) if signature_col else F.lit(0)
    probes = entries.select("bucket", "id", signature.alias("bits"))
    anchors = entries.filter("is_anchor").select(
        "bucket", F.col("id").alias("anchor"), signature.alias("anchor_bits")
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so broadcast is unsafe.
    if skew.hot_keys.isEmpty():
        pairs = probes.join(anchors.hint("merge"), "bucket")
    else:
        pairs = salted_join(probes, anchors, ["bucket"], "inner", skew, "merge")
    is_candidate = (
        F.bit_count(F.col("bits").bitwiseXOR(F.col("anchor_bits"))) <= 2 * MAX_EDITS
    )
    return pairs.filter(is_candidate & (F.col("id") != F.col("anchor"))).select(
        F.least("id", "anchor").alias("id_a"), F.greatest("id", "anchor").alias("id_b")
    )


def _parity_signature(text: Column) -> Column:
    """Build a 64-bit signature by flipping one bit per character. An edit changes at most two.

    Letters map to the lower 32 bits so that they never collide with digits.
    """

    def flip_bit(acc: Column, character: Column) -> Column:
        code = F.ascii(character)
        bit_index = F.when(code < 64, code).otherwise(code % 32)
        return acc.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), flip_bit)


def _segment_deletion_patterns(length_diff: int) -> list[tuple[int, ...]]:
    """List the two-segment deletions for a text ``length_diff`` characters shorter than its anchor.

    Each pattern holds the segment bounds of two spans, followed by their length changes. Adjacent
    segments are merged into one span, since it does not matter which of them contains an edit.
    """
    patterns = []
    changes = [pair for pair in _LENGTH_CHANGES if sum(pair) == -length_diff]
    for first, second in combinations(range(SEGMENTS), 2):
        if second == first + 1:
            patterns.append(
                (first, second + 1, second + 1, second + 1, -length_diff, 0)
            )
        else:
            patterns += [
                (first, first + 1, second, second + 1, *pair) for pair in changes
            ]
    return patterns


def _refine_buckets(entries: DataFrame) -> DataFrame:
    """Split buckets by hashing the retained segments; ``text`` becomes the deleted segments."""
    patterns = nested_literal(
        [_segment_deletion_patterns(n) for n in range(MAX_EDITS + 1)],
        "array<array<array<int>>>",
    )
    *bounds, first_change, second_change = (F.col("cut")[index] for index in range(6))
    text = F.col("text")
    length = F.col("anchor_length")

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * length / SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return text.substr(start + 1, end - start)

    # Start and end offsets of the two deleted spans in this entry's own text.
    shifts = (0, first_change, first_change, first_change + second_change)
    a, b, c, d = (segment_start(bound) + shift for bound, shift in zip(bounds, shifts))
    retained_segments = [
        slice_text(F.lit(0), a),
        slice_text(b, c),
        slice_text(d, length + shifts[-1]),
    ]
    return (
        entries.withColumn("cut", F.explode(F.get(patterns, length - F.length(text))))
        .filter((a <= b) & (c <= d))
        .select(
            "id",
            "tally",
            F.concat(slice_text(a, b), slice_text(c, d)).alias("text"),
            (b - a + d - c - first_change - second_change).alias("anchor_length"),
            F.xxhash64("bucket", bounds[0], bounds[-1], *retained_segments).alias(
                "bucket"
            ),
            (F.col("is_anchor") & (first_change == 0) & (second_change == 0)).alias(
                "is_anchor"
            ),
        )
    )
