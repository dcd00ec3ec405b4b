"""Near-duplicate clustering using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are linked to the one with the smallest id, which
   becomes their representative.
2. Every bucket links its members to its smallest id, the hub: n - 1 edges instead of n² / 2.
3. Each star is verified on full shingle sets, in size-bounded work units called cells. Members
   that do not match the hub may still match each other, so they are also tried as hubs.
4. Splitting a large star across cells can miss edges between those cells. Large stars with mostly
   the same members, such as documents generated from one template, form a candidate group
   (``cloud``). Each member is encoded once as its symmetric difference from the group's common
   shingles, which is enough to compute edges exactly. Only outliers (``is_stray``), the members
   outside the group's largest cluster, can gain an edge, so their differences are compared with
   those of the other members block by block.

Pairs are never materialized as rows, and no task holds more than two cells of texts or differences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stocklens.llm.arrays import apply_text_udf, iter_text_slices
from stocklens.llm.columns import hint_shuffle_hash, unwrap_rows, wrap_rows
from stocklens.llm.minhash import SIGNATURE_SCHEMA, MinHash
from stocklens.operators.graph import connected_components
from stocklens.operators.joins import detect_skew, salted_join, union_by_name
from stocklens.scratch import Workspace, materialize
from stocklens.tuning import shuffle_partitions

CELL_BYTES = 4 << 20

# Per-row overhead added to each text or difference, so that a cell's row count is bounded too.
_MEMBER_BYTES = 8 << 10
_DIFFERENCE_BYTES = 48

_DIFFERENCES_SCHEMA = "cloud long, id long, root long, is_stray boolean, n_shingles long, difference array<long>"


def cluster_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Cluster documents into connected components by full-text similarity.

    Returns one row per input row: the integer id, ``n_shingles``, ``component_id`` (the cluster's
    smallest id) and ``kept`` (whether the row has that id). Other columns are ignored.

    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document with multiple texts. A row with a null id has no cluster and is kept. Texts are
    compared in full regardless of length, and empty input returns no rows.
    ``cell_bytes`` controls how work is partitioned and never changes the result.
    """
    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column)).toDF(
        "id", "text"
    )
    signature = apply_text_udf(
        minhash.signatures, SIGNATURE_SCHEMA, F.col("text")
    ).alias("signature")
    weight = (F.octet_length("text").cast("long") + _MEMBER_BYTES).alias("weight")
    with Workspace(documents.sparkSession) as workspace:
        signatures = workspace.table(
            texts.select("id", weight, signature).select("id", "weight", "signature.*")
        )
        valid = signatures.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        representatives = workspace.table(
            valid.groupBy("digest", "buckets").agg(
                F.min("id").alias("first"),
                F.max("weight").alias("weight"),
                _group_size(),
            )
        )
        repeated = representatives.filter(F.col("size") > 1).select(
            "digest", "first", "size"
        )
        duplicates = _salted_join_groups(
            valid.select("id", "digest"), repeated, "digest"
        )
        edges = _find_similarity_edges(
            workspace, texts, representatives, minhash, cell_bytes
        )
        roots = connected_components(
            duplicates.select("id", "first").union(edges)
        ).toDF("id", "root")
        return materialize(
            signatures.join(roots, "id", "left").select(
                F.col("id").alias(id_column),
                "n_shingles",
                F.coalesce("root", "id").alias("component_id"),
                F.col("root").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    other_versions: DataFrame | None = None,
) -> DataFrame:
    """Return one unmodified document per cluster, as chosen by ``cluster_near_duplicates``.

    Rows with the same id and text are deduplicated to the one whose JSON serialization sorts
    first. Rows with a null id are all kept.

    Args:
        other_versions: Additional texts for the same document ids, such as the texts before
            cleaning. Two documents match if any of their texts do.
    """
    versions = [documents] if other_versions is None else [documents, other_versions]
    texts = union_by_name(
        version.select(id_column, text_column) for version in versions
    )
    clusters = cluster_near_duplicates(texts, minhash, id_column, text_column)
    wrapped = wrap_rows(documents, id=F.col(id_column).cast("long"))
    dropped_ids = clusters.filter(~F.col("kept")).select(
        F.col(id_column).alias("id"), "kept"
    )
    ids = union_by_name([wrapped.select("id"), dropped_ids]).groupBy("id")
    ids = ids.agg((F.count("kept") == 0).alias("kept"), _group_size()).dropna()
    affected_ids = materialize(ids.filter(~F.col("kept") | (F.col("size") > 1)))
    deduplicated = wrapped.join(
        hint_shuffle_hash(affected_ids), "id", "left_anti"
    ).select("row")
    repeated_ids = affected_ids.filter("kept")
    if not repeated_ids.isEmpty():
        first_rows = (
            wrapped.join(hint_shuffle_hash(repeated_ids), "id", "left_semi")
            .groupBy("id", F.col("row")[text_column])
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        deduplicated = deduplicated.union(first_rows.select("row"))
    return unwrap_rows(deduplicated)


def build_star_edges(workspace: Workspace, representatives: DataFrame) -> DataFrame:
    """Pair each ``id`` with the ``hub`` of every bucket it shares, including hub self-edges."""
    members = representatives.select(
        F.col("first").alias("id"), "weight", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(F.min("id").alias("hub"), _group_size())
    shared = hint_shuffle_hash(workspace.table(buckets.filter(F.col("size") > 1)))
    return (
        _salted_join_groups(members, shared, "bucket")
        .select("hub", "id", "weight")
        .distinct()
    )


def _find_similarity_edges(
    workspace: Workspace,
    df: DataFrame,
    representatives: DataFrame,
    minhash: MinHash,
    cell_bytes: int,
) -> DataFrame:
    """Return edges between representatives with the same connectivity as their verified matches."""
    edges = workspace.table(build_star_edges(workspace, representatives))
    texts = workspace.table(
        df.join(hint_shuffle_hash(edges.select("id").distinct()), "id", "left_semi")
    )
    n_cells = F.ceil(F.sum("weight") / cell_bytes).alias("n_cells")
    stars = workspace.table(edges.groupBy("hub").agg(n_cells, _group_size()))

    all_cells = F.sequence(F.lit(0), F.col("n_cells") - 1)
    assigned_cell = F.array(_id_salt(F.col("n_cells")))
    cells = _salted_join_groups(edges, stars, "hub").withColumn(
        "part",
        F.explode(
            F.when(F.col("id") == F.col("hub"), all_cells).otherwise(assigned_cell)
        ),
    )
    cells = cells.select("hub", "part", "id", F.col("id").alias("root"))
    verified_edges = workspace.table(_confirm(cells, ["hub", "part"], texts, minhash))

    large_stars = stars.filter(F.col("n_cells") > 1)
    if large_stars.isEmpty():
        return verified_edges
    roots = connected_components(verified_edges).toDF("id", "root")
    members = _salted_join_groups(edges, large_stars, "hub").join(roots, "id", "left")
    members = workspace.table(members.withColumn("root", F.coalesce("root", "id")))
    texts = _filter_candidate_texts(workspace, texts, members, minhash, cell_bytes)
    groups = _build_candidate_groups(
        workspace, members.join(texts.select("id"), "id", "left_semi")
    )
    differences = workspace.table(
        _compute_shingle_differences(workspace, groups, texts, minhash, cell_bytes)
    )
    return roots.union(
        _find_outlier_edges(
            _build_outlier_cells(workspace, differences, minhash, cell_bytes), minhash
        )
    )


def _build_candidate_groups(workspace: Workspace, members: DataFrame) -> DataFrame:
    """Merge stars into candidate groups (``cloud``) and return each group's members.

    A star's group key is the most frequent of its members' largest stars.
    """
    largest_stars = members.groupBy("id").agg(
        F.max(F.struct("n_cells", "hub"))["hub"].alias("cloud")
    )
    groups = workspace.table(
        _most_frequent_by_key(members.join(largest_stars, "id"), "hub", "cloud")
    )
    assigned = _salted_join_groups(members, groups, "hub").select(
        "cloud", "id", "root", "weight"
    )
    return workspace.table(assigned.distinct())


def _compute_shingle_differences(
    workspace: Workspace,
    members: DataFrame,
    texts: DataFrame,
    minhash: MinHash,
    cell_bytes: int,
) -> DataFrame:
    """Compute each text's symmetric ``difference`` from its group's common shingles.

    Groups without outliers are skipped. The common shingles are those found in most texts of the
    group's first cell. Any other reference set would give the same edges, only with longer
    differences.
    """

    def find_common_shingles(cell: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            np.concatenate(minhash.sets(cell["text"])), return_counts=True
        )
        common = shingles[2 * counts > len(cell)].view(np.int64)
        return cell.select(["cloud", "n_cells"])[:1].append_column(
            "common", pa.array([common])
        )

    def compute_differences(cell: pa.Table) -> pa.Table:
        common = pc.list_flatten(cell["common"]).to_numpy()
        text_rows = cell.filter(cell["text"].is_valid())
        shingle_sets = [
            shingles.view(np.int64) for shingles in minhash.sets(text_rows["text"])
        ]
        diffs = pa.array(
            [np.setxor1d(s, common, True) for s in shingle_sets], pa.list_(pa.int64())
        )
        sizes = pa.array(map(len, shingle_sets), pa.int64())
        metadata = text_rows.select(["cloud", "id", "root", "is_stray"])
        return metadata.append_column("n_shingles", sizes).append_column(
            "difference", diffs
        )

    n_cells = F.ceil(F.sum("weight") / cell_bytes).alias("n_cells")
    stats = members.groupBy("cloud").agg(
        n_cells, (F.min("root") < F.max("root")).alias("is_mixed")
    )
    core_roots = _most_frequent_by_key(members, "cloud", "root").withColumnRenamed(
        "root", "core"
    )
    groups = workspace.table(stats.filter("is_mixed").join(core_roots, "cloud"))
    columns = {
        "part": _id_salt(F.col("n_cells")),
        "is_stray": F.col("root") != F.col("core"),
    }
    assigned = workspace.table(
        _salted_join_groups(members, groups, "cloud").withColumns(columns)
    )
    common = (
        _group_by_cell(assigned.filter("part = 0").join(texts, "id"), ["cloud"])
        .applyInArrow(
            find_common_shingles, "cloud long, n_cells long, common array<long>"
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_cells") - 1)))
    )
    cells = _group_by_cell(
        union_by_name([assigned.join(texts, "id"), common]), ["cloud", "part"]
    )
    return cells.applyInArrow(compute_differences, _DIFFERENCES_SCHEMA).filter(
        F.col("n_shingles") > 0
    )


def _build_outlier_cells(
    workspace: Workspace, differences: DataFrame, minhash: MinHash, cell_bytes: int
) -> DataFrame:
    """Pair each block of a group's outliers with every block of their potential matches."""
    is_outlier = F.col("is_stray")
    n_differences = F.size("difference").cast("long")
    members = differences.withColumn(
        "excess", minhash.excess(F.col("n_shingles"), n_differences)
    )

    def count_blocks(condition: Column) -> Column:
        n_bytes = F.when(condition, 8 * n_differences + _DIFFERENCE_BYTES).otherwise(0)
        return F.ceil(F.sum(n_bytes) / cell_bytes)

    group_stats = members.groupBy("cloud").agg(
        count_blocks(is_outlier).alias("n_stray"),
        count_blocks(~is_outlier).alias("n_core"),
        F.min(F.when(is_outlier, F.col("excess"))).alias("least_excess"),
        _group_size(),
    )
    n_outlier = F.col("n_stray")
    n_core = F.col("n_core")
    block = F.when(is_outlier, _id_salt(n_outlier)).otherwise(
        n_outlier + _id_salt(n_core)
    )
    other_blocks = F.sequence(
        F.lit(0), n_outlier + F.when(is_outlier, n_core).otherwise(0) - 1
    )
    paired = (
        _salted_join_groups(members, workspace.table(group_stats), "cloud")
        .filter(
            minhash.makes_up_for(n_differences, F.col("excess") + F.col("least_excess"))
        )
        .select("*", block.alias("own"), F.explode(other_blocks).alias("other"))
    )
    low = F.least("own", "other").alias("low")
    high = F.greatest("own", "other").alias("high")
    return paired.select("cloud", low, high, "root", "excess", "difference")


def _find_outlier_edges(cells: DataFrame, minhash: MinHash) -> DataFrame:
    """Find edges between ``root`` clusters by comparing shingle differences within each cell."""

    def merge_clusters(members: pa.Table) -> pa.Table:
        roots = members["root"].to_numpy()
        excess = members["excess"].to_numpy()
        differences = members["difference"].combine_chunks()
        return _get_root_updates(
            roots, minhash.merge_by_differences(differences, excess, roots)
        )

    return _group_by_cell(cells, ["cloud", "low", "high"]).applyInArrow(
        merge_clusters, "node long, root long"
    )


def _filter_candidate_texts(
    workspace: Workspace,
    texts: DataFrame,
    members: DataFrame,
    minhash: MinHash,
    cell_bytes: int,
) -> DataFrame:
    """Keep the member texts that share enough shingles with the others to possibly match one.

    This keeps the work linear when a common passage puts many unrelated documents in one bucket.
    Shingles are counted per hash range and shuffled as lists, once per slice of texts.
    """
    texts = texts.join(members.select("id"), "id", "left_semi")
    texts = workspace.table(texts.withColumn("owner", F.xxhash64("text")))
    n_ranges = math.ceil(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] / cell_bytes
    )
    list_columns = ["shingle", "owner", "n_shingles"]

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (b[rows] for b in batches for rows in iter_text_slices(b["text"])):
            shingle_sets = minhash.sets(batch["text"])
            sizes = np.array([len(s) for s in shingle_sets])
            shingles, first_idx, counts = np.unique(
                np.concatenate(shingle_sets), True, return_counts=True
            )
            text_idx = np.repeat(np.arange(len(shingle_sets)), sizes)[first_idx]
            columns = [
                (shingles % np.uint64(n_ranges)).view(np.int64),
                shingles.view(np.int64),
                batch["owner"].take(pa.array(text_idx, mask=counts > 1)),
                sizes[text_idx],
            ]
            ranges = pa.table(columns, ["range", *list_columns]).group_by(
                "range", use_threads=False
            )
            yield from ranges.aggregate(
                [(name, "list") for name in list_columns]
            ).to_batches()

    def count_unshared_shingles(lists: pa.Table) -> pa.Table:
        occurrences = pa.table(
            {name: pc.list_flatten(lists[f"{name}_list"]) for name in list_columns}
        )
        _, first_idx, counts = np.unique(
            occurrences["shingle"].to_numpy(), True, return_counts=True
        )
        unshared = occurrences.take(first_idx[counts == 1]).drop_null()
        return unshared.group_by(list_columns[1:], use_threads=False).aggregate(
            [("shingle", "count")]
        )

    schema = ", ".join(
        ["range long", *(f"{name}_list array<long>" for name in list_columns)]
    )
    unshared_counts = (
        texts.mapInArrow(partition_shingles, schema)
        .groupBy("range")
        .applyInArrow(
            count_unshared_shingles, "owner long, n_shingles long, shingle_count long"
        )
        .groupBy("owner", "n_shingles")
        .agg(F.sum("shingle_count").alias("n_private"))
    )
    n_shingles = F.col("n_shingles")
    unmatchable = unshared_counts.filter(
        ~minhash.reaches(n_shingles - F.col("n_private"), n_shingles)
    )
    return workspace.table(texts.join(unmatchable, "owner", "left_anti").drop("owner"))


def _confirm(
    cells: DataFrame, cell_keys: list[str], texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find edges between ``root`` clusters by comparing full shingle sets within each cell."""

    def merge_clusters(members: pa.Table) -> pa.Table:
        shingle_sets = minhash.sets(members["text"])
        roots = members["root"].to_numpy()[[len(s) > 0 for s in shingle_sets]]
        return _get_root_updates(
            roots, minhash.merge_classes([s for s in shingle_sets if len(s)], roots)
        )

    return _group_by_cell(cells.join(texts, "id"), cell_keys).applyInArrow(
        merge_clusters, "node long, root long"
    )


def _group_by_cell(df: DataFrame, cell_keys: list[str]) -> GroupedData:
    # Cells cost more than their size suggests, so pin the partition count to prevent coalescing.
    return df.repartition(shuffle_partitions(df.sparkSession), *cell_keys).groupBy(
        *cell_keys
    )


def _get_root_updates(before: np.ndarray, after: np.ndarray) -> pa.Table:
    return pa.table({"node": before[before != after], "root": after[before != after]})


def _most_frequent_by_key(members: DataFrame, key: str, value: str) -> DataFrame:
    """Return the most frequent value and the total row count (``size``) for each key."""
    counts = members.groupBy(key, value).agg(_group_size())
    most_frequent = F.max(F.struct("size", value))[value].alias(value)
    return counts.groupBy(key).agg(most_frequent, F.sum("size").alias("size"))


def _salted_join_groups(
    members: DataFrame, groups: DataFrame, join_key: str
) -> DataFrame:
    """Join members to their group's row, salting the keys of groups with a large ``size``."""
    skew = detect_skew(groups, [join_key], "id", weight="size")
    return salted_join(members, groups.drop("size"), [join_key], "inner", skew)


def _group_size() -> Column:
    return F.count("*").alias("size")


def _id_salt(n_parts: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_parts)
