"""Binary token shards in training order.

Document tokens are concatenated into one stream and split into fixed-length sequences. A keyed
Feistel permutation assigns each sequence a slot without a sort or a lookup table. Each shard
stores a contiguous range of slots, so the file and offset of any slot can be computed directly.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem, escape_glob, join_path
from stocklens.llm.arrays import (
    SLICE_BYTES,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    iter_text_slices,
)
from stocklens.llm.task_files import create_file, open_file
from stocklens.llm.tokens import Tokenizer
from stocklens.scratch import Workspace, write_table
from stocklens.tuning import shuffle_partitions

LAYOUT_FILE = "layout.json"
INDEX_SCHEMA = (
    "doc_id long, token_start long, n_tokens long, tokens_crc32 long, "
    "sequence long, slot long, position long, shard long, byte_offset long"
)

_RUNS_SCHEMA = (
    "part int, start long, doc_id long, token_start long, n_tokens long, tokens binary"
)
_SEGMENTS_SCHEMA = "doc_id long, token_start long, sequence long, slot long, position long, tokens binary"
_RUN_TOKENS = 1 << 13
_FEISTEL_ROUNDS = 6


def permute(indexes: np.ndarray, size: int, key: str) -> np.ndarray:
    """Map each index to its position in a keyed permutation of ``range(size)``.

    A balanced Feistel network permutes a domain rounded up to a power of four. Out-of-range
    results are permuted again until they are in range (cycle-walking; Black and Rogaway, 2002).
    """
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = np.frombuffer(
        hashlib.sha512(key.encode()).digest(), "<u8", _FEISTEL_ROUNDS
    )
    slots = indexes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= size]
    return slots.astype(np.int64)


@dataclass(frozen=True)
class TokenShards:
    """Layout and readers for a set of shards. The final sequence is padded with ``end_of_text``."""

    folder: str
    key: str
    dtype: str
    end_of_text: int
    n_tokens: int
    sequence_length: int
    sequences_per_shard: int

    @classmethod
    def open(cls, folder: str) -> TokenShards:
        """Load the shard layout without a Spark session. Fails if the write did not complete."""
        with open_file(join_path(folder, LAYOUT_FILE)) as stream:
            return cls(**json.loads(stream.read()) | {"folder": folder})

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def token_bytes(self) -> int:
        return np.dtype(self.dtype).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    def path(self, shard: int) -> str:
        return join_path(self.folder, f"shard-{shard:08d}.bin")

    def blocks(
        self, start: int = 0, stop: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first slot, sequence matrix) pairs in training order, from slot ``start``."""
        stop = self.n_sequences if stop is None else min(stop, self.n_sequences)
        while start < stop:
            shard, slot_in_shard = divmod(start, self.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * self.sequences_per_shard)
            with open_file(self.path(shard)) as stream:
                stream.seek(slot_in_shard * self.stride)
                while n_rows := min(shard_stop - start, SLICE_BYTES // self.stride + 1):
                    ids = np.frombuffer(stream.read(n_rows * self.stride), self.dtype)
                    yield start, ids.reshape(n_rows, self.sequence_length)
                    start += n_rows

    def sequences(self, spark: SparkSession, start: int = 0) -> DataFrame:
        """Read each sequence's ``slot`` and ``token_ids`` in parallel, from slot ``start``."""
        per_shard = self.sequences_per_shard
        qualified_shards = replace(
            self, folder=FileSystem(spark).qualified(self.folder)
        )

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                first_slot = shard * per_shard
                for slot, ids in qualified_shards.blocks(
                    max(start, first_slot), first_slot + per_shard
                ):
                    offsets = (
                        np.arange(len(ids) + 1, dtype=np.int32) * self.sequence_length
                    )
                    token_ids = pa.ListArray.from_arrays(
                        offsets, ids.ravel().astype(np.int32)
                    )
                    yield pa.record_batch(
                        {"slot": slot + np.arange(len(ids)), "token_ids": token_ids}
                    )

        shard_ids = spark.range(
            start // per_shard, self.n_shards, 1, shuffle_partitions(spark)
        )
        return shard_ids.mapInArrow(read_shards, "slot long, token_ids array<int>")

    def index(self, spark: SparkSession) -> DataFrame:
        """Read the index, which has one ``INDEX_SCHEMA`` row locating each document segment."""
        reader = spark.read.schema(INDEX_SCHEMA).option("recursiveFileLookup", "true")
        return reader.parquet(join_path(escape_glob(self.folder), "index"))


def write_token_shards(
    documents: DataFrame,
    tokenizer: Tokenizer,
    folder: str,
    key: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    n_waves: int = 4,
) -> TokenShards:
    """Tokenize documents in full and write shards to a new folder, shuffled with seed ``key``.

    The output depends on the rows, the key, the sequence length and the shard size, but not on
    input partitioning. Every row is written, including those with null or duplicate ids; a null
    or empty text produces only the end-of-text token. Empty input produces no shards. Other
    columns are ignored.

    Args:
        n_waves: Number of write passes. Each wave writes one range of shards, which limits
            shuffle storage to that range's tokens, but rescans the tokenized corpus.
    """
    if min(sequence_length, sequences_per_shard, n_waves) < 1:
        raise ValueError("the lengths and the number of waves must be positive")
    spark = documents.sparkSession
    folder = FileSystem(spark).qualified(folder)
    if FileSystem(spark).names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    input_df = documents.select(
        F.col(id_column).cast("long"), F.col(text_column).cast("string")
    )
    n_parts = shuffle_partitions(spark)
    with Workspace(spark) as workspace:
        runs = _build_token_runs(input_df.toDF("doc_id", "text"), tokenizer, n_parts)
        runs = workspace.table(runs, compression="zstd")
        token_counts = dict(runs.groupBy("part").agg(F.sum("n_tokens")).collect())
        partition_offsets = lengths_to_offsets(
            [token_counts.get(part, 0) for part in range(n_parts)]
        )
        shards = TokenShards(
            folder,
            key,
            tokenizer.dtype.str,
            tokenizer.end_of_text,
            int(partition_offsets[-1]),
            sequence_length,
            sequences_per_shard,
        )
        shards_per_wave = max(-(-shards.n_shards // n_waves), 1)
        for first_shard in range(0, max(shards.n_shards, 1), shards_per_wave):
            wave = range(first_shard, first_shard + shards_per_wave)
            index_df = _write_wave(
                _pieces(runs, partition_offsets, shards, wave), shards, wave
            )
            write_table(index_df, join_path(folder, "index", f"from-{first_shard:08d}"))
    FileSystem(spark).publish(
        join_path(folder, LAYOUT_FILE), json.dumps(asdict(shards))
    )
    return shards


def _build_token_runs(
    documents: DataFrame, tokenizer: Tokenizer, n_parts: int
) -> DataFrame:
    """Tokenize documents into bounded runs, each with a ``start`` offset within its partition.

    The stream is sorted and range-partitioned by hash. This balances the partitions, spreads out
    duplicate texts, and makes the order independent of the partition count.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in (
            b[row_slice] for b in batches for row_slice in iter_text_slices(b["text"])
        ):
            encoded = list(tokenizer.encode(batch["text"]))
            n_runs = np.array(
                [-(-len(ids) // _RUN_TOKENS) for ids in encoded], np.int64
            )
            row_idx, run_idx = expand_ranges(np.zeros_like(n_runs), n_runs)
            token_starts = run_idx * _RUN_TOKENS
            runs = [
                encoded[i][pos : pos + _RUN_TOKENS]
                for i, pos in zip(row_idx, token_starts)
            ]
            offsets = start + lengths_to_offsets([len(run) for run in runs])
            start = offsets[-1]
            yield pa.record_batch(
                {
                    "part": batch["part"].take(row_idx),
                    "start": offsets[:-1],
                    "doc_id": batch["doc_id"].take(row_idx),
                    "token_start": token_starts,
                    "n_tokens": np.diff(offsets),
                    "tokens": pa.array([run.tobytes() for run in runs], pa.binary()),
                }
            )

    hashed_df = documents.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32)
    )
    bucketed_df = hashed_df.withColumn(
        "part", F.shiftright(F.col("draw") * n_parts, 32).cast("int")
    )
    sorted_df = bucketed_df.repartitionById(n_parts, "part").sortWithinPartitions(
        "draw", "doc_id", "text"
    )
    return sorted_df.mapInArrow(tokenize_partition, _RUNS_SCHEMA)


def _pieces(
    runs: DataFrame, partition_offsets: np.ndarray, shards: TokenShards, wave: range
) -> DataFrame:
    """Split runs at sequence boundaries and keep the segments in this wave's shards."""
    seq_len = shards.sequence_length
    token_bytes = shards.token_bytes

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            b[row_slice] for b in batches for row_slice in iter_text_slices(b["tokens"])
        ):
            starts = (
                partition_offsets[batch["part"].to_numpy()] + batch["start"].to_numpy()
            )
            ends = starts + batch["n_tokens"].to_numpy()
            run_idx, sequence = expand_ranges(
                starts // seq_len, (ends - 1) // seq_len - starts // seq_len + 1
            )
            slot = permute(sequence, shards.n_sequences, shards.key)
            shard = slot // shards.sequences_per_shard
            in_wave = (shard >= wave.start) & (shard < wave.stop)
            run_idx = run_idx[in_wave]
            sequence = sequence[in_wave]
            slot = slot[in_wave]
            slice_starts = np.maximum(sequence * seq_len - starts[run_idx], 0)
            slice_ends = (sequence + 1) * seq_len - starts[run_idx]
            tokens = batch["tokens"].take(run_idx).to_pylist()
            segments = [
                ids[a:b]
                for ids, a, b in zip(
                    tokens, slice_starts * token_bytes, slice_ends * token_bytes
                )
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(run_idx),
                    "token_start": batch["token_start"].to_numpy()[run_idx]
                    + slice_starts,
                    "sequence": sequence,
                    "slot": slot,
                    "position": (starts[run_idx] + slice_starts) % seq_len,
                    "tokens": pa.array(segments, pa.binary()),
                }
            )

    slot_in_shard = F.col("slot") % shards.sequences_per_shard
    return runs.mapInArrow(split_runs, _SEGMENTS_SCHEMA).withColumns(
        {
            "n_tokens": F.expr(f"octet_length(tokens) div {token_bytes}"),
            "tokens_crc32": F.crc32("tokens"),
            "shard": F.expr(f"slot div {shards.sequences_per_shard}"),
            "byte_offset": slot_in_shard * shards.stride
            + F.col("position") * token_bytes,
        }
    )


def _write_wave(segments: DataFrame, shards: TokenShards, wave: range) -> DataFrame:
    """Stream segments to their shard files and return them without the ``tokens`` column."""
    last_sequence = shards.n_sequences - 1
    last_length = shards.n_tokens - last_sequence * shards.sequence_length
    padding = np.full(
        shards.sequence_length - last_length, shards.end_of_text, shards.dtype
    )
    is_last_segment = (F.col("sequence") == last_sequence) & (
        F.col("position") + F.col("n_tokens") == last_length
    )
    padded_tokens = F.when(
        is_last_segment, F.concat("tokens", F.lit(padding.tobytes()))
    )

    def split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["shard"].to_numpy(), prepend=-1, append=-1)
            )
            yield from (
                batch[start:end] for start, end in pairwise(boundaries.tolist())
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, shard_batches in groupby(
            split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            with create_file(shards.path(shard)) as stream:
                for batch in shard_batches:
                    for tokens in batch["tokens"]:
                        stream.write(tokens.as_buffer())
                    yield batch.drop_columns(["tokens"])

    return (
        segments.withColumn("tokens", F.coalesce(padded_tokens, "tokens"))
        .repartitionById(len(wave), (F.col("shard") - wave.start).cast("int"))
        .sortWithinPartitions("slot", "position")
        .mapInArrow(write_partition, segments.drop("tokens").schema)
    )
