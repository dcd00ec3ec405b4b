"""Write branch reports with one partition directory per branch."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem, join_path
from stocklens.sinks.stored_table import StoredTable
from stocklens.tuning import shuffle_partitions

ROWS_PER_PIECE = 250_000
# Accented Portuguese letters and their ASCII equivalents.
_ACCENTED = "áàâãçéêíóôõúü"
_PLAIN = "aaaaceeiooouu"
# Spark's partition name for null or empty values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def branch_directory(folder: Column) -> Column:
    """Build a folder's partition name, such as ``sao_paulo-<digest>`` for ``São Paulo``.

    Every name becomes a truncated, filesystem-safe slug followed by a hash of the full name,
    which avoids collisions between similar names.
    """
    slug = F.regexp_replace(
        F.translate(F.lower(folder), _ACCENTED, _PLAIN), "[^a-z0-9]+", "_"
    )
    return F.concat_ws("-", slug.substr(1, 100), F.sha1(folder).substr(1, 12))


def write_by_folder(reports: DataFrame, table: StoredTable) -> None:
    """Write ranked reports partitioned by ``branch``, splitting large reports across tasks."""
    folder = F.col("folder")
    chunk_id = F.floor(F.col("position") / ROWS_PER_PIECE)
    repartitioned = reports.repartition(
        shuffle_partitions(reports.sparkSession), folder, chunk_id
    )
    rows = repartitioned.withColumn("branch", branch_directory(folder))
    table.replace_with(partial(_write_branches, rows), rows.schema)


def _write_branches(rows: DataFrame, path: str) -> None:
    """Write the rows in the directory layout of ``partitionBy("branch")``.

    Most reports are small, so per-file overhead dominates. On a mounted disk, Hadoop spawns a
    ``chmod`` process for every directory, file and checksum unless its native library is loaded,
    then moves the directories into place one by one. Arrow avoids both costs. Other file systems
    use Spark's writer, which has their configuration and credentials.
    """
    fs = FileSystem(rows.sparkSession)
    scheme, _, location = fs.qualified(path).partition(":")
    if scheme == "file":
        _write_to_mount(rows, location)
        fs.publish(join_path(path, "_SUCCESS"), "")
    else:
        rows.write.partitionBy("branch").parquet(path)


def _write_to_mount(rows: DataFrame, root: str) -> None:
    """Write one Parquet file per task and branch, streaming one Arrow batch at a time.

    Files are committed atomically and named by partition ID, so a retry overwrites its own output.
    The helpers are nested so they are pickled by value and executors do not need this library.
    """

    def split_by_branch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            branches = pc.run_end_encode(batch["branch"])
            report = batch.drop_columns(["branch"])
            run_ends = branches.run_ends.to_pylist()
            for branch, start, end in zip(
                branches.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield branch or _NULL_PARTITION, report.slice(start, end - start)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        filename = f"part-{task_context.partitionId():05d}.snappy.parquet"
        for branch, branch_batches in groupby(
            split_by_branch(batches), key=itemgetter(0)
        ):
            directory = os.path.join(root, f"branch={branch}")
            temp_path = os.path.join(
                directory, f".{filename}.{task_context.taskAttemptId()}"
            )
            os.makedirs(directory, exist_ok=True)
            _, first_batch = next(branch_batches)
            with (
                pa.output_stream(
                    temp_path, compression=None, buffer_size=1 << 16
                ) as stream,
                pq.ParquetWriter(
                    stream, first_batch.schema, store_schema=False
                ) as writer,
            ):
                writer.write_batch(first_batch)
                for _, batch in branch_batches:
                    writer.write_batch(batch)
            os.replace(temp_path, os.path.join(directory, filename))
        return iter(())

    write_df = rows.sortWithinPartitions("branch", "position").mapInArrow(
        write_partition, "branch string"
    )
    write_df.write.format("noop").mode("append").save()
