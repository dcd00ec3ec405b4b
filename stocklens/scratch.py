"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stocklens.filesystem import FileSystem, escape_glob, join_path
from stocklens.session import session_options, shared_folder

# Upstream shuffle files are no longer needed once the result has been written.
_SHUFFLE_CLEANUP_OPTIONS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return join_path(shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse by multiple consumers, preserving its partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and has accurate size statistics.
    Iterative jobs need that: size estimates multiply with each join and checkpoints retain them.
    """
    return _write_and_reload(
        rows, new_scratch_path(rows.sparkSession, "table"), partition_by
    )


class Workspace:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit.

    Results used after the block must be stored with ``materialize`` or ``checkpoint``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def table(self, rows: DataFrame, **write_options: str) -> DataFrame:
        """Materialize a DataFrame as a temporary table that exists until it is released."""
        path = new_scratch_path(self._spark, "work")
        table = _write_and_reload(rows, path, (), **write_options)
        self._folders[table] = path
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a table from cleanup when the ``with`` block exits."""
        del self._folders[table]
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the given workspace tables, which must not be read again."""
        for table in tables:
            FileSystem(self._spark).remove(self._folders.pop(table))


def write_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = (), **write_options: str
) -> None:
    """Write a new Parquet table and clean up its upstream shuffle files on the executors."""
    with session_options(rows.sparkSession, _SHUFFLE_CLEANUP_OPTIONS):
        rows.write.options(**write_options).partitionBy(*partition_by).parquet(path)


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: tuple[str, ...], **write_options: str
) -> DataFrame:
    write_table(rows, path, partition_by, **write_options)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
