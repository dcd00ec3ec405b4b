"""Session options that control how work is partitioned. They never affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.stocklens.rowsPerTask"
LARGE_FILE_BYTES = "spark.stocklens.largeFileBytes"


def rows_per_task(spark: SparkSession) -> int:
    """Return how many rows of one join key, or lines of one large file, may go to one task."""
    return int(spark.conf.get(ROWS_PER_TASK, "10000"))


def large_file_bytes(spark: SparkSession) -> int:
    """Return the size threshold above which an export file is parsed by multiple tasks."""
    return int(spark.conf.get(LARGE_FILE_BYTES, str(8 << 20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps whose cost is not proportional to data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
