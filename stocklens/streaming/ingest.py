"""Streaming ingestion of branch sales export files.

Ingestion uses two streams, each with an exactly-once file sink. The first parses small files in
the task that reads them, and queues the blocks of large files in its own sink. The second reads
that queue and distributes the blocks across tasks. As a result, no file is read twice, and only
the lines of large files are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from stocklens.filesystem import FileSystem, escape_glob
from stocklens.functions.text import normal_code, strip_to_null
from stocklens.operators.audit import check_lines
from stocklens.operators.joins import union_by_name
from stocklens.settings import Settings
from stocklens.sources.delimited import is_well_formed
from stocklens.sources.file_table import (
    BLOCK_TYPE,
    parse_large_file_blocks,
    parse_small_files,
)
from stocklens.sources.tables import file_stream

_SCHEMA = (
    "folder string, line_no long, product_code string, brand string, quantity long, "
    "invoice_date date, reason string, text string, outcome string"
)


def ingest_exports(
    files_df: DataFrame, path: str, settings: Settings
) -> DataStreamWriter:
    """Append every line of incoming sales files to ``path`` as staged, quarantined or queued.

    All outcomes are partitions of one file sink, so a single commit writes them exactly once. The
    lines of a large file stay queued until ``large_file_ingest`` has run.

    Raises ``ValueError`` if the path contains a glob character such as ``[`` or ``*``. Spark would
    read such a sink without its commit log, and so return duplicate lines from retried tasks.
    """
    if escape_glob(path) != path:
        raise ValueError(
            f"a stream cannot be stored under a path with a pattern character: {path}"
        )
    outcome = F.when(F.col("note").isNotNull(), "queued").otherwise(_outcome())
    lines_df = _validate_lines(parse_small_files(files_df, ["sales"]), settings, "note")
    return _build_parquet_writer(lines_df.withColumn("outcome", outcome), path)


def large_file_ingest(
    spark: SparkSession, path: str, settings: Settings
) -> DataStreamWriter:
    """Stage or quarantine the lines that ``ingest_exports`` has queued in ``path``, exactly once.

    Start this stream after that one, with a separate checkpoint. Each micro-batch consumes the
    whole queue, so a file's lines become visible atomically.
    """
    sink_df = file_stream(spark, f"note {BLOCK_TYPE}, outcome string").parquet(path)
    blocks_df = sink_df.filter(F.col("outcome") == "queued").select("note.*")
    lines_df = _validate_lines(parse_large_file_blocks(blocks_df), settings)
    return _build_parquet_writer(
        lines_df.withColumn("outcome", _outcome()), _large_files_path(path)
    )


def read_staged_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid sales lines staged by both streams."""
    return _read_by_outcome(spark, path, "staged").drop("reason", "text", "outcome")


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read rejected lines with their ``reason``. An empty file has a null ``line_no``."""
    return _read_by_outcome(spark, path, "set_aside").select(
        "folder", "line_no", "reason", "text"
    )


def _validate_lines(
    lines_df: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Return typed sales lines. Invalid lines get a ``reason`` and keep their raw ``text``."""
    reason = (
        F.when(F.col("line_state") == "no_line", "empty")
        .when(~is_well_formed(), F.col("line_state"))
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .when(~F.col("coded"), "blank_code")
        .when(F.col("day").isNull(), "invalid_date")
    )
    return (
        check_lines(lines_df, settings)
        .withColumn("reason", reason)
        .select(
            "folder",
            F.col("src_order").alias("line_no"),
            normal_code(F.col("product_code")).alias("product_code"),
            strip_to_null(F.col("brand")).alias("brand"),
            F.coalesce("units", F.lit(0)).alias("quantity"),
            F.col("day").alias("invoice_date"),
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"),
            *passthrough_cols,
        )
    )


def _outcome() -> Column:
    return F.when(F.col("reason").isNull(), "staged").otherwise("set_aside")


def _build_parquet_writer(lines_df: DataFrame, path: str) -> DataStreamWriter:
    return (
        lines_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path)
    )


def _large_files_path(path: str) -> str:
    return f"{path.rstrip('/')}_large"


def _read_by_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    has_large_file_sink = FileSystem(spark).exists(_large_files_path(path))
    sinks = [path, _large_files_path(path)] if has_large_file_sink else [path]
    lines_df = union_by_name(spark.read.schema(_SCHEMA).parquet(sink) for sink in sinks)
    return lines_df.filter(F.col("outcome") == outcome)
