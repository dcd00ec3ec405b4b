"""Reader for export files stored as binary content in a table, one row per file.

``src_order`` is the 1-based index of a file's non-empty lines, excluding the header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import evaluate_once
from stocklens.sources.delimited import parse_lines, resolve_columns, split_lines
from stocklens.sources.digest import ScanSpec
from stocklens.sources.layouts import ALL_SOURCES, ENCODING, LAYOUTS
from stocklens.tuning import large_file_bytes, rows_per_task, shuffle_partitions

# A block of consecutive lines from one file, with the metadata needed to parse it in another task.
BLOCK_TYPE = (
    "struct<folder:string, source:string, is_large:boolean, readable:boolean, header:string, "
    "first_line_no:int, block:array<string>>"
)


class ExportTable:
    """Reads exports from a table with ``folder``, ``file_name`` and ``file_bytes`` columns."""

    def __init__(self, files_df: DataFrame) -> None:
        self._files = files_df

    @property
    def folders(self) -> DataFrame:
        return self._files.select("folder")

    def read(self, digest: ScanSpec, sources: Sequence[str] = ALL_SOURCES) -> DataFrame:
        """Apply the scan spec to ``sources`` and materialize the result, scanning the table once.

        Small files are parsed by the task that reads them. To avoid stragglers, large files are
        only split into blocks there; a second job repartitions and parses the blocks.
        """
        small_files_df, large_blocks_df = digest.store_with_notes(
            parse_small_files(self._files, sources)
        )
        if large_blocks_df.isEmpty():
            return small_files_df
        return small_files_df.unionByName(
            digest.store(parse_large_file_blocks(large_blocks_df))
        )


def parse_small_files(
    files_df: DataFrame, sources: Sequence[str] = ALL_SOURCES
) -> DataFrame:
    """Parse the small files in a batch or streaming DataFrame into export lines, with no shuffle.

    Large files produce only placeholder rows, each holding one unparsed block in ``note``.
    """
    is_large = F.col("is_large")
    block_cols = {
        "note": F.when(is_large, F.struct("*")),
        "block": F.when(~is_large, F.col("block")),
    }
    return _parse(
        _split_into_line_blocks(files_df, sources).withColumns(block_cols), "note"
    )


def parse_large_file_blocks(blocks_df: DataFrame) -> DataFrame:
    """Repartition the blocks deferred by ``parse_small_files`` evenly, then parse them."""
    num_partitions = shuffle_partitions(blocks_df.sparkSession)
    return _parse(
        blocks_df.repartition(num_partitions, "folder", "source", "first_line_no")
    )


def _split_into_line_blocks(files_df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Split files into line blocks, each with its header. Only files of ``sources`` are decoded."""
    spark = files_df.sparkSession
    source_by_file = {LAYOUTS[source].file_name: source for source in sources}
    file_name = F.col("file_name")
    source = F.coalesce(
        *(F.when(file_name == name, s) for name, s in source_by_file.items())
    )
    block_size = F.lit(rows_per_task(spark))
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("lines") - 1, F.lit(1)), block_size
    )
    return (
        files_df.filter(file_name.isin(*source_by_file))
        .withColumn("is_large", F.length("file_bytes") > large_file_bytes(spark))
        .withColumn(
            "lines", evaluate_once(split_lines(F.decode("file_bytes", ENCODING)))
        )
        .withColumn("first_line_no", F.explode(block_starts))
        .select(
            "folder",
            source.alias("source"),
            "is_large",
            F.col("lines").isNotNull().alias("readable"),
            F.get("lines", 0).alias("header"),
            "first_line_no",
            F.slice("lines", F.col("first_line_no") + 1, block_size).alias("block"),
        )
    )


def _parse(blocks_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    lines_df = resolve_columns(blocks_df).select(
        "*", F.posexplode_outer("block").alias("offset", "text")
    )
    line_no = F.col("first_line_no").cast("long") + F.col("offset")
    return parse_lines(lines_df.withColumn("src_order", line_no), *passthrough_cols)
