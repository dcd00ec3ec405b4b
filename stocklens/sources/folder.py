"""Reader for export files in a file system or object store folder.

An export is either a single file or a folder of the same name containing part files, each with its
own header. Part files are read in path order, and ``src_order`` is a struct that sorts in that
order. Lines containing only spaces and control characters are skipped.

A small file is read whole by one task, which resolves its header and parses it. A large file is
split across tasks, with its header supplied separately. In both cases lines are not shuffled, and
neither the query plan nor the data collected to the driver grows with the file or header count.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklens.filesystem import FileSystem, escape_glob, join_path
from stocklens.functions.evaluation import nested_literal, evaluate_once
from stocklens.operators.joins import broadcast_or_salted_join, union_by_name
from stocklens.scratch import Workspace
from stocklens.session import session_options
from stocklens.sources.delimited import parse_lines, resolve_columns, split_lines
from stocklens.sources.digest import ScanSpec
from stocklens.sources.layouts import ALL_SOURCES, ENCODING, LAYOUTS
from stocklens.tuning import large_file_bytes

log = logging.getLogger(__name__)

# Above this many unreadable part files, assume a storage failure and fail the read.
MAX_UNREADABLE_PIECES = 10_000

# Compressed file extensions, and the ratio used to estimate their uncompressed size.
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$"
_COMPRESSION_RATIO = 16
_TYPICAL_LINE_BYTES = 64
_BLANK_CHAR_PATTERN = r"[\x00-\x09\x0B-\x20]"
_ORDER_TYPE = "struct<piece:string, split:long, line:long>"
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class ExportFolder:
    """Reads exports from a folder, skipping part files that cannot be opened.

    Attributes:
        unreadable_pieces: Paths that could not be opened so far, keyed by source. Sources
            without unreadable files are omitted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.unreadable_pieces: dict[str, list[str]] = {}
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark)

    @property
    def folders(self) -> DataFrame:
        return self._spark.range(0, 1, numPartitions=1).select(
            F.lit(self._folder).alias("folder")
        )

    def read(self, digest: ScanSpec, sources: Sequence[str] = ALL_SOURCES) -> DataFrame:
        """Apply the scan spec to ``sources`` and materialize the result.

        A missing export produces no rows, while an empty or unreadable one produces a placeholder,
        so the audit can determine the impact on the report. A read error after a large file's
        header fails the read, since the lost lines could not be counted.
        """
        readable_sources = [source for source in sources if self._can_open(source)]
        result_dfs = (
            self._read_pieces(digest, readable_sources) if readable_sources else []
        )
        states = [{"source": source, "readable": True} for source in readable_sources]
        states += [
            {"source": s, "readable": False}
            for s in sources
            if s in self.unreadable_pieces
        ]
        return union_by_name([*result_dfs, digest.of(self._placeholders(states))])

    def _can_open(self, source: str) -> bool:
        try:
            return self._files.can_open(self._path(source))
        except Py4JJavaError as error:
            self._note_unreadable(
                source, self._path(source), error.java_exception.getMessage()
            )
            return False

    def _read_pieces(self, digest: ScanSpec, sources: list[str]) -> list[DataFrame]:
        """Return the scan results for small part files and, if there are any, large ones."""
        small_files_df, opened_df = digest.store_with_notes(
            self._ordinary_lines(sources)
        )
        unopened_df = _union_sources(sources, self._listing).join(
            opened_df, "piece", "left_anti"
        )
        if unopened_df.isEmpty():
            return [small_files_df]
        with Workspace(self._spark) as workspace:
            headers = workspace.table(self._large_headers(sources))
            unreadable_paths = self._find_unreadable(
                unopened_df.join(headers, "piece", "left_anti")
            )
            if headers.isEmpty():
                return [small_files_df]
            return [
                small_files_df,
                digest.store(self._large_lines(workspace, headers, unreadable_paths)),
            ]

    def _listing(self, source: str) -> DataFrame:
        """List an export's non-empty part files in a ``piece`` column, without opening them."""
        files_df = (
            self._reader().format("binaryFile").load(escape_glob(self._path(source)))
        )
        return files_df.select(_part_file_path())

    def _ordinary_lines(self, sources: list[str]) -> DataFrame:
        """Parse the small part files. Each header row records its file path in ``note``."""

        def read_small_files(source: str) -> DataFrame:
            raw_df = self._lenient_reader().text(
                escape_glob(self._path(source)), wholetext=True
            )
            return raw_df.filter(~self._is_large()).select(_part_file_path(), "value")

        text = F.regexp_replace(
            _decode_column("value"), rf"(?md)^{_BLANK_CHAR_PATTERN}++$|\r\z", ""
        )
        files_df = _union_sources(sources, read_small_files).withColumn(
            "lines", evaluate_once(split_lines(text))
        )
        lines_df = resolve_columns(
            files_df.withColumn("header", F.get("lines", 0))
        ).select("*", F.posexplode_outer("lines").alias("line", "text"))
        is_data_line = F.coalesce("line", F.lit(0)) > 0
        columns = {
            "src_order": F.struct("piece", F.lit(0), "line").cast(_ORDER_TYPE),
            "text": F.when(is_data_line, F.col("text")),
            "note": F.when(~is_data_line, F.struct("piece")),
        }
        return self._parse(lines_df.withColumns(columns), "note")

    def _large_headers(self, sources: list[str]) -> DataFrame:
        """Read each large part file's ``header``, stopping at the first non-blank line."""

        def read_nonblank_lines(source: str) -> DataFrame:
            raw_df = self._lenient_reader().text(
                escape_glob(self._path(source)), lineSep="\n"
            )
            line = _decode_column("value")
            return raw_df.filter(
                self._is_large() & ~line.rlike(rf"^{_BLANK_CHAR_PATTERN}*\z")
            ).select(
                _part_file_path(),
                _strip_carriage_return(line).alias("header"),
                (F.col("_metadata.file_size") / _TYPICAL_LINE_BYTES).alias("n_lines"),
            )

        with session_options(self._spark, _ONE_FILE_PER_TASK):
            lines_df = _union_sources(sources, read_nonblank_lines)
            headers_rdd = lines_df.rdd.mapPartitions(lambda rows: islice(rows, 1))
        return self._spark.createDataFrame(headers_rdd, lines_df.schema)

    def _large_lines(
        self, workspace: Workspace, headers: DataFrame, unreadable_paths: list[str]
    ) -> DataFrame:
        """Parse the large part files.

        Each export's most common header is embedded in the plan as a literal. Only files with a
        different header need a lookup, so the broadcast table is usually empty at any file count.
        """
        header_counts_df = headers.groupBy("source", "header").count()
        most_common_df = header_counts_df.groupBy("source").agg(
            F.max(F.struct("count", "header")).alias("top")
        )
        defaults_df = resolve_columns(
            most_common_df.selectExpr("source", "top.header", "top.header usual")
        )
        defaults = {row.source: row for row in defaults_df.collect()}
        layout_schema = StructType(
            [f for f in defaults_df.schema if f.name not in ("source", "usual")]
        )

        def read_lines(source: str) -> DataFrame:
            default_layout = {
                name: defaults[source][name] for name in layout_schema.names
            }
            lines_df = self._split_lines(
                source, defaults[source].usual, unreadable_paths
            )
            return lines_df.withColumn(
                "usual", nested_literal(default_layout, layout_schema.simpleString())
            )

        default_headers = nested_literal(
            {s: row.usual for s, row in defaults.items()}, "map<string, string>"
        )
        overrides_df = resolve_columns(
            headers.filter(F.col("header") != default_headers[F.col("source")])
        )
        overrides_df = workspace.table(
            overrides_df.select(
                "piece", "n_lines", F.struct(*layout_schema.names).alias("own")
            )
        )
        joined_df = broadcast_or_salted_join(
            _union_sources(defaults, read_lines),
            overrides_df,
            ["piece"],
            "line",
            weight="n_lines",
        )
        joined_df = joined_df.withColumn("layout", F.coalesce("own", "usual"))
        src_order = (
            F.struct("piece", "split", "line").cast(_ORDER_TYPE).alias("src_order")
        )
        return self._parse(joined_df.select("source", src_order, "text", "layout.*"))

    def _split_lines(
        self, source: str, header: str, unreadable_paths: list[str]
    ) -> DataFrame:
        # The CSV reader decodes, splits large files and skips each file's header. It cannot tell
        # too few fields from too many, so use special characters outside Latin-1 to keep lines whole.
        lines_df = (
            self._reader()
            .schema(StructType().add(header, "string"))
            .csv(
                escape_glob(self._path(source)),
                encoding=ENCODING,
                header=True,
                lineSep="\n",
                sep="\u241f",
                quote="\u2402",
                escape="\u241b",
            )
        )
        lines_df = lines_df.filter(
            self._is_large() & ~F.col("_metadata.file_path").isin(unreadable_paths)
        )
        indexed_df = lines_df.select(
            _part_file_path(),
            "_metadata.file_block_start",
            F.monotonically_increasing_id(),
            "*",
        ).toDF("piece", "split", "line", "text")
        return indexed_df.withColumn("text", _strip_carriage_return(F.col("text")))

    def _find_unreadable(self, unopened_df: DataFrame) -> list[str]:
        """Record listed files that produced no rows as unreadable and return their Spark URIs."""
        unreadable_files = (
            unopened_df.select("source", "piece")
            .orderBy("piece")
            .head(MAX_UNREADABLE_PIECES + 1)
        )
        if len(unreadable_files) > MAX_UNREADABLE_PIECES:
            raise OSError(
                f"over {MAX_UNREADABLE_PIECES} files in {self._folder} are unreadable"
            )
        roots = {
            s: self._files.qualified(self._path(s))
            for s in {row.source for row in unreadable_files}
        }
        for source, file_uri in unreadable_files:
            path = self._path(source) + unquote(file_uri).removeprefix(roots[source])
            self._note_unreadable(source, path, "see the executor's log")
        return [row.piece for row in unreadable_files]

    def _note_unreadable(self, source: str, path: str, cause: str) -> None:
        log.error("%s is unreadable: %s", path, cause)
        if path not in self.unreadable_pieces.setdefault(source, []):
            self.unreadable_pieces[source].append(path)

    def _placeholders(self, states: list[dict]) -> DataFrame:
        fields = "source:string, readable:boolean, header:string, text:string"
        states_array = nested_literal(
            states, f"array<struct<{fields}, src_order:{_ORDER_TYPE}>>"
        )
        placeholders_df = self.folders.select("folder", F.inline(states_array))
        return parse_lines(resolve_columns(placeholders_df))

    def _parse(self, lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        constant_cols = {"folder": F.lit(self._folder), "readable": F.lit(True)}
        return parse_lines(lines_df.withColumns(constant_cols), *passthrough_cols)

    def _is_large(self) -> Column:
        """Return a metadata-only size predicate, so scans can prune files without opening them."""
        ratio = F.when(
            F.col("_metadata.file_name").rlike(_COMPRESSED), _COMPRESSION_RATIO
        )
        return F.col("_metadata.file_size") * ratio.otherwise(1) > large_file_bytes(
            self._spark
        )

    def _path(self, source: str) -> str:
        return join_path(self._folder, LAYOUTS[source].file_name)

    def _reader(self) -> DataFrameReader:
        return self._spark.read.option("recursiveFileLookup", True)

    def _lenient_reader(self) -> DataFrameReader:
        return self._reader().options(ignoreCorruptFiles=True, ignoreMissingFiles=True)


def _union_sources(
    sources: Iterable[str], read_source: Callable[[str], DataFrame]
) -> DataFrame:
    return union_by_name(
        read_source(source).withColumn("source", F.lit(source)) for source in sources
    )


def _part_file_path() -> Column:
    return F.col("_metadata.file_path").alias("piece")


def _decode_column(name: str) -> Column:
    """Decode a column with the export encoding, as Spark's text reader passes raw bytes through."""
    return F.decode(F.col(name).cast("binary"), ENCODING)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
