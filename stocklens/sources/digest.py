"""Projection, filtering and aggregation applied while scanning export lines.

Readers apply a ``ScanSpec`` in the task that parses a file and materialize only the result. A job
that needs only counts therefore never shuffles raw lines, and no job has to re-read a file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.scratch import materialize
from stocklens.sources.delimited import LINE_COLUMNS
from stocklens.sources.layouts import ALL_SOURCES


@dataclass(frozen=True)
class ScanSpec:
    """A projection or aggregation of export lines. Selects all line columns by default.

    Attributes:
        columns: Columns to select, or the grouping keys if ``sums`` is set.
        sums: Aggregate expressions. Must be additive, as a key may appear in several result rows.
        prepare: Transformation that adds columns first. Must preserve every row and column.
        where: Filter applied after ``prepare``.
        partition_by: Partition columns of the result, for downstream partition pruning.
    """

    columns: Sequence[Column | str] = LINE_COLUMNS
    sums: Sequence[Column] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None
    where: Column | None = None
    partition_by: Sequence[str] = ()

    def of(self, lines_df: DataFrame) -> DataFrame:
        """Lazily apply the spec to ``lines_df``."""
        return self._apply(lines_df, F.lit(False))

    def store(self, lines_df: DataFrame) -> DataFrame:
        """Apply the spec to ``lines_df`` and materialize the result."""
        return materialize(self.of(lines_df), *self.partition_by)

    def store_with_notes(self, lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like ``store``, but also return the fields of each non-null ``note`` as a side output.

        Readers attach notes to placeholder rows to get a second output from a single pass.
        """
        is_note = F.col("note").isNotNull()
        combined_df = self._apply(lines_df, is_note, "note", is_note.alias("is_note"))
        materialized_df = materialize(combined_df, *self.partition_by)
        result_df = materialized_df.filter(~F.col("is_note")).drop("note", "is_note")
        return result_df, materialized_df.filter("is_note").select("note.*")

    def _apply(
        self, df: DataFrame, bypass_filter: Column, *passthrough_cols: Column | str
    ) -> DataFrame:
        if self.prepare:
            df = self.prepare(df)
        if self.where is not None:
            df = df.filter(bypass_filter | self.where)
        columns = [*self.columns, *passthrough_cols]
        return (
            df.groupBy(*columns).agg(*self.sums) if self.sums else df.select(*columns)
        )


class Exports(Protocol):
    """Storage-independent interface for reading export files."""

    @property
    def folders(self) -> DataFrame:
        """Every ``folder``, including those without exports. May contain duplicates."""

    def read(self, digest: ScanSpec, sources: Sequence[str] = ALL_SOURCES) -> DataFrame:
        """Apply the scan spec to ``sources`` and materialize it. Other sources are not parsed."""
