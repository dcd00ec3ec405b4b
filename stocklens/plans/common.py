"""Default settings, input tables and output helpers shared by all plans."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stocklens.filesystem import join_path
from stocklens.operators import cleaning
from stocklens.scratch import new_scratch_path
from stocklens.settings import Settings
from stocklens.sinks.stored_table import StoredTable
from stocklens.sources.tables import Sources, read_sources, read_table

log = logging.getLogger(__name__)

# Plans never read the system clock, so runs are reproducible. Pass Settings for another date.
DEFAULTS = Settings(as_of=date(2024, 10, 15))


class Tables:
    """The ERP tables in a folder, loaded and cleaned lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings

    def raw(self, name: str) -> DataFrame:
        return read_table(self._spark, self._data_dir, name)

    @cached_property
    def sales(self) -> DataFrame:
        return cleaning.clean_sales_lines(self.raw("invoice_lines"), self._settings)

    @cached_property
    def counter_sales(self) -> DataFrame:
        return cleaning.clean_sales_lines(self.raw("counter_sales"), self._settings)

    @cached_property
    def stock(self) -> DataFrame:
        return cleaning.clean_stock(self.raw("stock_levels"), self._settings)

    @cached_property
    def open_orders(self) -> DataFrame:
        return cleaning.open_orders(self.raw("purchase_order_lines"), self._settings)

    @cached_property
    def lots(self) -> DataFrame:
        return cleaning.clean_lots(self.raw("stock_lots"), self._settings)

    @cached_property
    def snapshots(self) -> DataFrame:
        return cleaning.clean_stock(self.raw("stock_snapshots"), self._settings)

    @cached_property
    def sources(self) -> Sources:
        """The report's four inputs."""
        return Sources(self.sales, self.stock, self.open_orders, self.lots)

    @cached_property
    def coded(self) -> Sources:
        """All rows with a product code, including closed orders. Only the keys are parsed."""
        return Sources(
            *map(cleaning.normalize_keys, read_sources(self._spark, self._data_dir))
        )

    @cached_property
    def all_rows(self) -> Sources:
        """Like ``coded``, but with typed sales columns so that demand can be aggregated."""
        return self.coded._replace(sales=self.sales)


class Outputs:
    """Writes a plan's output tables to ``folder``, defaulting to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, folder: str | None) -> None:
        self._spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def table(
        self, name: str, keys: Sequence[str] = (), schema: str | None = None
    ) -> StoredTable:
        return StoredTable(self._spark, self.path(name), keys, schema)

    def save(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df, partition_by)
        log.info("wrote %s", table.path)
        return table.read()

    def set_aside(self, name: str, rejected_df: DataFrame) -> int:
        """Quarantine rejected rows in the table ``name``, then log and return their count."""
        n_rows = self.save(name, rejected_df).count()
        level = logging.WARNING if n_rows else logging.INFO
        log.log(level, "%d rows set aside in %s", n_rows, self.path(name))
        return n_rows

    def report_quality(self, name: str, metrics_df: DataFrame) -> None:
        """Save and log a model's holdout metrics, which must be small enough to collect."""
        for row in self.save(name, metrics_df).collect():
            log.info("%s: %s", name, row.asDict())
