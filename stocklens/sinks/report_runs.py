"""Report storage, with one table per run timestamp."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem, join_path
from stocklens.sinks.stored_table import StoredTable

log = logging.getLogger(__name__)

# Timestamp format used in saved report names, e.g. 2024-10-15_08-00-00.
STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"
_RUN_PREFIX = "run_"


class SaveError(RuntimeError):
    """Raised when a report cannot be saved. Previously stored data is left intact."""


@contextmanager
def saving(what: str, folder: str) -> Iterator[None]:
    """Log any write failure in the block and re-raise it as a ``SaveError``."""
    try:
        yield
    except (OSError, Py4JError, PySparkException) as error:
        log.error("%s could not be saved in %s", what, folder)
        raise SaveError(f"{what} could not be saved in {folder}") from error


def run_stamp(started_at: datetime | None = None) -> str:
    """Format ``started_at`` as a run timestamp, defaulting to the current time."""
    return (started_at or datetime.now()).strftime(STAMP_FORMAT)


def checked_stamp(stamp: str) -> str:
    """Normalize a run timestamp for use in a path, raising ``ValueError`` if it is invalid."""
    return run_stamp(datetime.strptime(stamp, STAMP_FORMAT))


class ReportRuns:
    """Report runs stored in one folder. Each run has its own month columns."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def write_report(self, report_df: DataFrame, stamp: str) -> None:
        """Save a run, superseding any run with the same timestamp only once the write commits."""
        table = self._table(stamp)
        with saving(f"run {stamp}", self._folder):
            table.replace(report_df)
        log.info("run %s saved in %s", stamp, table.path)

    def stamps(self) -> list[str]:
        """Return the timestamps of committed runs, oldest first."""
        names = FileSystem(self._spark).names_in(self._folder)
        run_stamps = [
            name.removeprefix(_RUN_PREFIX)
            for name in names
            if name.startswith(_RUN_PREFIX)
        ]
        return [stamp for stamp in run_stamps if self._table(stamp).exists()]

    def read(self, stamp: str) -> DataFrame:
        """Read the report for the given run timestamp."""
        return self._table(stamp).read()

    def read_all(self) -> DataFrame:
        """Union all saved reports, adding ``run_stamp``. Months outside a run's window are null."""
        run_dfs = [
            self.read(s).withColumn("run_stamp", F.lit(s)) for s in self.stamps()
        ]
        if not run_dfs:
            raise FileNotFoundError(f"no run is saved in {self._folder}")
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), run_dfs)

    def _table(self, stamp: str) -> StoredTable:
        return StoredTable(
            self._spark, join_path(self._folder, _RUN_PREFIX + checked_stamp(stamp))
        )
