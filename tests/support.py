"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from stocklens.settings import Settings
from stocklens.sources.tables import SCHEMAS
from stocklens.tuning import LARGE_FILE_BYTES, ROWS_PER_TASK

SETTINGS = Settings(as_of=date(2024, 10, 15))

# Force small inputs through the large-scale code paths: many partitions, salted keys, file
# splits, and no broadcast joins unless explicitly requested.
LARGE_SCALE_OPTIONS = {
    ROWS_PER_TASK: "3",
    LARGE_FILE_BYTES: "600",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "long": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale: str) -> str:
    """Return the directory of sample tables for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from a flat DDL schema and tuples or dicts, which may omit columns."""
    fields = dict(field.split() for field in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records, pa.schema({n: _ARROW_TYPES[t] for n, t in fields.items()})
    )


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables (empty by default), filling in any missing ingestion metadata."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, ()))
    return str(folder)


def add_file(folder: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    rows_with_metadata = [
        {
            "src_order": position,
            "file_id": position,
            "received_at": datetime(2024, 10, 20),
            **row,
        }
        for position, row in enumerate(rows, start=file_index * 100_000 + 1)
    ]
    path = table_dir / f"part-{file_index}.parquet"
    pq.write_table(create_arrow_table(SCHEMAS[table], rows_with_metadata), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


@contextmanager
def stopping_once(owner: type, method: str) -> Iterator[None]:
    """Simulate a crash in the given method and assert that the block raises InterruptedError."""
    with patch.object(owner, method, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        yield


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*" if path.is_dir() else path)
            ).create_view(name)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring row order and floating-point rounding error."""

    def sort_key(row: Sequence) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b and type(a) is type(b)

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class PlanRecorder(ExitStack):
    """Context manager that records the physical plans of intermediate checkpoints and writes."""

    def __enter__(self) -> PlanRecorder:
        self._own = threading.local()
        self._watch(ClassicDataFrame, "checkpoint", lambda df: df)
        self._watch(DataFrameWriter, "parquet", lambda writer: writer._df)
        self._watch(DataFrameWriter, "csv", lambda writer: writer._df)
        return self

    def run(
        self, job: Callable[..., DataFrame], *args: object
    ) -> tuple[DataFrame, str]:
        """Run the job and return its result with the text of its intermediate and final plans."""
        self._own.plans = plans = []
        result = job(*args)
        return result, "\n".join([*plans, get_physical_plan(result)])

    def _watch(
        self, owner: type, method: str, get_df: Callable[[object], DataFrame]
    ) -> None:
        original = getattr(owner, method)

        def wrapper(target: object, *args: object, **kwargs: object) -> object:
            if hasattr(self._own, "plans"):
                self._own.plans.append(get_physical_plan(get_df(target)))
            return original(target, *args, **kwargs)

        self.enter_context(patch.object(owner, method, wrapper))
