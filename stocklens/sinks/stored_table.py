"""A versioned Parquet table with atomic writes.

Overwriting Parquet in place deletes the old files before the new ones exist. Instead, each write
goes to a new version folder and is committed by publishing its schema file::

    monthly_sales/
        00000001-full-delivery_1/      full snapshot
        00000002-changes-delivery_2/   inserted and updated rows
        00000003-changes-delivery_3/   no schema file: uncommitted, ignored

Versions are never deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocklens.filesystem import FileSystem, escape_glob, join_path
from stocklens.sources.tables import empty_table

SCHEMA_FILE = "_schema.json"
MAX_LIVE_VERSIONS = 16

_VERSION_NAME = re.compile(r"(\d{8})-(full|changes)(?:-([\w.-]+))?")


class _Version(NamedTuple):
    number: int
    kind: str
    label: str | None
    path: str


class StoredTable:
    """A versioned Parquet table stored at ``path``.

    Args:
        keys: Primary key columns; required for ``upsert``.
        schema: DDL schema. If set, reading before the first write returns an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
    ) -> None:
        self.path = path
        self._spark = spark
        self._keys = list(keys)
        self._schema = schema
        self._files = FileSystem(spark)
        self._known: list[_Version] | None = None

    def held(self) -> StoredTable:
        """Cache the version listing and track writes in memory, for a single streaming writer."""
        self._known = self._versions()
        return self

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def has_label(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(v.label == label and self._is_complete(v) for v in self._versions())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            return self._no_rows()
        schema_json = self._files.first_line(join_path(versions[0].path, SCHEMA_FILE))
        schema = StructType.fromJson(json.loads(schema_json))
        version_dfs = [
            self._spark.read.schema(schema).parquet(escape_glob(v.path))
            for v in versions
        ]
        if len(version_dfs) == 1:
            return version_dfs[0].select(*schema.names)
        if not self._keys:
            raise ValueError(f"{self.path} holds changes, so reading it needs its keys")
        ranked_dfs = [
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(version_dfs)
        ]
        latest_values = [
            F.min_by(n, "_age").alias(n) for n in schema.names if n not in self._keys
        ]
        merged_df = (
            reduce(DataFrame.unionByName, ranked_dfs)
            .groupBy(*self._keys)
            .agg(*latest_values)
        )
        return merged_df.select(*schema.names)

    def replace(
        self, df: DataFrame, partition_by: Sequence[str] = (), label: str | None = None
    ) -> None:
        """Replace the table's contents with ``df``."""
        self._write(
            df.write.partitionBy(*partition_by).parquet, df.schema, "full", label
        )

    def replace_with(self, write_fn: Callable[[str], None], schema: StructType) -> None:
        """Like ``replace``, but call ``write_fn`` to write Parquet to the new version folder."""
        self._write(write_fn, schema, "full", None)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert ``df`` as an incremental write. It must contain one row per key."""
        if not self._keys:
            raise ValueError("upsert needs a table with keys")
        n_live = len(self._live_versions())
        if n_live >= MAX_LIVE_VERSIONS:
            self.replace(self.read())
        self._write(df.write.parquet, df.schema, "changes" if n_live else "full", label)

    def _write(
        self,
        write_fn: Callable[[str], None],
        schema: StructType,
        kind: str,
        label: str | None,
    ) -> None:
        next_version = max((v.number for v in self._versions()[-1:]), default=0) + 1
        name = f"{next_version:08d}-{kind}" + (f"-{label}" if label else "")
        if not _VERSION_NAME.fullmatch(name):
            raise ValueError(
                f"a label holds only letters, digits, '_', '.' and '-': {label!r}"
            )
        version_path = join_path(self.path, name)
        if self._known is not None:
            self._known.append(_Version(next_version, kind, label, version_path))
        write_fn(version_path)
        self._files.publish(join_path(version_path, SCHEMA_FILE), schema.json())

    def _versions(self) -> list[_Version]:
        if self._known is not None:
            return self._known
        matches = filter(
            None, map(_VERSION_NAME.fullmatch, self._files.names_in(self.path))
        )
        return [
            _Version(int(m[1]), m[2], m[3], join_path(self.path, m[0])) for m in matches
        ]

    def _is_complete(self, version: _Version) -> bool:
        return self._files.is_file(join_path(version.path, SCHEMA_FILE))

    def _live_versions(self) -> list[_Version]:
        """Return committed versions, newest first, up to and including the latest full snapshot."""
        live_versions = []
        for version in filter(self._is_complete, reversed(self._versions())):
            live_versions.append(version)
            if version.kind == "full":
                break
        return live_versions

    def _no_rows(self) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"nothing is stored at {self.path}")
        return empty_table(self._spark, self._schema)
