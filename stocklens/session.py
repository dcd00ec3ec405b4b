"""Spark session setup and tuning. Job results do not depend on these options."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static options that Spark reads only at startup.
STARTUP_OPTIONS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single report generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Options that apply unless the cluster or the caller has set them.
DEFAULT_OPTIONS = {
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so Spark should not generate them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Parsing exported text is costly per stored byte, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("stocklens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_OPTIONS, **(options or {})}).getOrCreate()
    for key, value in DEFAULT_OPTIONS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if needed.

    On a cluster it must be configured, normally through ``spark.checkpoint.dir``. Only local
    mode, as used in tests, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stocklens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    changed_keys = [
        key for key, value in options.items() if value != original_conf[key]
    ]
    for key in changed_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])
