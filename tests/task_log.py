"""Collect per-task input and shuffle metrics from Spark's event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    stage: int
    bytes_read: int
    bytes_shuffled: int
    rows_shuffled: int
    bytes_fetched: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for every task run inside the block."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    tasks = []
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        sc.getConf().set("spark.eventLog.compress", "false"),
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for log_file in log_dir.rglob("events_*"):
        for event in map(json.loads, log_file.read_bytes().splitlines()):
            if metrics := event.get("Task Metrics"):
                shuffle_write = metrics["Shuffle Write Metrics"]
                shuffle_read = metrics["Shuffle Read Metrics"]
                task = Task(
                    event["Stage ID"],
                    metrics["Input Metrics"]["Bytes Read"],
                    shuffle_write["Shuffle Bytes Written"],
                    shuffle_write["Shuffle Records Written"],
                    shuffle_read["Local Bytes Read"],
                )
                tasks.append(task)
