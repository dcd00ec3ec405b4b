from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from stocklens import build_session
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_SCALE_OPTIONS, write_tables

# Test inputs are tiny, so the JVM's optimising compiler would cost more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def huge(spark: SparkSession) -> SparkSession:
    """Return a session that applies large-scale slicing, salting and splitting to small inputs."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_OPTIONS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
