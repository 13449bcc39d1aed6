"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskcard.cluster import session_builder
from tests import variants
from tests.support import write_derived_tables

# The tests run thousands of tiny query plans, so the JVM's optimising JIT is not worth its cost.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("riskcard-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", TEST_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tiny, tmp_path_factory) -> str:
    return write_derived_tables(
        tiny, tmp_path_factory.mktemp("awkward"), **variants.EDGE_CASE_OVERRIDES
    )


@pytest.fixture(scope="session")
def degenerate(tiny, tmp_path_factory) -> str:
    return write_derived_tables(
        tiny, tmp_path_factory.mktemp("degenerate"), **variants.DEGENERATE_OVERRIDES
    )


@pytest.fixture(scope="session")
def empty(tiny, tmp_path_factory) -> str:
    return write_derived_tables(
        tiny, tmp_path_factory.mktemp("empty"), **variants.EMPTY_OVERRIDES
    )
