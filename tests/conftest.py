"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewmart.session import build_session
from reviewmart.sources.table import Table
from reviewmart.sources.warehouse import Warehouse
from tests.odd_tables import EdgeCaseRowGenerator, to_arrow_table

# Disable Hypothesis deadlines: examples share the machine with a JVM, so timings are unreliable.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--test-data-dir",
        help="folder with sf0.001, sf0.01 and sf0.1; overrides TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny jobs, which do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Tests that count shuffled rows look up stages, and a full status store evicts skipped stages first.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        }
    )
    yield session
    session.stop()


def build_stress_session(spark: SparkSession) -> SparkSession:
    """Create a non-UTC, non-ANSI session that shuffles even tiny tables across multiple partitions."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def samples(pytestconfig: pytest.Config) -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    samples_dir = pytestconfig.getoption("--test-data-dir", None) or os.environ.get(
        "TEST_DATA_DIR"
    )
    if not samples_dir:
        pytest.fail(
            "name the sample data with TEST_DATA_DIR or --test-data-dir", pytrace=False
        )
    return Path(samples_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Generate a data directory of edge-case rows."""
    return EdgeCaseRowGenerator(seed=1).write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, samples: Path, odd_dir: Path) -> Path:
    """Run a test on both realistic sample data and edge-case data."""
    return samples / "sf0.01" if request.param == "sample" else odd_dir


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "the warehouse"))


@pytest.fixture
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a table definition or DDL schema."""

    def build(
        table_or_ddl: Table | str,
        rows: Iterable[Sequence],
        session: SparkSession = spark,
    ) -> DataFrame:
        schema = (
            table_or_ddl.schema
            if isinstance(table_or_ddl, Table)
            else StructType.fromDDL(table_or_ddl)
        )
        return session.createDataFrame(to_arrow_table(schema, rows))

    return build
