"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from backlog_gate.execution import session_builder
from tests.helpers import configured
from tests.sites import write_edge_case_site, write_empty_site

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Test queries are too short to benefit from the JVM's optimising JIT compiler.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", FAST_JIT_OPTIONS)
    session = (
        session_builder("backlog-gate-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sites(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset directories by name: two provided, one with edge cases and one empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "tiny": str(data_dir / "sf0.001"),
        "small": str(data_dir / "sf0.01"),
        "awkward": write_edge_case_site(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_site(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Return the path of an output directory that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as at scale."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
