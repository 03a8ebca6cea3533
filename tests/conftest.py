import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import build_session, temporary_settings
from tallyhouse.sources.outputs import Outputs
from tests.awkward import LARGE_SCALE_SETTINGS, write_edge_case_tables
from tests.side_by_side import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST to expose any step that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with temporary_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def datasets(data_root: Path, awkward_dir: str) -> dict[str, Dataset]:
    """Return sample data with default settings and edge-case data with large-scale settings."""
    sample_dataset = Dataset(str(data_root / "sf0.01"), {})
    return {
        "usual": sample_dataset,
        "awkward": Dataset(awkward_dir, LARGE_SCALE_SETTINGS),
    }


@pytest.fixture(params=["usual", "awkward"])
def data_dir(
    request: pytest.FixtureRequest, spark: SparkSession, datasets: dict
) -> Iterator[str]:
    with temporary_settings(spark, datasets[request.param].settings):
        yield datasets[request.param].folder


@pytest.fixture
def outputs(spark: SparkSession, tmp_path: Path) -> Outputs:
    return Outputs(spark, str(tmp_path / "output"))
