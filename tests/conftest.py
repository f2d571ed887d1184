"""Shared pytest fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from loadstone.session import build_session
from loadstone.sources.warehouse import Warehouse
from tests.odd_data import make_edge_case_datasets
from tests.support import FOLDER_KINDS, large_data_paths, sample_dir, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST; results must not depend on the zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "loadstone-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with large_data_paths(spark):
        yield


@pytest.fixture(scope="session")
def folders(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Map each of the ``FOLDER_KINDS`` to a data directory."""
    return {
        "sample": sample_dir("sf0.01"),
        "odd": write_data_dir(
            tmp_path_factory.mktemp("odd"), **make_edge_case_datasets(seed=1)
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def odd_dir(folders: dict[str, str]) -> str:
    return folders["odd"]


@pytest.fixture(params=FOLDER_KINDS)
def data_dir(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    """Parametrize over the data directories, forcing large-data code paths for edge-case data."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return folders[request.param]
