import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cardhouse.runtime.session import build_session
from cardhouse.sources.warehouse import Warehouse
from tests.support.awkward_bank import EdgeCaseBankGenerator
from tests.support.rows import write_tables
from tests.support.settings import LARGE_INPUT_CONF, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so use an unusual one.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        # Tests run many plans on small inputs, where the JVM's optimizing compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with changed_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request: pytest.FixtureRequest) -> None:
    if request.param != "small":
        request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the tables generated by `EdgeCaseBankGenerator`."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseBankGenerator(seed=1).tables()
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
