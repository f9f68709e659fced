"""Shared fixtures: a local SparkSession and the test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_dataset
from tremorline.operators.geocode import Gazetteer
from tremorline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so the optimising JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        # Results must not depend on the session time zone, so test with one that is far from UTC.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start Spark outside the repository so that, as on a cluster, workers cannot import the package.
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(tmp_dir)
        session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """A small dataset representative of the real feed."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """An edge-case dataset with many ties, nulls and boundary values."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A dataset whose tables have no rows."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def gazetteer(spark: SparkSession) -> Gazetteer:
    """A gazetteer with two countries, one on each side of the equator."""
    rows = [(1, 20.0, 10.0, "NA"), (2, -20.0, 10.0, "SO")]
    return Gazetteer(
        spark.createDataFrame(
            rows, "place_id bigint, latitude double, longitude double, cc string"
        )
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
