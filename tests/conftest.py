import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, builders

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Results must be in UTC regardless of the session time zone. This one has a half-hour offset.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The remaining settings only reduce startup overhead for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TEST_SPARK_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset paths by name: realistic data at three scales, edge cases, and empty."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(root / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": builders.write_dataset(
            tmp_path_factory.mktemp("awkward"), **awkward.tables()
        ),
        "empty": builders.write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def site(spark, tmp_path) -> builders.JobWorkspace:
    return builders.JobWorkspace(spark, tmp_path)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_strategy(request, monkeypatch) -> str:
    """Run a test with the default join settings, then again with broadcasting disabled."""
    if request.param == "shuffle":
        monkeypatch.setattr("footfall.operators.joins.MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr("footfall.operators.joins.HOT_KEYS", 2)
        monkeypatch.setattr("footfall.operators.joins.ROWS_PER_SALT", 2)
        monkeypatch.setattr("footfall.operators.graph.EDGES_PER_SHARD", 3)
    return request.param
