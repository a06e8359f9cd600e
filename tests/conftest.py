import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.sessions import LARGE_DATA_CONF, create_session_with_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def large_data_spark(spark):
    """Return a session that forces small inputs through the large-data code paths."""
    return create_session_with_conf(spark, LARGE_DATA_CONF)


@pytest.fixture(params=["small data", "large data"])
def either_spark(request, spark, large_data_spark):
    return spark if request.param == "small data" else large_data_spark


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample landing areas sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
