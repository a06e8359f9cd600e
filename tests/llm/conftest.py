import pytest

from tests.support.sessions import create_session_with_conf


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that forces multi-partition shuffle joins, even for small inputs."""
    conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    return create_session_with_conf(spark, conf)
