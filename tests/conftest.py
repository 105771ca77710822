import os

import pytest

from linetally.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session, overridden
from tests import odd_tables

# Make small inputs exercise the code paths for hot keys and for tables too large to broadcast.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS: 5,
    BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    odd_tables.write(folder, odd_tables.build())
    return str(folder)


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide cross-partition ordering bugs in small results."""
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
