import os

import pytest

from fleettrail.jobs.warehouse import Warehouse
from fleettrail.session import build_session
from tests.awkward import make_edge_case_tables, write_dataset

# The tests run thousands of tiny jobs, where the JVM's optimizing JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # The test data spans a DST transition in this time zone, which must not shift any timestamp.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=America/Los_Angeles {FAST_STARTUP_JVM_OPTIONS}",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
