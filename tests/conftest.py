import os
import tempfile

import pytest

from platewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="platewise-tests",
        conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g",
              "spark.sql.autoBroadcastJoinThreshold": "-1",
              "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="platewise-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="platewise-run-")
