import os
import tempfile

import pytest

from replika.session import build_session, checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="replika-tests",
        **{"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "4"},
    )
    if not checkpoint_dir(session):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    session.sparkContext.setLogLevel("FATAL")
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def store(spark):
    from replika.operators.store import SnapshotStore
    from replika.session import work_root

    return SnapshotStore(spark, work_root(spark, "replika-tests"))
