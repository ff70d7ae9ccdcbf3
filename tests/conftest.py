import os
import tempfile

import pytest

from agriledger.schemas import SOURCE_COLUMNS, struct_of
from agriledger.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "agriledger-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agriledger-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="agriledger-test-")


def rows_of(spark, table, rows):
    """A source table holding ``rows`` (dicts); undeclared columns are null."""
    names = list(SOURCE_COLUMNS[table])
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, struct_of(table))
