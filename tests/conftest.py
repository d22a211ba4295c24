import os
from pathlib import Path

import pytest

from quarterbook.distributed import joins, numbering
from quarterbook.operators import search, statements
from quarterbook.session import build_session, session_settings
from tests import odd_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the root directory of the tables generated at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def generated_dir(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in odd_tables.TABLES}
    )


@pytest.fixture(params=["generated", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the realistic, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins run as if both sides were large."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing small test partitions into one."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def as_if_large(no_broadcast, many_partitions, monkeypatch):
    """Force the large-scale code paths on small inputs: shuffle joins, key salting and distributed row numbering."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(numbering, "SMALL_GROUP_ROWS", 3)
    monkeypatch.setattr(statements, "SMALL_GROUP_ROWS", 3)
    monkeypatch.setattr(search, "ENTRIES_PER_BLOCK", 3)
