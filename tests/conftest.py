import os
from pathlib import Path

import pytest

from locusflow.session import build_session
from locusflow.sources.tables import TABLES
from tests.brute_force import Encoded
from tests.examples import write_edge_case_tables
from tests.support import LARGE_DATA_OPTIONS, add_file, session_options


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A fixed-size JVM heap speeds up the many small jobs that the tests run.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", "-Xms1g -XX:+UseTransparentHugePages")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.buffer.pageSize": "1m",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def as_if_large(spark):
    with session_options(spark, LARGE_DATA_OPTIONS):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        add_file(data_dir, table, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def dense(small_dir) -> Encoded:
    return Encoded(small_dir)
