from __future__ import annotations

import os
from pathlib import Path

import pytest

from lanewise.session import build_session
from lanewise.sources.records import read_staged_records
from lanewise.sources.store import Store
from tests.awkward import generate_edge_case_rows
from tests.support import NO_BROADCAST_CONF, settings, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # A large UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory of sample tables at several scales, or skip the test if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows()
    )


@pytest.fixture
def folder(tmp_path_factory):
    """``folder(*rows)`` writes an input folder and returns its path."""
    return lambda *rows: write_input_tables(tmp_path_factory.mktemp("input"), rows)


@pytest.fixture
def drops(spark, folder):
    """``drops(*rows)`` returns the rows as staged records."""
    return lambda *rows: read_staged_records(spark, folder(*rows))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_is_small(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield
