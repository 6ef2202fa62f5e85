import os
from contextlib import contextmanager

import pytest

from modelyard.plans.joins import BROADCAST_SETTING
from modelyard.session import build_session
from tests import awkward_tables
from tests.helpers import write_folder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_folder(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given rows as Parquet tables; all other tables are written empty."""
    return lambda **rows_by_table: write_folder(tmp_path / "tables", **rows_by_table)


@pytest.fixture
def without_broadcasts(spark):
    """Return a context manager that disables size-based broadcast joins."""

    @contextmanager
    def disable_broadcasts():
        settings = (BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold")
        for setting in settings:
            spark.conf.set(setting, "-1")
        try:
            yield
        finally:
            for setting in settings:
                spark.conf.unset(setting)

    return disable_broadcasts
