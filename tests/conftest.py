"""Shared fixtures: a local Spark session and the sample extracts under ``TEST_DATA_DIR``."""

import os
from pathlib import Path

import pytest

from standin import build_session
from tests.support import open_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unusual time zone to expose time-zone-dependent behavior."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", **spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sql(data_dir):
    """Return a function that runs a DuckDB query against the tables in ``data_dir`` and fetches all rows."""
    connection = open_extracts(data_dir)
    return lambda query: connection.execute(query).fetchall()


@pytest.fixture(scope="session")
def size_of(sql):
    return lambda table: sql(f"SELECT count(*) FROM {table}")[0][0]


@pytest.fixture(scope="session")
def extracts(data_root):
    """Return the path and DuckDB views of the dataset with extra nulls and duplicates, or the default sample if absent."""
    extracts_dir = (
        data_root / "odd" if (data_root / "odd").is_dir() else data_root / "sf0.01"
    )
    return str(extracts_dir), open_extracts(extracts_dir)


@pytest.fixture
def without_automatic_broadcasts(spark):
    """Disable automatic broadcast joins so that only the library's explicit broadcasts apply."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
