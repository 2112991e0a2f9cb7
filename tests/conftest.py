from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from tillcast.models.registry import MAX_LOADED_NODES_SETTING
from tillcast.operators.joins import BROADCAST_BYTES_SETTING
from tillcast.operators.ordering import MIN_PARTITION_ROWS_SETTING
from tillcast.session import build_session
from tillcast.sources.csv_lines import WHOLE_FILE_BYTES_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces small tables through the large-table code paths and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_PARTITION_ROWS_SETTING, "1")
    session.conf.set(BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(WHOLE_FILE_BYTES_SETTING, "2000")
    session.conf.set(MAX_LOADED_NODES_SETTING, "30")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the samples sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return made_up.generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_tables) -> str:
    """Return a data directory with saved models and logged requests, but empty sales, file and run tables."""
    populated_tables = (
        "saved_models",
        "model_nodes",
        "forecast_requests",
        "predict_requests",
    )
    tables = {
        name: rows if name in populated_tables else []
        for name, rows in awkward_tables.items()
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), **tables)
