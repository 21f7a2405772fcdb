"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stopclock.schemas import INPUT_TABLES
from stopclock.session import CHECKPOINT_SETTING, build_session
from stopclock.sources.warehouse import Warehouse
from tests.builders import add_file
from tests.odd_railway import generate_edge_case_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark config value for the duration of one test."""
    changed_keys = []

    def set_conf(key: str, value) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 1
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for table_name, rows in odd_rows.items():
        add_file(data_dir, table_name, rows[::2])
        add_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_archive(odd_dir) -> list[dict]:
    return pq.read_table(f"{odd_dir}/stop_events.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_archive(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/stop_events.parquet").to_pylist()


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in INPUT_TABLES:
        add_file(data_dir, table_name, [])
    return str(data_dir)


@pytest.fixture(params=["odd", "sample"])
def railway(request) -> tuple[str, list[dict]]:
    """Return the data directory and archive rows of the edge-case or sample dataset."""
    return tuple(
        request.getfixturevalue(f"{request.param}_{suffix}")
        for suffix in ("dir", "archive")
    )
