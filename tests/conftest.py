"""Shared pytest fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from tallyforge.session import create_session
from tests.odd_rows import build_tables
from tests.support.tables import ALL_SCHEMAS, DataFolder, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="built-1,sf0.01",
        help="data folders to check every query on: built-SEED, empty, or the name of a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize(
            "data", metafunc.config.getoption("--data").split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    spark_conf |= dict(
        setting.split("=", 1) for setting in pytestconfig.getoption("--conf")
    )
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder(spark, tmp_path_factory):
    """Return a function that opens and caches data folders by name, generating synthetic ones on first use."""
    cache = {}

    def open_folder(name: str) -> DataFolder:
        if name not in cache:
            if name == "empty":
                cache[name] = write_tables(
                    tmp_path_factory.mktemp(name), **dict.fromkeys(ALL_SCHEMAS, ())
                )
            elif name.startswith("built-"):
                cache[name] = write_tables(
                    tmp_path_factory.mktemp(name),
                    **build_tables(int(name.partition("-")[2]))
                )
            else:
                cache[name] = DataFolder(Path(os.environ["TEST_DATA_DIR"], name))
            cache[name].has_every_case = name == "built-1"
        return cache[name]

    return open_folder


@pytest.fixture
def data(request, data_folder):
    return data_folder(request.param)


@pytest.fixture
def odd(data_folder):
    return data_folder("built-1")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    original_values = []

    def override_conf(options: dict[str, object]) -> None:
        original_values.extend((name, spark.conf.get(name, None)) for name in options)
        for name, value in options.items():
            spark.conf.set(name, value)

    yield override_conf
    for name, value in reversed(original_values):
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
