"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from branchwise import build_session
from tests.support import write_tables
from tests.tangle import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # On tiny tables, the optimising JIT compiler costs more time than it saves.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1500m "
        f"-XX:+UseTransparentHugePages -Dderby.stream.error.file={spark_dir}/derby.log"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving time, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": f"{spark_dir}/warehouse",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=7)
    )


def _data_folder(name):
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{data_root}/{name}"
