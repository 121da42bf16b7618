import os
import sys
from pathlib import Path

import pytest

from ridetally.session import build_session
from ridetally.sources.folders import Folder
from tests.support import made_up


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session in a time zone far from UTC that observes DST, to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.ui.showConsoleProgress": "false",
        # Small jobs spend much of their time capturing call sites and spawning Hadoop subprocesses.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork"
            if sys.platform == "linux"
            else ""
        ),
    }
    session = build_session("ridetally-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return made_up.generate_fuzzed_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))
