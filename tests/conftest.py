import os
from pathlib import Path

import pytest

from pagelift.session import build_session
from tests.support.odd_tables import EdgeCaseTableGenerator

REPO_ROOT = Path(__file__).parent.parent


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python workers inherit these variables: the import path for the fake API, and dummy credentials.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [str(REPO_ROOT), os.environ.get("PYTHONPATH")])
    )
    os.environ.update(
        PAGELIFT_API_KEY="made-up-key",
        PAGELIFT_TOKEN="",
        PAGELIFT_TOKEN_40="made-up-token-40",
    )
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*,2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    EdgeCaseTableGenerator(seed=1).write(data_dir)
    return str(data_dir)


@pytest.fixture
def set_conf(spark):
    """Override Spark session configuration for a single test."""
    overridden_keys = []

    def override_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield override_conf
    for key in overridden_keys:
        spark.conf.unset(key)
