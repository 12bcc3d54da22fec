import os

import pytest

from phrasemill.operators import lookup
from phrasemill.session import build_session
from tests.odd_tables import write_edge_case_tables


def sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        # Allow extra retries, since one test makes a stage lose each of its inputs in turn.
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_tables():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and lower the salting threshold so keys with only a few rows count as skewed."""
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
