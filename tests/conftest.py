import os

import pytest

from creditloom.operators import joins
from creditloom.session import get_session
from tests.builders import write_edge_case_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def lenient_spark(spark):
    """Return a separate session with ANSI mode disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["ansi", "lenient"])
def either_spark(request, spark, lenient_spark):
    return spark if request.param == "ansi" else lenient_spark


@pytest.fixture(scope="session")
def uncoalesced_spark(spark):
    """Return a session with AQE partition coalescing and auto-broadcast joins disabled, to mimic large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def low_skew_limits(monkeypatch):
    """Lower the skew thresholds so that any join key with more than a few rows is treated as a hot key."""
    monkeypatch.setattr(joins, "MIN_KEY_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 5)


@pytest.fixture(scope="session")
def sample_extracts():
    """Return a function that maps a scale factor such as ``sf0.001`` to its sample extracts folder."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def awkward_extracts(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_extracts(folder)
    return str(folder)
