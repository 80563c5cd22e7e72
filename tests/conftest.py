import os

import pytest

from tests.shops import generate_edge_case_tables, write_shop
from tests.support import CLUSTER_LIKE_CONF, physical_plan, settings
from tillstar import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    """Exercise large-data code paths by disabling broadcasts and keeping multiple partitions per shuffle."""
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_shop(data_folder):
    return os.path.join(data_folder, "sf0.01")


@pytest.fixture(scope="session")
def large_shop(data_folder):
    return os.path.join(data_folder, "sf0.1")


@pytest.fixture(scope="session")
def tricky_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("tricky"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame that the test checkpoints or writes."""
    captured, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: captured.append(physical_plan(df)) or checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: captured.append(physical_plan(df)) or write(df)),
    )
    return captured
