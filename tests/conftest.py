import os

import pytest

from tests.awkward import write_edge_case_tables
from tests.support import FORCE_SHUFFLE_CONF, settings
from tillwatch.jobs.scoring import train_scoring_model
from tillwatch.session import build_session
from tillwatch.sources.tables import load

JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=768m"
)


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Force small test tables to use the shuffle-based query plans intended for large tables."""
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder with sf0.001 and sf0.01"
    )


@pytest.fixture(scope="session")
def small_tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def transactions(spark, small_tables):
    return load(spark, small_tables, "card_transactions")


@pytest.fixture(scope="session")
def saved_model(transactions, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    train_scoring_model(transactions, model_dir)
    return model_dir
