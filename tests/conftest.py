import logging
import os

import pytest
from pyspark.logger import PySparkLogger

from marketflow.session import build_session, run_in_parallel
from tests.awkward import make_edge_case_data_dir
from tests.support import make_data_dir, collect_rows

# Disable partition coalescing and automatic broadcast joins so small data is planned like large data.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_configure(config):
    """Prevent PySpark's loggers from switching the handlers that pytest adds to JSON format."""
    patch = pytest.MonkeyPatch()
    patch.setattr(PySparkLogger, "addHandler", logging.Logger.addHandler)
    config.add_cleanup(patch.undo)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in a time zone with DST and a half-hour offset, to expose local-time bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny plans, on which the optimizing JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of the generated sample tables."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of sample tables large enough for model training."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables; set AWKWARD_SEED to generate different data."""
    seed = int(os.environ.get("AWKWARD_SEED", "1"))
    return make_edge_case_data_dir(tmp_path_factory.mktemp("awkward"), seed)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return make_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_tables(spark, sample_dir, awkward_dir, empty_dir):
    """Run a job on all three datasets in parallel and return (directory, result rows) pairs.

    The edge-case dataset is processed with cluster-like settings.
    """
    cluster_like_session = spark.newSession()
    for name, value in CLUSTER_LIKE_SETTINGS.items():
        cluster_like_session.conf.set(name, value)
    sessions = {sample_dir: spark, awkward_dir: cluster_like_session, empty_dir: spark}

    def run_job(job):
        return run_in_parallel(
            spark,
            lambda path: (path, collect_rows(job(sessions[path], path))),
            sessions,
        )

    return run_job


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    configure(CLUSTER_LIKE_SETTINGS)
