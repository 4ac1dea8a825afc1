import os
import threading
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest

from humpyard.session import start_session
from humpyard.sources.warehouse import Warehouse


def pytest_addoption(parser):
    parser.addoption(
        "--dataset", help="the dataset under TEST_DATA_DIR to compare queries on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "4g",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    """Return the dataset path, defaulting to the one with extra nulls and duplicates if present."""
    root = Path(os.environ["TEST_DATA_DIR"])
    default = "odd" if (root / "odd").is_dir() else "sf0.01"
    return str(root / (request.config.getoption("dataset", None) or default))


@pytest.fixture
def duck(data_dir):
    """Yield a DuckDB connection with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def losing_shuffles(spark, configure):
    """Return a context manager that repeatedly drops all shuffle output to force recomputation."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        delay = 0.5
        while not stop_event.wait(delay):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay *= 1.5

    @contextmanager
    def inject_shuffle_loss():
        thread = threading.Thread(target=drop_shuffle_output)
        thread.start()
        try:
            yield
        finally:
            stop_event.set()
            thread.join()

    return inject_shuffle_loss
