"""Spark session and data fixtures shared by all tests."""

import os
import threading
from contextlib import suppress
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from coldtally.session import build_session
from coldtally.storage.paths import Location
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that plans small data as if it were large, in a time zone with DST.

    Auto-broadcast and partition coalescing are disabled, so groups span multiple tasks.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    """Realistic tables with about 24,000 stage rows."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Tables with schemas but no rows, except for the static lookup tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(spark, tmp_path):
    """An output location with a space in its path."""
    return Location(spark, tmp_path / "out put")


@pytest.fixture
def losses(spark):
    """Simulate shuffle data loss by unregistering one map output, once, per completed shuffle."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = tracker.shuffleStatuses()
    stop_event = threading.Event()
    affected_ids = []

    def get_shuffle_ids() -> set[int]:
        return set(map(int, shuffles.keys().mkString(" ").split()))

    def drop_map_outputs(excluded_ids: set[int]) -> None:
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - excluded_ids - set(affected_ids):
                # A shuffle may have no tasks, or be cleaned up at any moment.
                with suppress(IndexError, Py4JJavaError):
                    status = shuffles.apply(shuffle_id)
                    if status.findMissingPartitions().isEmpty():
                        tracker.unregisterMapOutput(
                            shuffle_id, 0, status.mapStatuses()[0].location()
                        )
                        affected_ids.append(shuffle_id)

    fault_injector = threading.Thread(target=drop_map_outputs, args=[get_shuffle_ids()])
    fault_injector.start()
    yield affected_ids
    stop_event.set()
    fault_injector.join()
