from __future__ import annotations

import os
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from tests import messy
from tests.support import settings
from wicketworks.operators.lookups import BROADCAST_LIMIT_SETTING
from wicketworks.session import TUNING_SETTINGS, configure
from wicketworks.sources.landing import LandingZone
from wicketworks.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TUNING_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use an unusual session time zone to catch code that accidentally depends on it.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing_root(tmp_path) -> Path:
    return tmp_path / "landing area"


@pytest.fixture
def landing(spark, landing_root) -> LandingZone:
    return LandingZone(spark, str(landing_root))


@pytest.fixture(scope="session")
def messy_extract(spark, tmp_path_factory) -> Path:
    return messy.write_extract(tmp_path_factory.mktemp("messy"), seed=2)


@pytest.fixture
def nothing_is_small(spark):
    """Disable size-based broadcasting to exercise the code paths for large tables."""
    threshold_keys = (
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    with settings(
        spark, dict.fromkeys((*threshold_keys, BROADCAST_LIMIT_SETTING), "-1")
    ):
        yield


@pytest.fixture
def vanishing_shuffles(spark):
    """Simulate executor loss by periodically dropping shuffle outputs."""
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        map_output_tracker = (
            spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
        )
        host = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .blockManagerId()
            .host()
        )
        while not stop_event.wait(0.7):
            map_output_tracker.removeOutputsOnHost(host)

    thread = Thread(target=drop_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
