"""Shared fixtures for the Spark session and sample data directories."""

import json
import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.comparison import connect
from tillhouse.check_sql import get_reference_sql
from tillhouse.session import build_session
from tillhouse.silver.frames import SilverFrames
from tillhouse.sources.parquet import ParquetSource
from tillhouse.storage.location import Location
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}/",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def silver(spark, medium_data) -> SilverFrames:
    """Return the cleaned sample tables."""
    return SilverFrames(
        *map(materialize, SilverFrames.cleaned(ParquetSource(spark, medium_data)))
    )


@pytest.fixture(scope="session")
def sample_sql(medium_data):
    """Connect DuckDB to the same sample and create `lines`: cleaned line items with commodity and brand."""
    connection = connect(medium_data)
    connection.execute(f"CREATE TABLE lines AS {get_reference_sql('branded_lines')}")
    return connection


@pytest.fixture
def home(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path)).qualified()


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_options(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.getAll.get(name))
            spark.conf.set(name, value)

    yield set_options
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def rows_read(spark, tmp_path_factory) -> Callable[[Callable[[], object]], int]:
    """Return a function that runs an action and counts the rows read from files, using the Spark event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    def count_rows_read(action: Callable[[], object]) -> int:
        log_dir = tmp_path_factory.mktemp("events")
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "log").read_text().splitlines())
        return sum(
            event["Task Metrics"]["Input Metrics"]["Records Read"]
            for event in events
            if "Task Metrics" in event
        )

    return count_rows_read


@pytest.fixture
def no_broadcast(configure) -> None:
    """Disable automatic broadcast joins to simulate production-scale tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
