import os
from pathlib import Path

import pytest

from sitewatch.plans.warehouse import Warehouse
from sitewatch.queries.layers import Layers
from sitewatch.session import build_session
from tests.support.plain_sql import SqlReference
from tests.support.tables import write_inputs
from tests.support.tangle import generate_input_tables

# Tests run many short plans once each, so the JVM's optimizing compiler is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session far from UTC to expose time zone bugs. Failed tasks are retried once."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Honolulu",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tangle_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("tangle"), **generate_input_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sample_sql(sample_dir):
    return SqlReference(sample_dir)


@pytest.fixture(scope="session")
def tangle_sql(tangle_dir):
    return SqlReference(tangle_dir)


@pytest.fixture
def tangle(spark, tangle_dir):
    return Layers(spark, tangle_dir)


@pytest.fixture
def warehouse(spark, tmp_path, tangle):
    """Create an empty warehouse that uses the generated raw history as input."""
    inputs = {
        name: getattr(tangle, name)
        for name in ("raw", "runs", "registry", "accepted_types")
    }
    return Warehouse(spark, tmp_path / "warehouse", **inputs)
