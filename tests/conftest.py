"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from shopstrata.session import build_session
from tests.marketplace import build_skewed_marketplace
from tests.support import with_plan_recording


@pytest.fixture(scope="session", autouse=True)
def recorded_writes():
    """Record the query plans of DataFrame writes so that tests can inspect them."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "jdbc"):
            patch.setattr(
                DataFrameWriter,
                name,
                with_plan_recording(getattr(DataFrameWriter, name)),
            )
        yield


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        "shopstrata-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The suite's many small jobs run faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write synthetic tables with hot keys, nulls, duplicates, orphans and invalid timestamps."""
    return build_skewed_marketplace().write(tmp_path_factory.mktemp("odd"))
