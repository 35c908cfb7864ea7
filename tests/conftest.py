from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import pytest

from crosscurrent.plans.index import named_queries
from crosscurrent.runtime import create_session, local_settings
from tests import odd_rows, simulation
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session with a large UTC offset to catch results that depend on time zone."""
    settings = {
        "spark.sql.session.timeZone": "Pacific/Apia",
        # Disable the C2 JIT compiler, which is not worth its overhead on inputs this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_session(local_settings(3) | settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.", False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample tables plus all edge-case rows and return the directory."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.TABLES, samples / "sf0.001"
    )


@pytest.fixture(scope="session")
def simulated_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("simulated"), simulation.TABLES)


@pytest.fixture(scope="session")
def simulated(spark, simulated_dir):
    """Return a function that runs a named query on simulated market data, cached per session."""
    return cache(
        lambda name: named_queries()[name](spark, simulated_dir).toArrow().to_pandas()
    )
