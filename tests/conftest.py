"""Shared Spark session and fixtures for the test suite."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from wakeline.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    overriding,
    start_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a time zone with daylight saving and a half-hour offset; results must not depend on it.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def background():
    """Provide a thread pool to run a module's cases concurrently, since small jobs mostly wait on query planning."""
    pool = ThreadPoolExecutor(4)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["whole", "in_blocks"])
def any_track_size(request, spark):
    """Run a test twice: with tracks that fit in one task, and with limits that split every track into blocks."""
    limits = (
        {MAX_GROUP_ROWS: 4, MAX_BROADCAST_ROWS: 1000}
        if request.param == "in_blocks"
        else {}
    )
    with overriding(spark, limits):
        yield
