"""Spark session and test data fixtures shared by all tests."""

from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tricorn import build_session
from tricorn.session import BLOCK_ROWS, HOT_KEY_ROWS, TILE_WIDTH


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        # Reduce per-job overhead, since the suite runs thousands of small, similar jobs.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[8]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces small inputs through the large-data code paths.

    Automatic broadcast joins are disabled, and the hot-key threshold, tile width and block size are
    very low. The time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set(HOT_KEY_ROWS.key, "6")
    session.conf.set(TILE_WIDTH.key, "3")
    session.conf.set(BLOCK_ROWS.key, "150")
    return session


@pytest.fixture
def unreliable(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that simulates executor loss by dropping all shuffle output once per stage.

    The fault is injected partway through a stage, so completed and retried tasks must produce
    consistent results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()
    faulted_stages = set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.005):
            for stage_id in set(tracker.getActiveStageIds()) - faulted_stages:
                stage_info = tracker.getStageInfo(stage_id)
                if stage_info and stage_info.numCompletedTasks:
                    faulted_stages.add(stage_id)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield session
    stop_event.set()
    fault_injector.join()
    assert any(
        tracker.getStageInfo(stage_id).currentAttemptId for stage_id in faulted_stages
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
