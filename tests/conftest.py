from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from wattloom.operators.skew import (
    MAX_BROADCAST_ROWS_CONF,
    MIN_BLOCK_ROWS_CONF,
    ROWS_PER_TASK_CONF,
)
from wattloom.runtime import CHECKPOINT_DIR_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC with daylight saving, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR_CONF, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Create a session that triggers skew handling at a few dozen rows and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(MIN_BLOCK_ROWS_CONF, "20")
    session.conf.set(MAX_BROADCAST_ROWS_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def small_tasks(spark):
    """Create a session with three shuffle partitions and a target of about 100 rows per task."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "100")
    session.conf.set(MIN_BLOCK_ROWS_CONF, "20")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(folder, awkward.make_tables())
    return str(folder)
