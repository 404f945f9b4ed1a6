"""Tests for the histogram memory budget. A larger budget saves passes over the data without changing the trees."""

from __future__ import annotations

from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark import SparkConf
from pyspark.sql.functions import col, lit, pmod, timestamp_seconds, when, xxhash64
from wattloom.models.experiment import Experiment, split_memory_mb
from wattloom.runtime import get_driver_heap_bytes, task_heap_bytes
from wattloom.schema import LOAD

FEATURES = ["load_lag1", *[f"noise_{i}" for i in range(11)]]


@pytest.fixture(scope="module")
def experiment(spark) -> Experiment:
    keys = {"ingest_seq": col("id"), "zone_id": lit(1), "ts": timestamp_seconds("id")}
    features = {
        name: pmod(xxhash64("id", lit(name)), 100_000) / 100 for name in FEATURES
    }
    labels = {
        LOAD: 2 * col("load_lag1"),
        "split_name": when(col("id") < 2000, "train").otherwise("test"),
    }
    return Experiment(
        spark.range(2100, numPartitions=1)
        .withColumns(keys | features)
        .withColumns(labels),
        FEATURES,
    )


@pytest.fixture
def give_tasks(monkeypatch):
    return lambda heap_mb: monkeypatch.setattr(
        "wattloom.models.experiment.task_heap_bytes", lambda _: heap_mb << 20
    )


@pytest.mark.parametrize(
    ("executor", "expected"),
    [
        ({"memory": "10g", "cores": "4"}, 256),
        ({"memory": "2g", "cores": "2"}, 128),
        ({"memory": "6g"}, 64),
        ({}, 16),
    ],
)
def test_split_memory_is_bounded_fraction_of_executor_memory(spark, executor, expected):
    conf = SparkConf(loadDefaults=False).setAll(
        [(f"spark.executor.{name}", executor[name]) for name in executor]
    )
    context = Mock(master="yarn", defaultParallelism=12)
    context._jsc.getConf.return_value = conf._jconf
    assert split_memory_mb(Mock(sparkContext=context), 16) == expected


def test_local_mode_tasks_share_driver_heap(spark):
    assert (
        task_heap_bytes(spark)
        == get_driver_heap_bytes(spark) // spark.sparkContext.defaultParallelism
    )
