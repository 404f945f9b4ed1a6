"""Holdout accuracy and data leakage tests for tree and neural network models."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, when
from wattloom.models.experiment import (
    Experiment,
    max_concurrent_fits,
    repartition_deterministically,
)
from wattloom.models.folds import time_series_folds
from wattloom.operators.features import EXPERIMENT_FEATURES, LOAD_FEATURES
from wattloom.plans import features
from wattloom.schema import LOAD
from wattloom.sources.tables import read_table

SMALL_PARAM_GRID = {"learning_rate": [0.1], "max_rounds": [1, 3], "max_depth": [5]}


@pytest.fixture(scope="module")
def experiment(spark, awkward_folder) -> Experiment:
    return Experiment(
        features.experiment_feature_frame(spark, awkward_folder), EXPERIMENT_FEATURES
    )


def with_corrupted_loads(experiment: Experiment, condition: Column) -> Experiment:
    corrupted_load = when(condition, -1e6).otherwise(col(LOAD))
    return Experiment(
        experiment.frame.withColumn(LOAD, corrupted_load).repartition(5),
        experiment.features,
    )


@pytest.mark.parametrize("n_rows", [1_000, 400_000, 700_000, 1_200_000])
def test_concurrent_fits_use_all_cores(spark, n_rows):
    n_tasks = repartition_deterministically(
        spark.range(9).toDF("ingest_seq"), n_rows
    ).rdd.getNumPartitions()
    assert (
        max_concurrent_fits(spark, n_rows) * n_tasks
        >= spark.sparkContext.defaultParallelism
    )
