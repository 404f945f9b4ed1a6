"""The shared dataset, scaler and folds used to train and compare models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.models.folds import N_FOLDS, Fold, time_series_folds
from wattloom.models.scaling import Scaler
from wattloom.operators import features
from wattloom.runtime import materialize, task_heap_bytes
from wattloom.schema import LOAD, SEQ, TS, ZONE

SEED = 42
MAX_TREE_DEPTH = 30

_ROWS_PER_PARTITION = 250_000
_TASKS_PER_CORE = 1.5
_SPLIT_HEAP_FRACTION = 0.125
_MAX_SPLIT_MEMORY_MB = 256


class Experiment:
    """A materialized feature DataFrame. The scaler and folds are derived from the training split only."""

    def __init__(self, features_df: DataFrame, feature_names: Sequence[str]) -> None:
        self.spark = features_df.sparkSession
        self.features = list(feature_names)
        self.frame = materialize(features_df, "features")
        self.train, self.test = features.split(self.frame)

    @classmethod
    def on_feeds(
        cls,
        energy_feed: DataFrame,
        weather_feed: DataFrame,
        holdout_start: str = features.HOLDOUT_START,
    ) -> Experiment:
        """Build an experiment with one row per reading and all thirteen features, including temperature."""
        features_df = features.experiment_feature_frame(
            energy_feed, weather_feed, holdout_start
        )
        return cls(features_df, features.EXPERIMENT_FEATURES)

    @classmethod
    def on_hourly_load(
        cls, energy_feed: DataFrame, holdout_start: str = features.HOLDOUT_START
    ) -> Experiment:
        """Build an experiment with one row per hour and the twelve non-weather features."""
        features_df = features.load_feature_frame(
            features.build_hourly_load_grid(energy_feed), holdout_start
        )
        return cls(features_df, features.LOAD_FEATURES)

    @cached_property
    def n_train(self) -> int:
        return self.train.count()

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.train, [LOAD, *self.features])

    @cached_property
    def folds(self) -> list[Fold]:
        return time_series_folds(self.train)

    def required_folds(self) -> list[Fold]:
        if not self.folds:
            raise ValueError(
                f"Tuning needs training rows at {N_FOLDS + 1} different times or more."
            )
        return self.folds


def _n_partitions(n_rows: int) -> int:
    return n_rows // _ROWS_PER_PARTITION + 1


def row_key_columns(df: DataFrame) -> list[str]:
    return [name for name in (SEQ, ZONE, TS) if name in df.columns]


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by row key and row count, so MLlib's sampling is independent of file layout and core count."""
    key_columns = row_key_columns(df)
    return df.repartition(_n_partitions(n_rows), *key_columns).sortWithinPartitions(
        *key_columns
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows saturate the cores. Together they hold a few partitions per core."""
    return math.ceil(
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / _n_partitions(n_rows)
    )


def split_memory_mb(spark: SparkSession, min_mb: int) -> int:
    """Return the per-task memory budget for node split histograms. It affects training time but not the trees.

    MLlib makes an extra pass over the data whenever the nodes of a tree level exceed this budget.
    """
    return max(
        min_mb,
        min(
            _MAX_SPLIT_MEMORY_MB,
            int(_SPLIT_HEAP_FRACTION * task_heap_bytes(spark)) >> 20,
        ),
    )


def select_forecast_columns(df: DataFrame, **outputs: Column) -> DataFrame:
    """Select the common forecast schema: the row key, the ``actual`` load and the model outputs."""
    output_columns = [column.alias(name) for name, column in outputs.items()]
    return df.select(SEQ, ZONE, TS, col(LOAD).alias("actual"), *output_columns)


def persistence_forecast(experiment: Experiment) -> DataFrame:
    """Return the persistence baseline, which predicts the previous reading's load."""
    return select_forecast_columns(experiment.test, predicted=col(features.LAGS[1]))
