"""Feature engineering plans that build model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import features as jobs
from wattloom.models import folds, neural
from wattloom.models.experiment import Experiment
from wattloom.operators import features
from wattloom.operators.features import SPLIT
from wattloom.runtime import materialize, create_scratch_folder
from wattloom.schema import FEEDS, LOAD, SEQ, TS, ZONE
from wattloom.sources.history import newest_answers, parse_history
from wattloom.sources.tables import read_table, read_tables


def load_feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build the production model's twelve features for every zone and hour."""
    return features.load_feature_frame(
        features.build_hourly_load_grid(read_table(spark, folder, "energy_feed"))
    )


def experiment_feature_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build the thirteen features used for model comparison, including temperature."""
    return features.experiment_feature_frame(*read_tables(spark, folder, *FEEDS))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize load and features to z-scores using training set statistics."""
    return jobs.standardize(spark, folder, create_scratch_folder(spark, "scaler"))


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build each row's input sequence from the scaled signals of the previous 24 rows, with its scaled load as target."""
    experiment = Experiment.on_feeds(*read_tables(spark, folder, *FEEDS))
    target = experiment.scaler.z_score(LOAD).alias("target_z")
    return neural.sequence_windows(experiment).select(
        SEQ, ZONE, TS, SPLIT, "history", target
    )


def time_series_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three expanding-window cross-validation folds used to tune the production model."""
    train, _ = features.split(load_feature_frame(spark, folder))
    return folds.fold_table(spark, folds.time_series_folds(train))


def trailing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last nine days of hourly history for each zone with more than a week of records in that period."""
    return jobs.publish_trailing_history(
        spark, folder, create_scratch_folder(spark, "history")
    )


def next_hour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the features for each zone's next unobserved hour, or the reason they are unavailable."""
    return features.build_next_hour_features(read_table(spark, folder, "energy_demand"))


def response_next_hour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the next-hour features using only the saved responses to the forecaster's history requests."""
    history = newest_answers(
        parse_history(read_table(spark, folder, "history_responses"))
    )
    return features.build_next_hour_features(materialize(history, "answered-history"))
