"""Plans for training, running and evaluating forecast models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.jobs import experiments, forecasting
from wattloom.models import forest, linear, neighbours
from wattloom.models.experiment import Experiment
from wattloom.operators import scores
from wattloom.plans.features import load_feature_frame
from wattloom.runtime import create_scratch_folder
from wattloom.schema import FEEDS
from wattloom.sources.tables import read_table, read_tables


def _load_experiment(spark: SparkSession, folder: str) -> Experiment:
    return Experiment.on_feeds(*read_tables(spark, folder, *FEEDS))


def _holdout_predictions(spark: SparkSession, folder: str, model: str) -> DataFrame:
    return experiments.run_model(
        spark, folder, create_scratch_folder(spark, model), model
    )


def persistence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the persistence baseline, which uses each zone's previous hourly load as its forecast."""
    return scores.persistence_scores(load_feature_frame(spark, folder))


def published_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the feed's published day-ahead load, solar, wind and price forecasts against actuals."""
    return scores.published_forecast_scores(read_table(spark, folder, "energy_feed"))


def linear_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from ordinary least squares regression."""
    return _holdout_predictions(spark, folder, "linear")


def ridge_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from the ridge model with the best penalty."""
    return _holdout_predictions(spark, folder, "ridge")


def ridge_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-validation and holdout errors for each ridge penalty."""
    trials_df = experiments.search_ridge(
        spark, folder, create_scratch_folder(spark, "ridge")
    )
    return trials_df.withColumn("alpha", col("alpha").cast("decimal(4,1)"))


def knn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return k-NN holdout predictions for k = 5, 10 and 20, using training rows from the same zone."""
    return neighbours.knn_forecast(_load_experiment(spark, folder))


def knn_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return cross-validation errors for each value of k."""
    return neighbours.tune_knn(_load_experiment(spark, folder)).to_frame(spark)


def pooled_knn_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate k-NN (k = 10) holdout predictions and neighbour IDs, using training rows from all zones."""
    return neighbours.pooled_knn_forecast(_load_experiment(spark, folder))


def random_forest_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from the tuned random forest."""
    return _holdout_predictions(spark, folder, "forest")


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their importance in the tuned random forest."""
    _, best_model = forest.tune_forest(_load_experiment(spark, folder))
    return forest.importance_table(best_model)


def boosted_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from tuned gradient-boosted trees, with temperature as an additional feature."""
    return _holdout_predictions(spark, folder, "boosted")


def dense_network_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from a dense neural network."""
    return _holdout_predictions(spark, folder, "dense")


def lstm_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout predictions from an LSTM with a lookback window of 24 readings."""
    return _holdout_predictions(spark, folder, "lstm")


def compare_forecast_models(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout scores for all eight models."""
    return experiments.compare_models(
        spark, folder, create_scratch_folder(spark, "experiments")
    )


def zone_ridge_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a small ridge model per zone and return the coefficients."""
    return experiments.fit_zone_models(
        spark, folder, create_scratch_folder(spark, "zone-models")
    )


def day_ahead_rollout(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest recursive day-ahead forecasts that feed each zone's next-hour predictions back into its model."""
    features_df = Experiment.on_hourly_load(
        read_table(spark, folder, "energy_feed")
    ).frame
    return linear.day_ahead_rollout(features_df, linear.zone_models(features_df))


def train_forecaster(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the production model, then return its parameters and holdout scores."""
    return forecasting.train_forecaster(
        spark, folder, create_scratch_folder(spark, "forecaster")
    )


def _train_and_save_forecaster(spark: SparkSession, folder: str) -> str:
    model_path = create_scratch_folder(spark, "forecaster")
    forecasting.train_forecaster(spark, folder, model_path)
    return model_path


def forecast_next_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the production model, then load it and forecast the next hour for each zone."""
    return forecasting.forecast_next_hour(
        spark, folder, _train_and_save_forecaster(spark, folder)
    )


def forecast_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the production model, then forecast the next hour from each saved history response."""
    model_path = _train_and_save_forecaster(spark, folder)
    return forecasting.forecast_from_responses(
        spark, folder, model_path, create_scratch_folder(spark, "forecasts")
    )


def monitor_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the production model, then report its error against stored loads by zone and month."""
    model_path = _train_and_save_forecaster(spark, folder)
    return forecasting.monitor_accuracy(
        spark, folder, model_path, create_scratch_folder(spark, "accuracy")
    )


def forecast_with_saved_lstm(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the LSTM, then load it and forecast the next hour for each zone."""
    model_path = create_scratch_folder(spark, "network")
    forecasting.train_lstm(spark, folder, model_path)
    return forecasting.forecast_with_lstm(spark, folder, model_path)
