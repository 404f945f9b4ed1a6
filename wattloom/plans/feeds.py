"""Plans for cleaning the raw feeds and parsing saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import ingest, study
from wattloom.operators import cleaning, features
from wattloom.runtime import create_scratch_folder
from wattloom.schema import DEMAND_MEASURES, GENERATION_MEASURES, LOAD, SEQ, TS, ZONE
from wattloom.sources.tables import read_table


def clean_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled load and prices, one row per zone and timestamp."""
    return cleaning.clean_energy(
        read_table(spark, folder, "energy_feed"), DEMAND_MEASURES
    )


def clean_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled generation, one row per zone, timestamp and source."""
    wide_df = cleaning.clean_energy(
        read_table(spark, folder, "energy_feed"), GENERATION_MEASURES
    )
    return cleaning.unpivot_generation(wide_df)


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate weather by zone, city and timestamp, replace outliers, fill gaps and convert to Celsius."""
    return cleaning.clean_weather(read_table(spark, folder, "weather_feed"))


def zone_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Average the weather across cities for each zone and timestamp."""
    return cleaning.zone_weather(read_table(spark, folder, "weather_feed"))


def hourly_load_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample each zone's load to hourly means and fill the missing hours in its time range."""
    return features.build_hourly_load_grid(
        read_table(spark, folder, "energy_feed")
    ).to_frame()


def build_analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Combine load, prices, generation and zone weather into one wide, gap-filled table."""
    return study.build_analysis_frame(
        spark, folder, create_scratch_folder(spark, "analysis-frame")
    )


def sort_series(spark: SparkSession, folder: str) -> DataFrame:
    """Sort each zone's raw readings by timestamp and assign row numbers starting at 1."""
    return ingest.sort_series(
        spark, folder, create_scratch_folder(spark, "series")
    ).select(ZONE, "row_no", TS, SEQ, LOAD)


def parse_history_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse saved JSON responses from the history API into typed records."""
    return ingest.ingest_history(spark, folder, create_scratch_folder(spark, "history"))
