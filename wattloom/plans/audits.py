"""Data quality audits of the feeds and stores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.functions.timestamps import parse_utc
from wattloom.operators import constraints, profiling, relational
from wattloom.operators.cleaning import build_analysis_series
from wattloom.operators.rows import union_with_label
from wattloom.runtime import run_concurrently
from wattloom.schema import (
    DIMENSION_TABLES,
    ENERGY_MEASURES,
    FACT_TABLES,
    FEEDS,
    RAW_WEATHER_MEASURES,
    SEQ,
    RAW_TIME_COLUMNS,
    TS,
    WEATHER_MEASURES,
    ZONE,
)
from wattloom.sources.tables import read_table, read_tables

_FEED_MEASURES = (ENERGY_MEASURES, RAW_WEATHER_MEASURES)


def _union_feeds(energy: DataFrame, weather: DataFrame) -> DataFrame:
    return union_with_label(
        {"energy_feed": energy, "weather_feed": weather}, "table_name"
    )


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count, column count and time range of each feed and stored table."""

    def get_timestamp_column(name: str) -> Column | None:
        if name in RAW_TIME_COLUMNS:
            return parse_utc(col(RAW_TIME_COLUMNS[name]))
        return None if name in DIMENSION_TABLES else col(TS)

    table_names = (*FEEDS, *DIMENSION_TABLES, *FACT_TABLES, "hourly_records")
    tables = zip(table_names, read_tables(spark, folder, *table_names), strict=True)
    return union_with_label(
        {
            name: profiling.summarize_table(table, get_timestamp_column(name))
            for name, table in tables
        },
        "table_name",
    )


def describe_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every raw measure in every zone."""
    feeds = zip(read_tables(spark, folder, *FEEDS), _FEED_MEASURES, strict=True)
    return _union_feeds(
        *run_concurrently(spark, [partial(profiling.describe, *feed) for feed in feeds])
    )


def describe_analysis_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ``describe_feeds`` statistics on the cleaned and merged data to show the effect of cleaning."""
    analysis_df = build_analysis_series(*read_tables(spark, folder, *FEEDS)).to_frame()
    return profiling.describe(analysis_df, [*ENERGY_MEASURES, *WEATHER_MEASURES])


def approx_feed_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the quartiles of every raw measure across all zones, using a sketch with a rank error of 0.001."""
    return _union_feeds(
        *map(
            profiling.approximate_quartiles,
            read_tables(spark, folder, *FEEDS),
            _FEED_MEASURES,
        )
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per column in both feeds."""
    return _union_feeds(
        *map(profiling.null_profile, read_tables(spark, folder, *FEEDS))
    )


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows with duplicate readings per feed and zone, ignoring timestamps."""
    energy, weather = read_tables(spark, folder, *FEEDS)
    reading_cols = weather.drop(ZONE, SEQ, RAW_TIME_COLUMNS["weather_feed"]).columns
    return _union_feeds(
        profiling.count_duplicates(energy, ENERGY_MEASURES),
        profiling.count_duplicates(weather, reading_cols),
    )


def city_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count weather rows per city with and without duplicate timestamps, alongside the zone's energy row count."""
    return profiling.city_row_counts(
        *read_tables(spark, folder, "weather_feed", "energy_feed")
    )


def city_weather_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean of each weather measure per city before any cleaning."""
    return profiling.city_means(
        read_table(spark, folder, "weather_feed"), [*RAW_WEATHER_MEASURES, "wind_deg"]
    )


def weather_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics for pressure and wind speed, with and without physically impossible values."""
    return profiling.weather_box_stats(read_table(spark, folder, "weather_feed"))


def feed_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows that would violate each constraint of the relational store."""
    return constraints.feed_violations(*read_tables(spark, folder, *FEEDS, "cities"))


def store_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the stored rows that violate each key, not-null, length and foreign key constraint."""
    table_names = (*DIMENSION_TABLES, *FACT_TABLES)
    return constraints.store_violations(
        dict(zip(table_names, read_tables(spark, folder, *table_names), strict=True))
    )


def reconcile_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys whose records differ between the relational store and the document store."""
    return relational.reconcile_stores(
        *read_tables(spark, folder, "energy_demand", "hourly_records")
    )
