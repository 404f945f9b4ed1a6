"""Plans for reporting on the relational and document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators import documents, reports
from wattloom.schema import FACT_TABLES
from wattloom.sources.tables import read_table, read_tables


def latest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record and the record count for each zone."""
    return reports.get_latest_records(read_table(spark, folder, "energy_demand"))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's latest record with its mean temperature and total generation."""
    return reports.get_latest_snapshot(*read_tables(spark, folder, *FACT_TABLES))


def day_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's first ten records on 1 June 2018."""
    return reports.day_preview(read_table(spark, folder, "energy_demand"))


def monthly_demand_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly mean load and price for each zone's first twelve months."""
    return reports.monthly_demand_price(read_table(spark, folder, "energy_demand"))


def generation_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return renewable and non-renewable generation totals and shares per zone."""
    return reports.generation_mix(
        *read_tables(spark, folder, "energy_generation", "generation_sources")
    )


def peak_hours_with_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top five loads among timestamps with weather data, with mean temperature and humidity."""
    return reports.peak_hours_with_weather(
        *read_tables(spark, folder, "energy_demand", "weather_observations")
    )


def latest_document(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest document for each zone."""
    return documents.with_generation_entries(
        documents.get_latest_documents(read_table(spark, folder, "hourly_records"))
    )


def document_day_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the timestamp and nested load of each zone's first ten documents on 1 June 2018."""
    return documents.day_preview(read_table(spark, folder, "hourly_records"))


def document_monthly_demand_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly mean load and price for each zone's first twelve months of documents."""
    return documents.monthly_demand_price(read_table(spark, folder, "hourly_records"))


def city_average_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean temperature per zone and city from the document store, warmest first."""
    return documents.city_average_temperature(
        read_table(spark, folder, "hourly_records")
    )


def document_peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's top five loads from the document store."""
    return documents.peak_hours(read_table(spark, folder, "hourly_records"))
