"""Plans for loading, reshaping and exporting the relational and document stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import changes, exports, stores
from wattloom.operators import documents, relational
from wattloom.runtime import create_scratch_folder
from wattloom.sources.tables import read_table, read_tables


def load_relational_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds into the five relational tables and return written and rejected row counts per table and zone."""
    return stores.load_relational_store(
        spark, folder, create_scratch_folder(spark, "relational")
    )


def load_document_store(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feeds into one nested document per zone and timestamp, and return the documents."""
    documents_df = stores.load_document_store(
        spark, folder, create_scratch_folder(spark, "documents")
    )
    return documents.with_generation_entries(documents_df)


def refresh_stores_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load both stores, write the ten standard reports and return the size of each report."""
    return stores.refresh_stores_and_reports(
        spark, folder, create_scratch_folder(spark, "refresh")
    )


def upsert_feed_into_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new and revised readings into the demand table and return each record with its merge outcome."""
    return changes.upsert_feed(spark, folder, create_scratch_folder(spark, "upsert"))


def pivot_generation(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the generation table to one column per source."""
    return relational.pivot_generation(
        *read_tables(spark, folder, "energy_generation", "generation_sources")
    )


def unwind_document_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each document's weather array into one row per observation."""
    return documents.explode_weather(read_table(spark, folder, "hourly_records"))


def export_bulk_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact tables as CSV for bulk loading and return the written lines."""
    return exports.export_bulk_csv(
        spark, folder, create_scratch_folder(spark, "bulk-csv")
    )


def export_documents_json(spark: SparkSession, folder: str) -> DataFrame:
    """Export the documents as JSON Lines, including null fields, and return the written lines."""
    return exports.export_documents_json(
        spark, folder, create_scratch_folder(spark, "json-lines")
    )
