"""Plans for batch processing of read and write request logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.jobs import changes as jobs
from wattloom.jobs.reads import serve_page_requests, serve_range_requests
from wattloom.operators import changes, reads
from wattloom.operators.documents import with_generation_entries
from wattloom.runtime import create_scratch_folder
from wattloom.schema import DEMAND_MEASURES, REASON, REQUEST, TS, ZONE
from wattloom.sources.tables import read_table, read_tables


def _run_validation(spark: SparkSession, folder: str, log: str) -> DataFrame:
    return jobs.validate_requests(
        spark, folder, create_scratch_folder(spark, "validation"), log
    )


def validate_record_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each demand write request and return its parsed values or rejection reason."""
    validated_df = _run_validation(spark, folder, "record_requests")
    return validated_df.select(
        REQUEST, ZONE, REASON, TS, *DEMAND_MEASURES, "set_fields"
    )


def validate_document_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each document write request and return the document ID and supplied fields, or a rejection reason."""
    return _run_validation(spark, folder, "document_requests").select(
        REQUEST, ZONE, REASON, "record_id", "set_fields"
    )


def record_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and resulting record state for each demand write request."""
    validated_df = _run_validation(spark, folder, "record_requests")
    return changes.resolve_record_outcomes(
        validated_df, read_table(spark, folder, "energy_demand")
    )


def document_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status and resulting document state for each document write request."""
    validated_df = _run_validation(spark, folder, "document_requests")
    return with_generation_entries(
        changes.resolve_document_outcomes(
            validated_df, read_table(spark, folder, "hourly_records")
        )
    )


def apply_record_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all writes and return the demand table with each record's remaining generation and weather rows."""
    return jobs.apply_record_requests(
        spark, folder, create_scratch_folder(spark, "tables")
    )


def apply_document_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all writes and return the resulting documents."""
    return with_generation_entries(
        jobs.apply_document_requests(
            spark, folder, create_scratch_folder(spark, "documents")
        )
    )


def _read_log_and_table(
    spark: SparkSession, folder: str, store: str
) -> list[DataFrame]:
    return read_tables(spark, folder, "read_requests", reads.STORE_TABLES[store])


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each demand record lookup, by key or latest timestamp."""
    return reads.lookup(*_read_log_and_table(spark, folder, "records"), "records")


def lookup_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the response to each document lookup, by ID or latest timestamp."""
    return with_generation_entries(
        reads.lookup(*_read_log_and_table(spark, folder, "documents"), "documents")
    )


def range_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand records in each requested time range."""
    return serve_range_requests(
        spark, folder, create_scratch_folder(spark, "ranges"), "records"
    )


def range_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents in each requested time range."""
    return with_generation_entries(
        serve_range_requests(
            spark, folder, create_scratch_folder(spark, "ranges"), "documents"
        )
    )


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the demand records on each requested page."""
    return serve_page_requests(
        spark, folder, create_scratch_folder(spark, "pages"), "records"
    )


def page_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the documents on each requested page."""
    return with_generation_entries(
        serve_page_requests(
            spark, folder, create_scratch_folder(spark, "pages"), "documents"
        )
    )
