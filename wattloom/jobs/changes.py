"""Jobs that merge request logs and new feed data into the stores.

Each job reads the current stores and publishes the updated tables to a separate directory. Inputs are never
modified, so rerunning after an interruption cannot apply a change twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from wattloom.operators import changes, requests
from wattloom.operators.documents import DOCUMENT_COLUMNS
from wattloom.operators.quarantine import (
    to_quarantine_rows,
    quarantine_unparseable_rows,
)
from wattloom.runtime import materialize
from wattloom.schema import FACT_TABLES, REASON, RECORD_KEY, TABLE_SCHEMAS
from wattloom.sources.tables import (
    publish_tables,
    read_table,
    read_tables,
    write_table,
    write_tables,
)
from wattloom.sources.versions import publish

_VALIDATORS = {
    "record_requests": requests.validate_record_requests,
    "document_requests": requests.validate_document_requests,
}


def validate_requests(
    spark: SparkSession, source: str, output: str, log: str = "record_requests"
) -> DataFrame:
    """Validate a request log, writing all requests to ``validated`` and the invalid ones to ``quarantine``."""
    raw_requests = read_table(spark, source, log)
    with publish(spark, output) as version:
        validated = write_table(
            _VALIDATORS[log](requests.deduplicate_log(raw_requests)),
            version,
            "validated",
        )
        write_table(requests.get_invalid_requests(validated), version, "quarantine")
    return validated


def apply_record_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply all ``record_requests`` and publish the three fact tables, ``outcomes`` and ``quarantine``.

    Returns the final records, each with counts of its remaining generation and weather rows.
    """
    raw_requests, demand, generation, weather = read_tables(
        spark, source, "record_requests", *FACT_TABLES
    )
    validated = materialize(
        requests.validate_record_requests(requests.deduplicate_log(raw_requests)),
        "validated",
    )
    with publish(spark, output) as version:
        outcomes = write_table(
            changes.resolve_record_outcomes(validated, demand), version, "outcomes"
        )
        tables = {
            "energy_demand": changes.apply_outcomes(
                demand, outcomes, changes.RECORDS_TARGET
            ),
            "energy_generation": changes.cascade_deletes(generation, outcomes),
            "weather_observations": changes.cascade_deletes(weather, outcomes),
            "quarantine": requests.get_invalid_requests(validated),
        }
        written = write_tables(tables, version)

    records = written["energy_demand"].select(*TABLE_SCHEMAS["energy_demand"].names)
    for table_name, count_col in (
        ("energy_generation", "n_generation"),
        ("weather_observations", "n_weather"),
    ):
        child_counts = (
            written[table_name].groupBy(*RECORD_KEY).agg(count("*").alias(count_col))
        )
        records = records.join(child_counts, list(RECORD_KEY), "left").fillna(
            0, [count_col]
        )
    return records


def apply_document_requests(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Apply all ``document_requests`` and publish the documents, ``outcomes`` and ``quarantine``."""
    raw_requests, documents = read_tables(
        spark, source, "document_requests", "hourly_records"
    )
    validated = materialize(
        requests.validate_document_requests(requests.deduplicate_log(raw_requests)),
        "validated",
    )
    with publish(spark, output) as version:
        outcomes = write_table(
            changes.resolve_document_outcomes(validated, documents), version, "outcomes"
        )
        tables = {
            "hourly_records": changes.apply_outcomes(
                documents, outcomes, changes.DOCUMENTS_TARGET
            ),
            "quarantine": requests.get_invalid_requests(validated),
        }
        return write_tables(tables, version)["hourly_records"].select(*DOCUMENT_COLUMNS)


def upsert_feed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert feed readings into ``energy_demand`` and publish it. Returns the records with their ``change_kind``."""
    feed, demand = read_tables(spark, source, "energy_feed", "energy_demand")
    merged = materialize(
        changes.upsert_demand(demand, changes.get_latest_feed_values(feed)),
        "merged-demand",
    )
    is_skipped = col("change_kind") == "skipped"
    missing_load = (
        merged.where(is_skipped)
        .drop("change_kind")
        .withColumn(REASON, lit("missing_load"))
    )
    quarantine = quarantine_unparseable_rows(feed, "energy_feed").unionByName(
        to_quarantine_rows(missing_load, "energy_demand")
    )
    records = merged.where(~is_skipped)
    publish_tables(
        {"energy_demand": records.drop("change_kind"), "quarantine": quarantine}, output
    )
    return records
