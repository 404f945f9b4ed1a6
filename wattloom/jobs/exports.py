"""Jobs that export the stores as files for downstream systems."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_tuple

from wattloom.operators.rows import union_with_label
from wattloom.runtime import run_concurrently
from wattloom.schema import FACT_TABLES, ZONE
from wattloom.sources.exports import (
    format_document_responses,
    write_bulk_csv,
    write_json_lines,
)
from wattloom.sources.tables import read_table, read_tables
from wattloom.sources.versions import publish


def export_bulk_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export each fact table to its own directory of bulk-load CSV. Returns the lines read back from the output."""
    tables = dict(
        zip(FACT_TABLES, read_tables(spark, source, *FACT_TABLES), strict=True)
    )
    with publish(spark, output) as version:
        run_concurrently(
            spark,
            [
                partial(write_bulk_csv, df, name, f"{version}/{name}")
                for name, df in tables.items()
            ],
        )
    lines = {
        name: spark.read.text(f"{version}/{name}").toDF("csv_line") for name in tables
    }
    return union_with_label(lines, "table_name")


def export_documents_json(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export the document store as JSON Lines. Returns the lines read back, each with its zone and document ID."""
    documents = read_table(spark, source, "hourly_records")
    with publish(spark, output) as version:
        write_json_lines(
            format_document_responses(documents), f"{version}/hourly_records"
        )
    lines = spark.read.text(f"{version}/hourly_records").toDF("json_line")
    keyed_lines = lines.select(
        json_tuple("json_line", ZONE, "id").alias(ZONE, "doc_id"), "json_line"
    )
    return keyed_lines.withColumn(ZONE, col(ZONE).cast("long"))
