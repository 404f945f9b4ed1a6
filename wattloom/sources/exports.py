"""Export formats for downstream systems: bulk-load CSV and JSON Lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    struct,
    transform,
    transform_values,
    when,
)

from wattloom.functions.numbers import known
from wattloom.functions.timestamps import format_utc
from wattloom.schema import DEMAND_MEASURES, TABLE_SCHEMAS, TS, WEATHER_MEASURES, ZONE


def _format_with_utc_offset(ts: Column) -> Column:
    return concat(format_utc(ts), lit("+00:00"))


def write_bulk_csv(table: DataFrame, name: str, path: str) -> None:
    """Write a fact table as CSV in schema column order, with no header or quotes and nulls as empty fields."""
    export_df = table.select(*TABLE_SCHEMAS[name].names).withColumn(
        TS, _format_with_utc_offset(col(TS))
    )
    export_df.write.csv(path, header=False, nullValue="")


def _nullify_non_finite_fields(
    struct_col: Column, numeric_fields: Sequence[str], other_fields: Sequence[str] = ()
) -> Column:
    fields = [struct_col[name].alias(name) for name in other_fields] + [
        known(struct_col[name]).alias(name) for name in numeric_fields
    ]
    return when(struct_col.isNotNull(), struct(*fields))


def format_document_responses(documents_df: DataFrame) -> DataFrame:
    """Format documents for clients with a string ``id``. NaN and infinity are invalid in JSON, so they become null."""
    return documents_df.select(
        ZONE,
        format_utc(col("record_id")).alias("id"),
        replace(_format_with_utc_offset(col(TS)), lit(" "), lit("T")).alias(
            "timestamp"
        ),
        _nullify_non_finite_fields(col("demand"), DEMAND_MEASURES).alias("demand"),
        transform_values("generation", lambda _, value: known(value)).alias(
            "generation"
        ),
        transform(
            "weather",
            lambda obs: _nullify_non_finite_fields(obs, WEATHER_MEASURES, ["city"]),
        ).alias("weather"),
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping the null fields that Spark omits by default."""
    df.write.json(path, ignoreNullFields=False)
